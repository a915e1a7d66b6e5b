"""Find near-duplicate embeddings using spherical k-means cells and blocked cosine similarity.

Each vector's *home* cell is that of its nearest centroid. Two similar vectors can have different
home cells, but then one of them lies within half their distance of the boundary between the cells.
Each vector is therefore also replicated to every cell whose boundary is that close, so no link is
missed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.support.forests import label_connected_components
from cartwright.llm.support.frames import (
    bounded_sample,
    compare_in_tiles,
    deduplicate_by_id,
)
from cartwright.llm.support.vectors import (
    to_matrix,
    is_valid_vector,
    kmeans,
    normalize_rows,
    infer_dimension,
)
from cartwright.llm.support.workers import map_batches
from cartwright.operators.components import connected_components
from cartwright.sources.scratch import materialize

MAX_CELLS = 4096

ROWS_PER_SQUARED_CELL = 32
"""The cell count scales with the square root of the largest label's row count.

More cells mean fewer dot products but more replication.
"""

_BATCH_ROWS = 512
_FLOAT_TOLERANCE = 1e-7


def find_embedding_components(
    embeddings_df: DataFrame,
    min_cosine: float,
    margin_scale: float = 1.0,
    block_rows: int = 1024,
    sample_values: int = 2**22,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links``, the number of other vectors directly linked to
    it; ``component_id``, the smallest id in its connected component; and ``kept``, true for that
    id. Similarity is computed in double precision, and identical vectors are compared only once.

    A ``margin_scale`` below 1 shrinks the cell boundary margin by that factor, which reduces
    replication but may miss links near the threshold. Centroids are fitted on at most
    ``sample_values`` scalar values. ``sample_values`` and ``block_rows`` affect only performance.

    Rows with a null id or label are never linked, nor are vectors that are null, all zero, or
    contain a null or non-finite element. Vectors of different dimensions are never linked. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must lie in (0, 1]")
    vectors_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "label", "embedding"), "vec_id", "embedding"
    )
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_vector("embedding")
    )
    vector_hash = F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    vectors_df = vectors_df.withColumn("identity", F.when(is_valid, vector_hash))
    distinct_df = materialize(
        vectors_df.filter(is_valid)
        .groupBy("identity", "label", "embedding")
        .agg(
            F.min("vec_id").cast("long").alias("first_id"), F.count("*").alias("copies")
        )
    )
    links_df = materialize(
        _compute_similarity_links(
            distinct_df, min_cosine, margin_scale, block_rows, sample_values
        )
    )
    degrees_df = links_df.groupBy("first_id").agg(F.sum("links").alias("links"))
    components_df = connected_components(links_df.select("first_id", "linked_id"))
    duplicates_df = materialize(
        distinct_df.join(degrees_df, "first_id", "left")
        .join(components_df.toDF("first_id", "lowest_id"), "first_id", "left")
        .select(
            "identity",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("links"),
            F.coalesce("lowest_id", "first_id").alias("lowest_id"),
        )
        .filter("links > 0")
    )
    component_id = F.coalesce("lowest_id", "vec_id")
    return vectors_df.join(duplicates_df, "identity", "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def assign_to_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells whose boundary is within ``margin``."""
    cosines = unit_vectors @ centroids.T
    home_cells = cosines.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
    )
    return (
        home_cells,
        cosines.max(axis=1, keepdims=True) - cosines
        <= margin * centroid_distances + _FLOAT_TOLERANCE,
    )


def _compute_similarity_links(
    distinct_df: DataFrame,
    min_cosine: float,
    margin_scale: float,
    block_rows: int,
    sample_values: int,
) -> DataFrame:
    """Return each linked vector's link count per tile, plus one edge that preserves connectivity."""
    half_distance = math.sqrt(2 - 2 * min_cosine) / 2
    assigned_df = materialize(
        _with_cell_assignments(
            distinct_df.drop("identity"), margin_scale * half_distance, sample_values
        )
    )
    common_columns = [
        "first_id",
        "label",
        F.size("embedding").alias("dimension"),
        "embedding",
        "copies",
    ]
    return compare_in_tiles(
        assigned_df.select(*common_columns, "cells", F.col("home").alias("cell")),
        assigned_df.select(*common_columns, "home", F.explode("cells").alias("cell")),
        ["label", "dimension", "cell"],
        block_rows,
        partial(_find_links_in_tile, min_cosine),
        "first_id long, links long, linked_id long",
    )


def _with_cell_assignments(
    vectors_df: DataFrame, margin: float, sample_values: int
) -> DataFrame:
    """Add ``home`` and ``cells`` columns. Vectors not of the inferred dimension all go to cell 0."""
    dimension = infer_dimension(vectors_df, "embedding")
    matches_dimension = F.size("embedding") == dimension
    matching_df = vectors_df.filter(matches_dimension)
    mismatched_df = vectors_df.filter(~matches_dimension).withColumns(
        {"home": F.lit(0), "cells": F.array(F.lit(0))}
    )
    if not dimension:
        return mismatched_df

    total_rows, max_label_rows = (
        matching_df.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    sample_df = bounded_sample(
        matching_df, ["first_id"], max(1, sample_values // dimension), total_rows
    )
    sample_vectors = normalize_rows(to_matrix(sample_df.toArrow()["embedding"]))
    num_cells = min(
        MAX_CELLS, math.ceil(math.sqrt(max_label_rows / ROWS_PER_SQUARED_CELL))
    )
    centroids = vectors_df.sparkSession.sparkContext.broadcast(
        kmeans(sample_vectors, num_cells, spherical=True)
    )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                unit_vectors = normalize_rows(to_matrix(chunk["embedding"]))
                home_cells, is_near = assign_to_cells(
                    unit_vectors, centroids.value, margin
                )
                yield [
                    *chunk.columns,
                    home_cells,
                    [np.flatnonzero(row).tolist() for row in is_near],
                ]

    schema = ", ".join(f"{name} {dtype}" for name, dtype in mismatched_df.dtypes)
    return map_batches(matching_df, add_cell_columns, schema).unionByName(mismatched_df)


def _find_links_in_tile(min_cosine: float, hosts: pa.Table, guests: pa.Table) -> tuple:
    """Compare a block of a cell's home vectors (``hosts``) with a block of all its vectors (``guests``)."""
    left = to_matrix(hosts["embedding"])
    right = to_matrix(guests["embedding"])
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    is_link = (left @ right.T / norm_products >= min_cosine) & _is_canonical_pair(
        hosts, guests
    )

    ids = np.concatenate([hosts["first_id"].to_numpy(), guests["first_id"].to_numpy()])
    copies = hosts["copies"].to_numpy(), guests["copies"].to_numpy()
    degrees = np.concatenate([is_link @ copies[1], copies[0] @ is_link])
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left_rows, right_rows = np.nonzero(is_link)
    roots = label_connected_components(
        len(nodes), node_indices[left_rows], node_indices[len(left) + right_rows]
    )
    return (
        ids[degrees > 0],
        degrees[degrees > 0],
        nodes[roots[node_indices]][degrees > 0],
    )


def _is_canonical_pair(hosts: pa.Table, guests: pa.Table) -> np.ndarray:
    """Return a mask that counts each pair only once.

    If a pair is compared twice, keep the comparison with the smaller id in ``hosts`` when both
    vectors share a home cell, and the one in the higher-numbered cell otherwise.
    """
    cell = hosts["cell"][0].as_py()
    home_cells = guests["home"].to_numpy()
    cells = hosts["cells"].combine_chunks()
    is_in_cell = np.zeros((hosts.num_rows, MAX_CELLS), bool)
    is_in_cell[pc.list_parent_indices(cells).to_numpy(), cells.flatten().to_numpy()] = (
        True
    )
    has_smaller_id = (
        hosts["first_id"].to_numpy()[:, None] < guests["first_id"].to_numpy()
    )
    return np.where(
        home_cells == cell,
        has_smaller_id,
        (home_cells < cell) | ~is_in_cell[:, home_cells],
    )
