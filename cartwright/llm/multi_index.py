"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and a *cell* is a pair of centroids. A query
probes cells in order of summed distance until it has enough candidates, which are then scored
exactly. The candidate count is calibrated against brute-force search on a sample of the queries.

Consecutive cells form *shards* of a few thousand entries. Queries are shuffled to the shards they
probe, so neither side is broadcast, and a hot cell is split like any other skewed key.
"""

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.support.frames import (
    bounded_sample,
    compare_in_tiles,
    deduplicate_by_id,
)
from cartwright.llm.support.vectors import (
    to_matrix,
    is_valid_vector,
    kmeans,
    nearest_centroids,
    squared_distances,
    normalize_rows,
    infer_dimension,
)
from cartwright.llm.support.workers import flat_map, map_batches
from cartwright.operators.frames import spread
from cartwright.operators.ordered import top_n_per_key
from cartwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

ENTRIES_PER_CELL = 24
MAX_CENTROIDS = 1024
SHARD_ENTRIES = 4096
CALIBRATION_QUERIES = 256

_QUERY_BATCH_SIZE = 256
_TILES_PER_MERGE = 256
_FLOAT_TOLERANCE = 1e-12
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with one codebook for each half of a vector.

    Entries are divided by the maximum norm and augmented with one component that gives them unit
    norm. A query's nearest neighbour is then the entry with the largest inner product.
    """

    greatest_length: float
    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_centroids: int
    ) -> "Quantiser":
        """Run k-means on each half of the sampled vectors."""
        subvectors = _augment_and_split(sample / max_norm)
        return cls(max_norm, tuple(kmeans(half, num_centroids) for half in subvectors))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        subvectors = _augment_and_split(vectors / self.greatest_length)
        first_codes, second_codes = map(nearest_centroids, subvectors, self.halves)
        return first_codes * len(self.halves[1]) + second_codes

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the query to that half's centroids."""
        subvectors = _augment_and_split(normalize_rows(query[None]))
        return [
            squared_distances(half, codebook)[0]
            for half, codebook in zip(subvectors, self.halves)
        ]

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, keeping the grid traversal's frontier in a heap."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half).tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``embedding``, ``cell``) and their search metadata."""

    entries: DataFrame
    dimension: int
    quantiser: Quantiser | None
    cell_sizes: np.ndarray


def build_multi_index(
    embeddings: DataFrame, max_sample_values: int = 2**22
) -> MultiIndex:
    """Index every valid ``embedding``, fitting centroids on up to ``max_sample_values`` scalars.

    Vectors are dropped if they are null or zero, contain a null or non-finite component, have no
    ``vec_id``, or do not have the most common dimension. Rows are deduplicated by id, keeping the
    smallest vector in sort order. Other columns are ignored.
    """
    deduped_df = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    dimension = infer_dimension(deduped_df.dropna(), "embedding")
    valid_df = _filter_valid_vectors(deduped_df, dimension)
    if not dimension:
        return MultiIndex(
            valid_df.withColumn("cell", F.lit(0)), 0, None, np.empty(0, np.int64)
        )

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    num_vectors, max_norm = valid_df.agg(
        F.count("*"), F.sqrt(F.max(squared_norm))
    ).first()
    sample_df = bounded_sample(
        valid_df, ["vec_id"], max(1, max_sample_values // dimension), num_vectors
    )
    num_centroids = min(
        MAX_CENTROIDS, math.ceil(math.sqrt(num_vectors / ENTRIES_PER_CELL))
    )
    quantiser = Quantiser.fit(
        to_matrix(sample_df.toArrow()["embedding"]), max_norm, num_centroids
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, quantiser.cells_of(to_matrix(batch["embedding"]))]

    schema = f"vec_id long, embedding {dict(valid_df.dtypes)['embedding']}, cell int"
    entries = materialize(map_batches(valid_df, assign_cells, schema))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(math.prod(map(len, quantiser.halves)), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, dimension, quantiser, cell_sizes)


def search(
    index: MultiIndex,
    queries: DataFrame,
    count: int,
    target_recall: float = 0.96,
    candidates: int | None = None,
) -> DataFrame:
    """Return the approximate top ``count`` neighbours of each query.

    ``queries`` has ``vec_id`` and ``embedding`` columns; the result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. A query never matches the entry with its own id, and queries that fail
    the index's vector validation produce no rows. The score is the double-precision inner product,
    with ties broken by the smaller id. Each query scores at least ``candidates`` entries, which by
    default is calibrated on a sample of the queries to reach ``target_recall`` against brute force.
    """
    if index.quantiser is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    queries = _prepare_queries(index, queries)
    candidates = candidates or _calibrate_candidate_count(
        index, queries, count, target_recall
    )
    shard_ids = (np.cumsum(index.cell_sizes) - index.cell_sizes) // SHARD_ENTRIES
    probes = materialize(
        _build_probes(index, shard_ids, queries, max(candidates, count + 1))
    )

    # Small enough to broadcast: at most MAX_CENTROIDS ** 2 rows.
    cell_to_shard = pa.table(
        {"cell": np.arange(len(shard_ids), dtype=np.int32), "shard": shard_ids}
    )
    entries = index.entries.join(
        F.broadcast(queries.sparkSession.createDataFrame(cell_to_shard)), "cell"
    )
    tile_results_df = compare_in_tiles(
        probes,
        entries.select("vec_id", "embedding", "cell", "shard"),
        ["shard"],
        2 * SHARD_ENTRIES,
        partial(_rerank, count),
        "query_id long, vec_id array<long>, score array<double>",
    )
    return _merge_top_k(
        tile_results_df,
        count,
        tiles=int(shard_ids[-1]) + index.cell_sizes.max() // SHARD_ENTRIES,
    )


def exact_search(index: MultiIndex, queries: DataFrame, count: int) -> DataFrame:
    """Return exact nearest neighbours by running ``search`` with every entry as a candidate."""
    return search(index, queries, count, candidates=int(index.cell_sizes.sum()))


def _calibrate_candidate_count(
    index: MultiIndex, queries: DataFrame, count: int, target_recall: float
) -> int:
    """Estimate the number of candidates per query needed to reach ``target_recall``.

    Ground truth comes from scoring up to ``CALIBRATION_QUERIES`` sampled queries against all
    entries in a single scan.
    """
    sample = bounded_sample(
        queries, ["vec_id"], CALIBRATION_QUERIES, queries.count()
    ).toArrow()
    if not sample.num_rows:
        return count
    query_ids = sample["vec_id"].to_numpy()
    vectors = to_matrix(sample["embedding"])

    def select_top_k_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            scores = vectors @ to_matrix(batch["embedding"]).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_indices = np.argsort(-scores, axis=1)[:, :count]
            query_indices = np.indices(top_indices.shape)[0]
            cells = batch["cell"].to_numpy()[top_indices]
            yield [
                query_indices.ravel(),
                cells.ravel(),
                scores[query_indices, top_indices].ravel(),
            ]

    scored_df = map_batches(
        index.entries, select_top_k_per_batch, "query int, cell int, score double"
    )
    non_self_df = scored_df.filter(F.col("score") > -np.inf)
    ground_truth_df = top_n_per_key(
        non_self_df, ["query"], [F.desc("score"), "cell"], count
    )
    depths = []
    for query_idx, cells in (
        ground_truth_df.groupBy("query").agg(F.collect_list("cell")).collect()
    ):
        probe_order = np.argsort(
            np.add.outer(*index.quantiser.distances(vectors[query_idx])), axis=None
        )
        entries_before = np.empty_like(index.cell_sizes)
        entries_before[probe_order] = (
            np.cumsum(index.cell_sizes[probe_order]) - index.cell_sizes[probe_order]
        )
        depths.extend(entries_before[cells] + 1)
    num_candidates = int(np.quantile(depths or [count], target_recall, method="higher"))
    logger.info(
        "A recall of %s takes %d of %d entries",
        target_recall,
        num_candidates,
        index.cell_sizes.sum(),
    )
    return num_candidates


def _filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    is_valid = (
        F.isnotnull("vec_id")
        & is_valid_vector("embedding")
        & (F.size("embedding") == dimension)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _prepare_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(
        queries.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return _filter_valid_vectors(deduped_df, index.dimension)


def _augment_and_split(scaled_vectors: np.ndarray) -> list[np.ndarray]:
    extra_component = np.sqrt(np.maximum(1 - (scaled_vectors**2).sum(axis=1), 0))
    return np.array_split(np.column_stack([extra_component, scaled_vectors]), 2, axis=1)


def _build_probes(
    index: MultiIndex, shard_ids: np.ndarray, queries: DataFrame, candidates: int
) -> DataFrame:
    """Return one row per query and shard, listing the cells to probe in that shard."""
    sc = queries.sparkSession.sparkContext
    broadcast_metadata = sc.broadcast(
        (index.quantiser, index.cell_sizes.tolist(), shard_ids.tolist())
    )

    def generate_probes(query_id: int, vector: list[float]) -> Iterator[tuple]:
        quantiser, cell_sizes, cell_to_shard = broadcast_metadata.value
        cells_by_shard = defaultdict(list)
        num_candidates = 0
        for cell in quantiser.cells_by_distance(np.array(vector)):
            if cell_sizes[cell]:
                cells_by_shard[cell_to_shard[cell]].append(cell)
                num_candidates += cell_sizes[cell]
                if num_candidates >= candidates:
                    break
        return (
            (query_id, vector, shard, cells) for shard, cells in cells_by_shard.items()
        )

    vector_type = dict(queries.dtypes)["embedding"]
    schema = f"query_id long, embedding {vector_type}, shard long, cells array<int>"
    return flat_map(spread(queries, "vec_id"), generate_probes, schema)


def _rerank(count: int, probes: pa.Table, entries: pa.Table) -> tuple:
    """Return each probe's top ``count`` entries from its probed cells within one tile."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    vectors = to_matrix(entries["embedding"])
    max_norm = np.linalg.norm(vectors, axis=1).max()
    top_ids, top_scores = [], []
    for batch in probes.to_batches(_QUERY_BATCH_SIZE):
        queries = to_matrix(batch["embedding"])
        approx_scores = _score_probed_cells(
            queries, batch["cells"], vectors, entries["cell"].to_numpy()
        )
        approx_scores[batch["query_id"].to_numpy()[:, None] == ids] = -np.inf
        for query, scores in zip(queries, approx_scores):
            # Matrix multiplication can round identical vectors' scores differently. Rescore all
            # potential top-k entries with a sequential sum so that tie-breaking is deterministic.
            indices = np.flatnonzero(scores > -np.inf)
            if len(indices) > count:
                tolerance = _FLOAT_TOLERANCE * max_norm * np.linalg.norm(query)
                threshold = np.partition(scores[indices], -count)[-count] - tolerance
                indices = indices[scores[indices] >= threshold]
            exact_scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[indices], -exact_scores))[:count]
            top_ids.append(ids[indices[top_k]])
            top_scores.append(exact_scores[top_k])
    return probes["query_id"], top_ids, top_scores


def _score_probed_cells(
    queries: np.ndarray,
    probed_cells: pa.ListArray,
    vectors: np.ndarray,
    sorted_cells: np.ndarray,
) -> np.ndarray:
    """Score queries with one matrix product per probed cell. Unprobed entries score ``-inf``."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    query_indices = pc.list_parent_indices(probed_cells).to_numpy()
    cell_ids = probed_cells.flatten().to_numpy()
    for cell in np.intersect1d(cell_ids, sorted_cells):
        cell_slice = slice(*np.searchsorted(sorted_cells, [cell, cell + 1]))
        rows = query_indices[cell_ids == cell] - query_indices[0]
        scores[rows, cell_slice] = queries[rows] @ vectors[cell_slice].T
    return scores


def _merge_top_k(tile_results_df: DataFrame, count: int, tiles: int) -> DataFrame:
    """Merge per-tile top-k lists in two stages: within bounded-size buckets, then per query."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(int(tiles) // _TILES_PER_MERGE + 1))
    hits = F.zip_with(
        "score",
        "vec_id",
        lambda score, vec_id: F.struct((-score).alias("loss"), vec_id.alias("vec_id")),
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list(hits))), 1, count).alias(
        "best"
    )
    merged_df = (
        tile_results_df.groupBy("query_id", bucket)
        .agg(top_k)
        .select("query_id", F.inline("best"))
    )
    return top_n_per_key(merged_df, ["query_id"], ["loss", "vec_id"], count).select(
        "query_id",
        F.col("pos").alias("rank"),
        "vec_id",
        (-F.col("loss")).alias("score"),
    )
