"""Tests for embedding deduplication, checked against a brute-force pairwise comparison."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from cartwright.llm.embedding_dedup import find_embedding_components, assign_to_cells
from cartwright.llm.queries import DUPLICATE_COSINE_THRESHOLD, EMBEDDING_DUPLICATES_SQL
from cartwright.llm.support.vectors import kmeans, normalize_rows
from tests.llm.corpora import embeddings
from tests.support.comparison import collect_sorted_rows


def test_similar_pairs_share_the_primary_cell_of_either_vector():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(1500, 4)))
    primary_cells, is_near = assign_to_cells(
        unit_vectors, kmeans(unit_vectors, 30, spherical=True), np.sqrt(0.14) / 2
    )
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= 0.93)
    assert (primary_cells[left] != primary_cells[right]).any() and is_near.mean() < 0.15
    assert (
        is_near[left, primary_cells[right]] | is_near[right, primary_cells[left]]
    ).all()


def test_link_counts_and_components_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(2)
    scattered = [(vector, i % 2) for i, vector in enumerate(rng.normal(size=(500, 5)))]
    dense_cluster = [(vector, 0) for vector in 1 + 0.2 * rng.normal(size=(150, 5))]
    duplicates = [scattered[0]] * 60 + [
        (scattered[1][0] * 8, 1),
        (scattered[2][0], None),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [None, 1, 1, 1, 1],
        [np.nan] * 5,
        [np.inf, 1, 1, 1, 1],
    ]
    rows = [
        *scattered,
        *dense_cluster,
        *duplicates,
        *((vector, 0) for vector in invalid_vectors * 2),
    ]
    input_df = embeddings(
        spark, ((vec_id, *row) for vec_id, row in zip(rng.permutation(len(rows)), rows))
    )
    with duckdb.connect() as connection:
        connection.register("embeddings", input_df.toArrow())
        expected = collect_sorted_rows(
            connection.sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table()
        )

    conflicting_columns_df = input_df.withColumns(
        {name: F.lit("own") for name in ("identity", "cell", "kept")}
    )
    assert (
        collect_sorted_rows(
            find_embedding_components(
                conflicting_columns_df, DUPLICATE_COSINE_THRESHOLD, block_rows=40
            )
        )
        == expected
    )
    assert 100 < sum(kept for *_, kept in expected) < 500


def test_handles_duplicate_ids_null_ids_and_mixed_dimensions(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [1, 0.1], 0),
        (3, [0, 1], 0),
        (None, [1, 0], 0),
    ]
    rows += [(4, [1, 0, 0], 0), (5, [2, 0, 0], 0)]
    assert collect_sorted_rows(
        find_embedding_components(embeddings(spark, rows), 0.9)
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (None, 0, None, True),
    ]
