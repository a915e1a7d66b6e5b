"""Tests for approximate nearest neighbour search, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm import multi_index
from cartwright.llm.multi_index import (
    Quantiser,
    build_multi_index,
    exact_search,
    search,
)
from tests.llm.corpora import embeddings
from tests.support.comparison import collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [9.0] * 7,
    [np.nan] * 8,
    [np.inf] * 8,
    [9.0] * 3,
]


def brute_force_neighbors(vectors, stride, k):
    vectors_f64 = vectors.astype(np.float64)
    for query_id in range(0, len(vectors_f64), stride):
        scores = np.cumsum(vectors_f64 * vectors_f64[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_visits_all_cells_in_order_of_summed_distance():
    sample = np.random.default_rng(1).normal(size=(300, 7))
    quantiser = Quantiser.fit(sample, np.linalg.norm(sample, axis=1).max(), 9)
    summed_distances = np.add.outer(*quantiser.distances(sample[0]))
    assert (
        list(quantiser.cells_by_distance(sample[0]))
        == np.argsort(summed_distances, axis=None).tolist()
    )


@pytest.mark.parametrize("spread", [0.2, 100.0], ids=["clustered", "structureless"])
def test_recall_is_high_and_scores_are_exact(spark, monkeypatch, spread):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 500)
    monkeypatch.setattr(multi_index, "CALIBRATION_QUERIES", 60)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=4000)]
    points += spread * rng.normal(size=points.shape)
    vectors = (points * rng.lognormal(0, 0.3, (4000, 1))).astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors))
    actual = collect_sorted_rows(
        search(
            build_multi_index(embeddings_df),
            embeddings_df.filter("vec_id % 20 = 0"),
            20,
        )
    )

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbors(vectors, 20, 20)
    }
    assert len(actual) == len(ground_truth)
    assert (
        0.9
        <= sum((query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in actual)
        / len(ground_truth)
        < 1
    )
    vectors_f64 = vectors.astype(np.float64)
    assert [row[3] for row in actual] == pytest.approx(
        [vectors_f64[q] @ vectors_f64[v] for q, _, v, _ in actual]
    )


def test_breaks_ties_by_id_in_skewed_cell_and_ignores_invalid_rows(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 16)
    vectors = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    edge_case_rows = [
        *zip(range(1000, 2000, 10), INVALID_VECTORS),
        (None, [9.0] * 8),
        (0, vectors[0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(vectors), *edge_case_rows]
    ).withColumn("cell", F.lit("own"))
    queries_df = embeddings_df.filter("vec_id % 10 = 0 OR vec_id IS NULL")
    result_df = exact_search(build_multi_index(embeddings_df), queries_df, 5)
    assert collect_sorted_rows(result_df) == list(brute_force_neighbors(vectors, 10, 5))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_neighbours_when_index_is_smaller_than_k(spark, size):
    vectors = np.array([[1.0], [-2.0], [3.0]], np.float32)[:size]
    embeddings_df = embeddings(spark, enumerate(vectors))
    assert collect_sorted_rows(
        search(build_multi_index(embeddings_df), embeddings_df, 20)
    ) == list(brute_force_neighbors(vectors, 1, 20))
