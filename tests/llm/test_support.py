"""Tests for the utilities shared by the LLM operators."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm.support import frames
from cartwright.llm.support.fitting import minimise_lbfgs
from cartwright.llm.support.forests import label_connected_components
from cartwright.llm.support.sequences import hash_ngrams, sliding_window_min, winnow
from cartwright.llm.support.word_cache import WordCache
from tests.llm.corpora import reference_connected_components, documents, table
from tests.support.comparison import collect_sorted_rows


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 9))
def test_sliding_window_functions_match_naive_slicing(values, length):
    array = np.array(values, np.int64)
    windows = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    assert sliding_window_min(array, length).tolist() == [min(w) for w in windows]
    assert winnow(array, length).tolist() == [
        i + w.index(min(w)) for i, w in enumerate(windows)
    ]
    hashes = hash_ngrams(array, length).tolist()
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_connected_components_match_reference(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(label_connected_components(20, *endpoints))
    ) == reference_connected_components(range(20), edges)


def test_lbfgs_minimises_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return 1 + scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert np.allclose(
        minimise_lbfgs(loss_and_gradient, 3, tolerance=1e-12), optimum, atol=1e-4
    )


def test_word_cache_returns_correct_ids_after_eviction(monkeypatch):
    monkeypatch.setattr("cartwright.llm.support.word_cache.MAX_CACHE_BYTES", 100)
    cache = WordCache()

    def encode_as_bytes(uncached_words):
        return pa.array(
            [list(word) for word in uncached_words.to_pylist()], pa.list_(pa.int32())
        )

    for start in range(0, 60, 6):
        texts = [[str(number).encode() for number in range(start, start + 12)], []]
        encoded = cache.encode(pa.array(texts), encode_as_bytes)
        assert encoded.to_pylist() == [list(b"".join(tokens)) for tokens in texts]


def test_broadcasts_only_when_item_count_is_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ITEMS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df
    assert frames.broadcast_if_small(small_df, F.lit(2)) is small_df


def test_deduplicate_by_id_keeps_min_value(spark):
    df = documents(
        spark, [(1, "b"), (1, None), (1, "a"), (2, None), (None, "x"), (None, "x")]
    )
    deduplicated_df = frames.deduplicate_by_id(
        df.withColumn("id", F.lit(7)), "doc_id", "text"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a", 7),
        (2, None, 7),
        (None, "x", 7),
        (None, "x", 7),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        frames.bounded_sample(
            spark.range(0, 5000, 1, num_partitions), ["id"], 40, 5000
        ).collect()
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )


def test_tiled_comparison_emits_each_pair_once_and_splits_hot_key(spark):
    rows = [(i, 0 if i < 60 else i // 3) for i in range(90)]
    df = table(spark, rows, id=pa.int64(), key=pa.int64())

    def cross_join_tile(left, right):
        pairs = list(product(left["id"].to_pylist(), right["id"].to_pylist()))
        return *zip(*pairs), [len(pairs)] * len(pairs)

    result = collect_sorted_rows(
        frames.compare_in_tiles(
            df, df, ["key"], 10, cross_join_tile, "a long, b long, n long"
        )
    )
    assert [row[:2] for row in result] == [
        (a, b) for a, x in rows for b, y in rows if x == y
    ]
    assert max(row[2] for row in result) <= 20**2
