"""Tests for SimHash deduplication, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm.bk_tree import BKTree, hamming_distance
from cartwright.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_links,
    find_simhash_components,
)
from cartwright.llm.support import frames
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    random_text,
    table,
    words,
)
from tests.support.comparison import collect_sorted_rows

FINGERPRINTS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        r'[^\x20\x09-\x0D]+', 0) AS words
    FROM {documents}
), hashed AS (
    SELECT doc_id, explode(transform(sequence(1, greatest(size(words) - 2, 1)),
                                     at -> xxhash64(array_join(slice(words, at, 3), ' ')))) AS hash
    FROM split WHERE size(words) > 0
), voted AS (
    SELECT doc_id, IF(2 * sum(bit_get(hash, bit)) > count(*), shiftleft(1L, bit), 0L) AS value
    FROM hashed LATERAL VIEW explode(sequence(0, 63)) AS bit GROUP BY doc_id, bit
)
SELECT doc_id, bit_or(value) FROM voted GROUP BY doc_id
"""


def reference_clusters(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if hamming_distance(*map(fingerprints.get, pair)) <= radius
    )
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_match_sql_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b a b a B a",
        random_text(random.Random(1), 70_000),
    ]
    reference_df = spark.sql(
        FINGERPRINTS_SQL, documents=documents(spark, enumerate(texts))
    )
    expected = dict(reference_df.collect())
    assert list(map(fingerprint, texts)) == [
        expected.get(doc_id, 0) for doc_id in range(len(texts))
    ]


@given(st.lists(st.integers(-300, 300)), st.integers(-300, 300), st.integers(0, 4))
def test_bk_tree_radius_search_matches_linear_scan(values, query, radius):
    expected = [
        i for i, value in enumerate(values) if hamming_distance(value, query) <= radius
    ]
    assert sorted(BKTree.of(values).within(query, radius)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_within_radius_always_share_a_bucket(radius):
    masks = build_bucket_masks(radius)
    for flipped_bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_links_dense_clusters_across_shards(
    spark, many_partitions, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ITEMS", broadcast_limit)
    rng, values = random.Random(2), set()
    for centre in (-(2**63), 12345678901234567):
        for _ in range(150):
            values.add(centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4)))
    fingerprints = dict(enumerate(values))
    fingerprints_df = table(
        spark, fingerprints.items(), first_id=pa.int64(), fingerprint=pa.int64()
    )
    expected = reference_clusters(fingerprints, 2)
    assert (
        reference_connected_components(
            fingerprints,
            find_fingerprint_links(fingerprints_df, 2, tree_size=16).collect(),
        )
        == expected
    )
    assert 2 < len(set(expected.values())) < len(fingerprints)


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *["one hot text that is copied"] * 60]
    for _ in range(15):
        doc_words = words(rng, 400)
        for _ in range(8):
            doc_words[rng.randrange(400)] = "changed"
            texts.append(" ".join(doc_words))
    rng.shuffle(texts)
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    components = reference_clusters(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    input_df = documents(spark, rows).withColumn("fingerprint", F.lit("own"))
    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    ]
    assert collect_sorted_rows(find_simhash_components(input_df)) == [
        *expected,
        (None, fingerprints[0], None),
    ]
    expected_deduplicated = [
        (doc_id, texts[doc_id], "own") for doc_id in sorted(set(components.values()))
    ]
    assert collect_sorted_rows(drop_near_duplicates(input_df)) == [
        *expected_deduplicated,
        (None, texts[0], "own"),
    ]
