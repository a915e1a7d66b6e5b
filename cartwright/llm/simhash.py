"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct fingerprints
are bucketed by bit masks such that any pair within the Hamming radius shares a bucket. Each bucket
is split into bounded-size shards, each shard is indexed as a BK-tree, and those trees are probed
with the bucket's fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwright.llm.bk_tree import BKTree
from cartwright.llm.support.forests import label_connected_components
from cartwright.llm.support.frames import broadcast_if_small, deduplicate_by_id
from cartwright.llm.support.workers import flat_map, make_scalar_udf
from cartwright.operators.components import connected_components
from cartwright.operators.frames import spread
from cartwright.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1
_TREE_SCHEMA = (
    "bucket long, shard long, ids array<long>, fingerprints array<long>, "
    "children array<map<int, int>>"
)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Compute the SimHash, the bitwise majority of the shingle hashes, as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by
    frequency. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 512,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the component.
    Fingerprints match at a Hamming distance of up to ``max_distance``, and no match is missed.
    ``tree_size`` is the target number of fingerprints per shard and only affects performance.

    Null and empty texts have fingerprint 0 and are matched normally. Rows are deduplicated by
    ``doc_id``, keeping the minimum text. Rows with a null id are never matched and get a null
    ``component_id``. Other input columns are ignored.
    """
    deduped_df = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _assign_components(deduped_df, shingle_words, max_distance, tree_size)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 512,
) -> DataFrame:
    """Keep the document with the lowest id in each component (see ``find_simhash_components``).

    All columns are preserved. Rows with a null ``doc_id`` are always kept.
    """
    deduped_df = deduplicate_by_id(documents, "doc_id", "text")
    components_df = _assign_components(
        deduped_df, shingle_words, max_distance, tree_size
    )
    duplicates_df = materialize(
        components_df.filter("doc_id != component_id").select("doc_id")
    )
    duplicates_df = broadcast_if_small(duplicates_df)
    return deduped_df.join(
        duplicates_df, deduped_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def build_bucket_masks(max_distance: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``max_distance`` agree on at least one.

    The bits are split into ``max_distance + 2`` blocks, with one mask per pair of blocks. By the
    pigeonhole principle, at least two blocks contain no differing bits.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2:
        raise ValueError(f"The distance must lie between 0 and {FINGERPRINT_BITS - 2}")
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [left | right for left, right in combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_fingerprint_links(
    distinct_df: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return ``first_id`` edges connecting distinct ``fingerprint`` values within ``max_distance``.

    The trees are broadcast if their total node count is small enough, and shuffled otherwise.
    Buckets with a single fingerprint are skipped. ``distinct_df`` is scanned twice.
    """
    trees_df = materialize(
        flat_map(
            _shard_fingerprints(distinct_df, max_distance, tree_size),
            _build_bk_tree,
            _TREE_SCHEMA,
        )
    )
    probes_df = trees_df.select(
        "bucket",
        F.col("shard").alias("own_shard"),
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
        F.col("ids").alias("probe_ids"),
        F.col("fingerprints").alias("probes"),
    )
    shard_pairs_df = spread(probes_df, "bucket", "own_shard", "shard").join(
        broadcast_if_small(trees_df, F.size("ids") * 4), ["bucket", "shard"]
    )
    return flat_map(
        shard_pairs_df.select("probe_ids", "probes", "ids", "fingerprints", "children"),
        partial(_search_bk_tree, max_distance),
        "first_id long, linked_id long",
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    fingerprint_udf = make_scalar_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    components_df = connected_components(
        find_fingerprint_links(distinct_df, max_distance, tree_size)
    )
    duplicate_groups_df = materialize(
        distinct_df.join(
            components_df.toDF("first_id", "lowest_id"), "first_id", "left"
        )
        .filter("copies > 1 OR lowest_id IS NOT NULL")
        .select("fingerprint", F.coalesce("lowest_id", "first_id").alias("lowest_id"))
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("lowest_id", "doc_id"))
    return fingerprints_df.join(duplicate_groups_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def _shard_fingerprints(
    distinct_df: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_bucket_masks(max_distance)
    ]
    bucketed_df = distinct_df.select(
        F.explode(F.array(bucket_keys)).alias("bucket"), "first_id", "fingerprint"
    )
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    shard = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size))
    return (
        bucketed_df.join(bucket_sizes_df, "bucket")
        .groupBy("bucket", shard.alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct("first_id", "fingerprint"))).alias(
                "members"
            )
        )
        .select("bucket", "shard", "members.first_id", "members.fingerprint")
    )


def _build_bk_tree(
    bucket: int, shard: int, ids: list[int], fingerprints: list[int]
) -> Iterator[tuple]:
    yield bucket, shard, ids, fingerprints, BKTree.of(fingerprints).children


def _search_bk_tree(
    radius: int,
    probe_ids: list[int],
    probes: list[int],
    ids: list[int],
    fingerprints: list[int],
    children: list[list[tuple[int, int]]],
) -> Iterator[tuple[int, int]]:
    """Probe a tree with one shard, yielding one edge per matched id to its local component root."""
    tree = BKTree(fingerprints, [dict(edges) for edges in children])
    matches = [
        (probe_id, ids[node])
        for probe_id, probe in zip(probe_ids, probes)
        for node in tree.within(probe, radius)
        if ids[node] != probe_id
    ]
    if matches:
        node_ids, endpoints = np.unique(np.ravel(matches), return_inverse=True)
        root_ids = node_ids[
            label_connected_components(len(node_ids), endpoints[::2], endpoints[1::2])
        ]
        yield from zip(node_ids.tolist(), root_ids.tolist())
