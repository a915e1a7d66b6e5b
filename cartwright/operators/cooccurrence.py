"""Exact top co-occurring partners per item, for baskets of any size.

Item pairs are counted directly only in baskets up to a size limit, which bounds the work per input
row. Larger baskets are never expanded into pairs. Items in exactly the same large baskets are
interchangeable there, so those baskets are counted once per *equivalence class* of items, and only
the lowest few items of a class can be top partners through large baskets alone.

Large baskets are processed in *tiers* of similar size, and a tier's classes ignore all smaller
baskets. A basket that contains the whole catalogue thus forms one class, regardless of which
smaller baskets its items are in.

A class's baskets are stored as a sparse bitset. Blocks of classes that share a basket are scored
against each other, and each task emits only the top few per class, so the full table of pairs is
never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators.frames import spread, union_all
from cartwright.operators.ordered import top_n_per_key, with_row_number
from cartwright.sources.scratch import materialize

MAX_DIRECT_BASKET = 512

TIER_GROWTH = 8.0
"""Ratio between the maximum basket sizes of consecutive tiers."""

BLOCK_CLASSES = 2048


def items_after(items: Column, index: Column) -> Column:
    """Return the array elements after a zero-based index."""
    return F.slice(items, index + 2, F.size(items))


def find_top_partners(
    basket_items: DataFrame,
    count: int,
    min_together: int,
    max_direct_basket: int = MAX_DIRECT_BASKET,
) -> DataFrame:
    """Return the top partners of each ``item`` as ``partner``, ``together`` and ``pos``.

    ``basket_items`` has ``basket`` and ``item`` columns and may contain duplicates. ``together``
    counts the baskets containing both items and must be at least ``min_together``. Ties go to the
    lower partner id.
    """
    tier = F.ceil(F.log(TIER_GROWTH, F.count("*") / max_direct_basket)).alias("tier")
    large_baskets = materialize(
        basket_items.groupBy("basket").agg(tier).filter(F.col("tier") > 0)
    )
    if large_baskets.isEmpty():
        candidates = _symmetrize_pairs(_count_direct_pairs(basket_items))
    else:
        candidates = _generate_tiered_candidates(
            basket_items, large_baskets, count, min_together
        )
    frequent_pairs = candidates.filter(F.col("together") >= min_together)
    return top_n_per_key(
        frequent_pairs, ["item"], [F.desc("together"), "partner"], count
    )


def _count_direct_pairs(basket_items: DataFrame) -> DataFrame:
    items = F.sort_array(F.collect_set("item")).alias("items")
    baskets = spread(basket_items, "basket").groupBy("basket").agg(items)
    return (
        baskets.select("items", F.posexplode("items").alias("index", "item"))
        .select(
            "item",
            F.explode(items_after(F.col("items"), F.col("index"))).alias("partner"),
        )
        .groupBy("item", "partner")
        .agg(F.count("*").alias("together"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    return pairs.select(
        F.inline(F.array(F.struct("item", "partner"), reversed_pair)), "together"
    )


def _generate_tiered_candidates(
    basket_items: DataFrame, large_baskets: DataFrame, count: int, min_together: int
) -> DataFrame:
    """Return a superset of each item's top partners, with exact counts for at least the top ones.

    A pair is counted in full in the tier of its smallest shared basket. If it is not among an
    item's top partners there, enough others outrank it even without their own smaller baskets.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_together)
    )
    bit_positions = with_row_number(
        large_baskets, [F.desc("tier"), "basket"], "place", start=0
    ).selectExpr(
        "basket",
        "tier",
        "place DIV 64 AS word",
        "shiftleft(1L, int(place % 64)) AS bit",
    )
    item_bits = materialize(
        basket_items.join(bit_positions, "basket").join(
            frequent_items, "item", "left_semi"
        )
    )
    tiers = large_baskets.agg(F.collect_set("tier")).first()[0]
    # Fetch one extra, since an item may appear among its own class's top partners.
    candidates = [
        _find_top_partners_in_tier(item_bits, tier, count + 1) for tier in tiers
    ]
    direct_pairs = materialize(
        _count_direct_pairs(basket_items.join(large_baskets, "basket", "left_anti"))
    )
    candidates.append(
        _symmetrize_pairs(
            _add_large_basket_counts(direct_pairs, _build_bitsets(item_bits))
        )
    )
    return (
        union_all(candidates)
        .groupBy("item", "partner")
        .agg(F.max("together").alias("together"))
    )


def _build_bitsets(item_bits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Encode each item's baskets as a sparse bitset, with one ``bits`` row per nonzero 64-bit word."""
    return materialize(
        item_bits.groupBy("item", "word").agg(
            F.bit_or("bit").alias("bits"), *extra_aggs
        )
    )


def _find_top_partners_in_tier(
    item_bits: DataFrame, tier: int, count: int
) -> DataFrame:
    """Find the top partners once per equivalence class, then join them back to its items."""
    tier_bits = F.bit_or(F.when(F.col("tier") == tier, F.col("bit"))).alias("own_bits")
    bitsets = _build_bitsets(item_bits.filter(F.col("tier") >= tier), tier_bits)
    classes = _assign_equivalence_classes(bitsets)
    class_bitsets = bitsets.join(classes.filter("item = delegate"), "item")
    rank_order = [F.desc("together"), "partner"]
    top_classes = top_n_per_key(
        _score_class_pairs(class_bitsets, count), ["delegate"], rank_order, count
    )

    lowest_items = materialize(top_n_per_key(classes, ["delegate"], ["item"], count))
    candidates = (
        materialize(top_classes)
        .join(lowest_items.selectExpr("delegate AS partner", "item"), "partner")
        .selectExpr("delegate", "item AS partner", "together")
    )
    top_partners = materialize(
        top_n_per_key(candidates, ["delegate"], rank_order, count)
    )
    pairs = classes.join(top_partners, "delegate").filter("item != partner")
    return pairs.select("item", "partner", "together")


def _assign_equivalence_classes(bitsets: DataFrame) -> DataFrame:
    """Map each item in the tier to its ``delegate``, the lowest item with the same baskets."""
    # A 128-bit digest identifies each item's set of baskets without collecting the set.
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(salt), "word", "bits")) for salt in range(2)
    )
    digests = materialize(
        bitsets.groupBy("item")
        .agg(
            F.array(*digest_halves).alias("digest"),
            F.count("own_bits").alias("own_words"),
        )
        .filter(F.col("own_words") > 0)
    )
    representatives = materialize(
        digests.groupBy("digest").agg(F.min("item").alias("delegate"))
    )
    return materialize(
        digests.join(representatives, "digest").select("item", "delegate")
    )


def _score_class_pairs(class_bitsets: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` classes by shared baskets, per class and overlapping block."""

    def score_block_pair(left: pa.StructArray, right: pa.StructArray) -> pa.RecordBatch:
        left_ids, left_words, left_bits = (field.to_numpy() for field in left.flatten())
        right_ids, right_words, right_bits = (
            field.to_numpy() for field in right.flatten()
        )
        items, row_indices = np.unique(left_ids, return_inverse=True)
        partners, col_indices = np.unique(right_ids, return_inverse=True)
        shared_counts = np.zeros((len(items), len(partners)), np.int64)
        for word in np.intersect1d(left_words, right_words):
            left_mask = left_words == word
            right_mask = right_words == word
            shared_bits = np.bitwise_and.outer(
                left_bits[left_mask], right_bits[right_mask]
            ).view(np.uint64)
            shared_counts[
                np.ix_(row_indices[left_mask], col_indices[right_mask])
            ] += np.bitwise_count(shared_bits)
        k = min(count, len(partners))
        sort_keys = np.arange(len(partners)) - shared_counts * len(partners)
        top_indices = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
        columns = (
            np.repeat(items, k),
            partners[top_indices],
            np.take_along_axis(shared_counts, top_indices, axis=1),
        )
        return pa.record_batch(
            [column.ravel() for column in columns], ["delegate", "partner", "together"]
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                score_block_pair(left.values, right.values)
                for left, right in zip(*batch.columns)
            )

    schema = "delegate bigint, partner bigint, together bigint"
    return (
        _pair_overlapping_blocks(class_bitsets)
        .mapInArrow(score_partition, schema)
        .filter(F.col("together") > 0)
    )


def _pair_overlapping_blocks(class_bitsets: DataFrame) -> DataFrame:
    """Return the bitsets of every pair of class blocks that share a basket in the tier."""
    # Number the classes of a basket consecutively, so that unrelated baskets rarely share a block.
    first_basket = F.min(F.when(F.isnotnull("own_bits"), F.struct("word", "own_bits")))
    first_baskets = materialize(
        class_bitsets.groupBy("delegate").agg(first_basket.alias("first"))
    )
    numbered = with_row_number(first_baskets, ["first", "delegate"], "place", start=0)
    blocked_bitsets = class_bitsets.join(
        numbered.selectExpr("delegate", f"place DIV {BLOCK_CLASSES} AS block"),
        "delegate",
    )
    block_entries = F.collect_list(
        F.struct(F.col("delegate").cast("bigint"), "word", "bits")
    )
    blocks = materialize(
        blocked_bitsets.groupBy("block").agg(block_entries.alias("own"))
    )
    block_masks = materialize(
        blocked_bitsets.groupBy("block", "word").agg(F.bit_or("own_bits").alias("bits"))
    )
    overlaps = materialize(
        spread(block_masks, "block")
        .join(block_masks.toDF("other_block", "word", "other_bits"), "word")
        .filter("bits & other_bits != 0")
        .select("block", "other_block")
        .distinct()
    )
    block_pairs = overlaps.join(blocks, "block").join(
        blocks.toDF("other_block", "other"), "other_block"
    )
    return spread(block_pairs, "block", "other_block").select("own", "other")


def _add_large_basket_counts(pairs: DataFrame, bitsets: DataFrame) -> DataFrame:
    """Add shared large baskets to each pair's count, joining the item with fewer words first."""
    word_counts = materialize(bitsets.groupBy("item").count())
    is_narrower = F.col("width") <= F.col("partner_width")
    shared_counts = (
        pairs.join(word_counts.toDF("item", "width"), "item")
        .join(word_counts.toDF("partner", "partner_width"), "partner")
        .withColumn(
            "narrow", F.when(is_narrower, F.col("item")).otherwise(F.col("partner"))
        )
        .withColumn(
            "wide", F.when(is_narrower, F.col("partner")).otherwise(F.col("item"))
        )
        .join(bitsets.toDF("narrow", "word", "bits"), "narrow")
        .join(bitsets.toDF("wide", "word", "wide_bits"), ["wide", "word"])
        .selectExpr("item", "partner", "bit_count(bits & wide_bits) AS together")
    )
    total_count = F.sum("together").alias("together")
    return pairs.unionByName(shared_counts).groupBy("item", "partner").agg(total_count)
