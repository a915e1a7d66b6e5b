"""Level-wise mining of bounded-size frequent itemsets over projected baskets.

This follows Agarwal, Aggarwal and Prasad, "A Tree Projection Algorithm for Generation of Frequent
Item Sets" (2001). MLlib's FP-growth has no limit on itemset size, so a handful of large, similar
baskets would make it enumerate exponentially many itemsets.

Projection is quadratic in basket size, so the largest baskets are deferred. As long as they are too
few to make an itemset frequent by themselves, every frequent itemset is found in the other baskets
at a threshold lowered by the number deferred. Only those itemsets are then counted in the large
baskets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.cooccurrence import items_after
from cartwright.operators.frames import spread, union_all
from cartwright.operators.ordered import with_row_number
from cartwright.sources.scratch import materialize

MAX_DIRECT_BASKET = 256
"""Baskets with up to this many frequent items are always projected."""


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    min_support: Fraction,
    max_size: int,
    max_direct_basket: int = MAX_DIRECT_BASKET,
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` items that meet both frequency thresholds.

    ``basket_items`` has ``basket`` and ``item`` columns and may contain duplicates. The result has
    ``items`` in ascending order, ``baskets`` and ``support``. Baskets are collected into arrays
    only after infrequent items are removed; at most ``rows per basket / min_support`` items remain,
    regardless of data size.
    """
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )

    basket_counts = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )
    basket_counts = materialize(spread(basket_counts, "rest"))

    size_limit, num_deferred = _find_basket_size_cutoff(
        basket_counts, max_direct_basket, at_most=min_count // 2
    )
    is_large = F.size("rest") > size_limit
    itemsets = _mine_itemsets_by_projection(
        basket_counts.filter(~is_large), min_count - num_deferred, max_size
    )
    if num_deferred:
        itemsets = _add_large_basket_counts(
            itemsets, basket_counts.filter(is_large)
        ).filter(F.col("baskets") >= min_count)
    return itemsets.withColumn("support", F.col("baskets") / total_baskets)


def _find_basket_size_cutoff(
    basket_counts: DataFrame, min_cutoff: int, at_most: int
) -> tuple[int, int]:
    """Double ``min_cutoff`` until no more than ``at_most`` baskets exceed it.

    Return the cutoff and the number of baskets above it.
    """
    required_doublings = F.length(F.bin(F.floor((F.size("rest") - 1) / min_cutoff)))
    large_baskets = basket_counts.filter(F.size("rest") > min_cutoff)
    counts_by_doublings = dict(
        large_baskets.groupBy(required_doublings).sum("baskets").collect()
    )
    num_doublings = 0
    num_exceeding = sum(counts_by_doublings.values())
    while num_exceeding > at_most:
        num_doublings += 1
        num_exceeding -= counts_by_doublings.get(num_doublings, 0)
    return min_cutoff * 2**num_doublings, num_exceeding


def _mine_itemsets_by_projection(
    basket_counts: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    # Each row represents the baskets that contain `prefix` and have the later candidates in `rest`.
    projected = basket_counts.withColumn("prefix", F.slice("rest", 1, 0))
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            projected = _prune_candidates(projected, levels[-1])
        projected = _extend_prefixes(projected)
        counts = (
            projected.select("prefix", F.explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
    items = F.array_append("prefix", F.col("item")).alias("items")
    return union_all(levels).select(items, "baskets")


def _add_large_basket_counts(
    itemsets: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add the large baskets containing each itemset to its count, by intersecting item bitsets."""
    expanded = large_baskets.select(
        "rest", F.explode(F.sequence(F.lit(1), "baskets")).alias("copy")
    )
    item_bits = with_row_number(
        expanded, ["rest", "copy"], "place", start=0
    ).selectExpr(
        "explode(rest) AS item",
        "place DIV 64 AS word",
        "shiftleft(1L, int(place % 64)) AS bit",
    )
    bitsets = materialize(
        item_bits.groupBy("item", "word").agg(F.bit_or("bit").alias("bits"))
    )
    large_counts = (
        itemsets.select("items", F.explode("items").alias("item"))
        .join(bitsets, "item")
        .groupBy("items", "word")
        .agg(
            F.bit_count(F.bit_and("bits")).alias("baskets"),
            F.count("*").alias("present"),
        )
        .filter(F.col("present") == F.size("items"))
        .select("items", "baskets")
    )
    return (
        itemsets.unionByName(large_counts)
        .groupBy("items")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per candidate item except the last, with that item appended to the prefix."""
    exploded = projected.select("*", F.posexplode("rest").alias("index", "item"))
    return exploded.filter(F.col("index") < F.size("rest") - 1).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        items_after(F.col("rest"), F.col("index")).alias("rest"),
        "baskets",
    )


def _prune_candidates(projected: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep the candidates that are frequent together with the prefix; no others can extend it."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    # Materialize first: Spark splits a skewed prefix only in a join of two plain inputs.
    return (
        projected.join(
            materialize(extensions.filter(F.size("extensions") > 1)), "prefix"
        )
        .withColumn("rest", F.array_intersect("rest", "extensions"))
        .drop("extensions")
    )
