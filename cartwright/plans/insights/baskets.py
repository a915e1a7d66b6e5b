"""Market basket analysis. A basket is the set of products in one order."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.shop import ORDER_ITEMS
from cartwright.operators.cooccurrence import find_top_partners
from cartwright.operators.itemsets import find_frequent_itemsets
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop


def products_bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return the most frequently co-purchased products for each product, with their lift.

    All orders are included, regardless of size. A ``lift`` of 1 indicates independence.
    """
    basket_items = to_basket_items(Shop(spark, data_dir).read(ORDER_ITEMS))
    item_counts = materialize(
        basket_items.groupBy("item").agg(
            F.count_distinct("basket").alias("item_baskets")
        )
    )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("together")
        / F.col("item_baskets")
        * total_baskets
        / F.col("partner_baskets")
    )
    return (
        find_top_partners(basket_items, partners, min_orders)
        .join(item_counts, "item")
        .join(item_counts.toDF("partner", "partner_baskets"), "partner")
        .select(
            F.col("item").alias("product_id"),
            "pos",
            F.col("partner").alias("partner_id"),
            F.col("together").alias("orders_together"),
            lift.alias("lift"),
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two or more products, as candidates for bundles.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least
    ``min_share``. Subsets are included too.
    """
    basket_items = to_basket_items(Shop(spark, data_dir).read(ORDER_ITEMS))
    return find_frequent_itemsets(basket_items, min_orders, min_share, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders_count"),
        "support",
    )


def to_basket_items(order_lines: DataFrame) -> DataFrame:
    """Project order lines to ``basket`` and ``item`` columns."""
    return order_lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
