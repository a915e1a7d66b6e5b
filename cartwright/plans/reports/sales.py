"""Sales reports by customer and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import (
    get_variant_elements,
    extract_json_field,
    get_distinct_strings,
)
from cartwright.functions.money import total
from cartwright.functions.times import utc_date, utc_month
from cartwright.model.shop import CUSTOMERS, ORDERS
from cartwright.operators.frames import spread
from cartwright.operators.ordered import top_n_per_key
from cartwright.plans.selections import (
    paid_sales_upper_bound,
    paid_sales,
    select_product_columns,
    salt_bucket,
)
from cartwright.sources.warehouse import Shop

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""

BUYER_SKETCH_PRECISION = 15
TRAILING_WEEKS = 4


def top_product_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's largest paid order line and its product, or nulls if there is none.

    Ties are broken by lowest product ID, then by lowest order ID.
    """
    shop = Shop(spark, data_dir)
    candidates = (
        paid_sales(shop)
        .filter(F.isnotnull("category"))
        .withColumnsRenamed(
            {"top_product_id": "product_id", "top_line_total": "line_total"}
        )
    )
    sort_order = [F.desc("line_total"), "product_id", "order_id"]
    top_lines = top_n_per_key(candidates, ["customer_id"], sort_order, 1)
    titles = select_product_columns(shop, "title").withColumnRenamed(
        "title", "top_product"
    )
    customers = shop.read(CUSTOMERS).select(F.col("id").alias("customer_id"))
    return customers.join(
        top_lines.join(titles, "product_id"), "customer_id", "left"
    ).select("customer_id", "order_id", "product_id", "top_product", "line_total")


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid revenue, discounts, orders and buyers by month and category.

    Monthly totals use the category ``all``. Lines with no matching product use ``unknown``.
    """
    shop = Shop(spark, data_dir)
    max_rows = paid_sales_upper_bound(shop)
    keys = ["month_start", "category", "customer_id"]
    sums = [F.sum(name).alias(name) for name in ("units", "revenue", "undiscounted")]
    orders_count = F.sum("orders_count").alias("orders_count")
    # Aggregate by order first. Two distinct counts in one aggregation would triple the rows.
    rollup_categories = F.array(F.coalesce("category", F.lit("unknown")), F.lit("all"))
    per_order = (
        paid_sales(shop)
        .filter(F.isnotnull("paid_at"))
        .withColumn("month_start", utc_month(F.col("paid_at")))
        .withColumn("category", F.explode(rollup_categories))
        .groupBy(*keys, "order_id")
        .agg(*sums)
    )
    # Buyer cardinality grows with the data, so size partitions by row count. Salt to handle skew.
    partials = (
        spread(
            per_order.withColumn("share", salt_bucket("order_id")),
            *keys,
            "share",
            size=max_rows,
        )
        .groupBy(*keys, "share")
        .agg(*sums, F.count("*").alias("orders_count"))
    )
    per_buyer = (
        spread(partials, *keys, size=max_rows).groupBy(*keys).agg(*sums, orders_count)
    )
    return per_buyer.groupBy("month_start", "category").agg(
        F.coalesce(F.sum("orders_count"), F.lit(0)).alias("orders_count"),
        F.count("customer_id").alias("buyers_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        total(F.col("undiscounted") - F.col("revenue")).alias("discount_amount"),
    )


def favorite_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's paid spend that is in their favorite categories.

    Favorites are the string elements of ``preferences.favorite_categories``, matched exactly.
    """
    shop = Shop(spark, data_dir)
    category_spend = (
        paid_sales(shop)
        .filter(F.isnotnull("category"))
        .groupBy("customer_id", "category")
        .agg(total("revenue").alias("amount"))
    )
    favorites = get_distinct_strings(
        get_variant_elements(
            extract_json_field(F.col("preferences"), "favorite_categories")
        )
    )
    customers = shop.read(CUSTOMERS).select(
        F.col("id").alias("customer_id"), favorites.alias("favorites")
    )
    favorite_amount = F.when(
        F.array_contains("favorites", F.col("category")), F.col("amount")
    )
    share = F.try_divide(
        F.col("favorite_revenue").cast("double"), F.col("revenue").cast("double")
    )
    return (
        category_spend.join(customers, "customer_id")
        .groupBy("customer_id")
        .agg(
            total("amount").alias("revenue"),
            total(favorite_amount).alias("favorite_revenue"),
        )
        .withColumn("favorite_share", share)
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order total quantiles by month and payment status in a single pass."""
    quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    month_start = F.trunc(F.col("created_at").cast("date"), "month").alias(
        "month_start"
    )
    orders = Shop(spark, data_dir).read(ORDERS)
    return orders.groupBy(month_start, "payment_status").agg(
        F.count("*").alias("orders_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category for each week and the trailing four weeks.

    Sales are scanned once into weekly HyperLogLog sketches, then merged for the trailing window.
    """
    shop = Shop(spark, data_dir)
    week_start = F.trunc(utc_date(F.col("paid_at")), "week")
    weekly_sketches = (
        paid_sales(shop)
        .filter(F.isnotnull("paid_at") & F.isnotnull("category"))
        .groupBy("category", week_start.alias("week_start"))
        .agg(
            F.sum("lines_count").alias("lines"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_PRECISION).alias("buyers"),
        )
    )
    is_current_week = F.col("age") == 0
    trailing_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        weekly_sketches.withColumn("age", F.explode(F.lit(list(range(TRAILING_WEEKS)))))
        .groupBy(
            "category", F.date_add("week_start", F.col("age") * 7).alias("week_start")
        )
        .agg(
            F.max(F.when(is_current_week, F.col("lines"))).alias("lines_count"),
            F.max(F.when(is_current_week, F.hll_sketch_estimate("buyers"))).alias(
                "buyers_week"
            ),
            trailing_buyers.alias("buyers_four_weeks"),
        )
        .filter(F.col("lines_count").isNotNull())
    )
