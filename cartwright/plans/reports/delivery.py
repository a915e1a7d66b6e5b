"""Delivery planning reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import string_value, with_json_fields
from cartwright.functions.money import total
from cartwright.functions.times import SECONDS_PER_HOUR, second_of_day
from cartwright.model.shop import ORDER_ITEMS, ORDERS
from cartwright.plans.selections import select_product_columns
from cartwright.sources.warehouse import Shop


def city_courier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, cancellations, paid amounts and untracked shipments by city and courier.

    Orders without a city or courier, such as digital orders, are grouped under a null key.
    """
    orders = Shop(spark, data_dir).read(ORDERS)
    status = F.col("status")
    json_paths = {
        "city": "city",
        "company": "courier.company",
        "tracking": "courier.tracking",
    }
    is_untracked = (
        status.isin("shipped", "completed") & string_value(F.col("tracking")).isNull()
    )
    paid_amount = F.when(F.col("payment_status") == "paid", F.col("total_amount"))
    return (
        with_json_fields(orders, "delivery_details", **json_paths)
        .groupBy(
            string_value(F.col("city")).alias("city"),
            string_value(F.col("company")).alias("courier_company"),
        )
        .agg(
            F.count("*").alias("orders_count"),
            F.count_if(status == "cancelled").alias("cancelled_count"),
            F.count_if(is_untracked).alias("untracked_count"),
            total(paid_amount).alias("paid_amount"),
        )
    )


def delivery_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and weight of non-cancelled orders per delivery date and hour.

    An order counts toward every hour its delivery window overlaps (start inclusive, end
    exclusive). Orders are aggregated by window before each window is exploded into hours.
    """
    shop = Shop(spark, data_dir)
    order_weights = (
        shop.read(ORDER_ITEMS)
        .join(select_product_columns(shop, "weight_grams"), "product_id")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint") * F.col("weight_grams")).alias(
                "weight"
            )
        )
    )
    window_columns = ["delivery_date", "delivery_time_from", "delivery_time_to"]
    window_totals = (
        shop.read(ORDERS)
        .filter(F.col("status") != "cancelled")
        .select(F.col("id").alias("order_id"), *window_columns)
        .dropna()
        .join(order_weights, "order_id", "left")
        .groupBy(*window_columns)
        .agg(
            F.count("*").alias("orders"), F.sum(F.zeroifnull("weight")).alias("weight")
        )
    )

    first_sec = second_of_day(F.col("delivery_time_from"))
    last_sec = second_of_day(F.col("delivery_time_to")) - 1
    hours = F.sequence(
        *((sec / SECONDS_PER_HOUR).cast("int") for sec in (first_sec, last_sec))
    )
    return (
        window_totals.withColumn(
            "hour_of_day", F.explode(F.when(first_sec <= last_sec, hours))
        )
        .groupBy("delivery_date", "hour_of_day")
        .agg(
            F.sum("orders").alias("orders_count"), F.sum("weight").alias("weight_grams")
        )
    )
