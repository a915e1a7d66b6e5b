"""Customer lookup and order history reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.json_values import number_text, with_json_fields
from cartwright.functions.money import TOTAL_TYPE, total
from cartwright.functions.text import fold, fold_string
from cartwright.functions.times import utc_month
from cartwright.model.shop import CUSTOMERS, ORDERS
from cartwright.operators.running import (
    last_before,
    sum_before,
    with_running_aggregates,
)
from cartwright.plans.selections import paid_orders
from cartwright.sources.warehouse import Shop


def customers_on_domain(
    spark: SparkSession, data_dir: str, domain: str = "example.com"
) -> DataFrame:
    """Return customers whose normalized email ends with the domain. Subdomains also match."""
    customers = Shop(spark, data_dir).read(CUSTOMERS)
    matches_domain = fold(F.col("email")).endswith(fold_string(domain))
    return customers.filter(matches_domain).select("id", "full_name", "email")


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders with sequence number, days since last order and running spend.

    Orders in any status are numbered, but only paid orders count toward spend.
    """
    orders = Shop(spark, data_dir).read(ORDERS)
    paid_amount = F.when(
        F.col("payment_status") == "paid", F.col("total_amount")
    ).otherwise(0)
    history = with_running_aggregates(
        orders.select("customer_id", "id", "created_at", paid_amount.alias("paid")),
        ["customer_id"],
        ["created_at", "id"],
        earlier_orders=sum_before(F.lit(1)),
        earlier_spend=sum_before(F.col("paid")),
        previous_at=last_before(F.col("created_at")),
    )
    return history.select(
        "customer_id",
        F.col("id").alias("order_id"),
        (F.col("earlier_orders") + 1).alias("pos"),
        "created_at",
        F.date_diff("created_at", "previous_at").alias("days_since_previous"),
        (F.col("earlier_spend") + F.col("paid"))
        .cast(TOTAL_TYPE)
        .alias("spend_to_date"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts, keyed by first payment month.

    Months are based on the payment time in UTC. Orders are pre-aggregated by customer and month,
    so each window partition has at most one row per month.
    """
    customer_months = (
        paid_orders(Shop(spark, data_dir))
        .filter(F.isnotnull("paid_at"))
        .groupBy("customer_id", utc_month(F.col("paid_at")).alias("month"))
        .agg(F.count("*").alias("orders"), total("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("buyers_count"),
        F.sum("orders").alias("orders_count"),
        total("amount").alias("paid_amount"),
    )
    # Every cohort member pays in the first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers_count").over(Window.partitionBy("cohort_month"))
    keys = cohorts.columns[:2]
    metrics = cohorts.columns[2:]
    retention = (F.col("buyers_count") / cohort_size).alias("retention")
    return cohorts.select(*keys, cohort_size.alias("cohort_size"), *metrics, retention)


def orders_over_customer_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled orders that exceed the limit in the customer's preferences.

    ``limits.max_order_amount`` is not enforced at order placement. Non-numeric limits are ignored.
    """
    shop = Shop(spark, data_dir)
    limits = with_json_fields(
        shop.read(CUSTOMERS), "preferences", limit="limits.max_order_amount"
    )
    order_limit = number_text(F.col("limit")).try_cast(TOTAL_TYPE).alias("order_limit")
    return (
        shop.read(ORDERS)
        .filter(F.col("status") != "cancelled")
        .join(
            limits.select(F.col("id").alias("customer_id"), order_limit), "customer_id"
        )
        .filter(F.col("total_amount") > F.col("order_limit"))
        .select(
            F.col("id").alias("order_id"), "customer_id", "total_amount", "order_limit"
        )
    )
