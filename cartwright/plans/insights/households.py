"""Detect households and duplicate accounts from shared identifiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.model.shop import CUSTOMERS, ORDERS
from cartwright.operators.components import connected_components
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.ordered import top_n_per_key
from cartwright.plans.selections import read_events_by_type
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop

_IDENTIFIER_COLUMNS = ("kind", "value")


def linked_customer_groups(
    spark: SparkSession, data_dir: str, max_holders: int = 20
) -> DataFrame:
    """Group customers linked, directly or transitively, by a phone number or order IP address.

    Identifiers shared by more than ``max_holders`` customers, such as an office gateway, are
    treated as public and ignored. The group id is the smallest customer id in the group.
    """
    shop = Shop(spark, data_dir)
    # Keeping max_holders + 1 rows per identifier is enough to detect that it exceeds the limit.
    identifiers = top_n_per_key(
        _get_customer_identifiers(shop),
        _IDENTIFIER_COLUMNS,
        ["customer_id"],
        max_holders + 1,
    )
    by_identifier = Window.partitionBy(*_IDENTIFIER_COLUMNS)
    edges = (
        identifiers.withColumn("first_holder", F.min("customer_id").over(by_identifier))
        .withColumn("holders", F.count("*").over(by_identifier))
        .filter(F.col("holders") <= max_holders)
        .select("customer_id", "first_holder")
    )

    groups = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = materialize(
        groups.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    return (
        shop.read(CUSTOMERS)
        .select(F.col("id").alias("customer_id"))
        .join(groups, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .join(group_sizes, "group_id", "left")
        .select(
            "customer_id",
            "group_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _get_customer_identifiers(shop: Shop) -> DataFrame:
    """Return each existing customer's phone number and distinct order-creation IP addresses."""
    customers = shop.read(CUSTOMERS)
    orders = filter_with_parent(shop.read(ORDERS), "customer_id", customers)
    phones = customers.select(F.lit("phone"), F.col("phone").cast("binary"), "id")
    ip_addresses = (
        read_events_by_type(shop, ["created"])
        .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
        .select(F.lit("address"), "source_ip", "customer_id")
    )
    identifiers = phones.union(ip_addresses).toDF(*_IDENTIFIER_COLUMNS, "customer_id")
    return identifiers.filter(F.length("value") > 0).distinct()
