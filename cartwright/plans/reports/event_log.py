"""Order event log reports: lifecycle transitions and traffic by source network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.addresses import format_network, network_prefix
from cartwright.functions.text import fold
from cartwright.functions.times import micros_between
from cartwright.model.shop import ORDER_EVENTS, ORDERS
from cartwright.operators.running import (
    last_before,
    lower_median,
    with_running_aggregates,
)
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop


def order_event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and wait times for transitions between consecutive events of an order.

    The median is exact. Skewed keys, such as a heavily polled order or a common transition, are
    distributed across tasks.
    """
    events = Shop(spark, data_dir).read(ORDER_EVENTS)
    events = events.select(
        "id", "order_id", "created_at", fold(F.col("event_type")).alias("type")
    )
    previous = last_before(F.struct("type", "created_at"))
    lagged = with_running_aggregates(
        events, ["order_id"], ["created_at", "id"], previous=previous
    )
    transitions = materialize(
        lagged.filter(F.col("previous").isNotNull()).select(
            "order_id",
            F.col("previous.type").alias("from_type"),
            F.col("type").alias("to_type"),
            micros_between("previous.created_at", "created_at").alias("wait"),
        )
    )

    keys = ["from_type", "to_type"]
    medians = lower_median(transitions, keys, "wait").withColumnRenamed(
        "wait", "median_wait_us"
    )
    counts = transitions.groupBy(*keys).agg(
        F.count("*").alias("transitions_count"),
        F.count_distinct("order_id").alias("orders_count"),
        F.max("wait").alias("max_wait_us"),
    )
    return counts.join(medians, keys).select(
        *keys, "transitions_count", "orders_count", "median_wait_us", "max_wait_us"
    )


def event_traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, IP addresses, orders and customers per source network (IPv4 /24, IPv6 /48)."""
    shop = Shop(spark, data_dir)
    ip_order_stats = (
        shop.read(ORDER_EVENTS)
        .filter(F.length("source_ip").isin(4, 16))
        .groupBy("source_ip", "order_id")
        .agg(
            F.count("*").alias("events"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    order_customers = shop.read(ORDERS).select(
        F.col("id").alias("order_id"), "customer_id"
    )
    return (
        ip_order_stats.join(order_customers, "order_id", "left")
        .groupBy(network_prefix(F.col("source_ip")).alias("network"))
        .agg(
            F.sum("events").alias("events_count"),
            F.count_distinct("source_ip").alias("addresses_count"),
            F.count_distinct("order_id").alias("orders_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            F.min("first_at").alias("first_seen_at"),
            F.max("last_at").alias("last_seen_at"),
        )
        .withColumn("network", format_network(F.col("network")))
    )
