"""Back-office order listings and reconciliation of orders against the event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.addresses import format_address
from cartwright.functions.json_values import number_text, string_value, with_json_fields
from cartwright.functions.labels import has_label, label_ordinal
from cartwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from cartwright.functions.text import is_any_of
from cartwright.model.layouts import ORDERS_BY_STATUS
from cartwright.model.shop import (
    ACCEPTED_EVENT_TYPES,
    CUSTOMERS,
    ORDER_EVENTS,
    ORDER_STATUSES,
    ORDERS,
)
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.ordered import top_n_per_key
from cartwright.plans.selections import read_events_by_type
from cartwright.sources.warehouse import Shop


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customer names, sorted by order ID."""
    shop = Shop(spark, data_dir)
    customer_names = shop.read(CUSTOMERS).select(
        F.col("id").alias("customer_id"), "full_name"
    )
    return (
        _read_orders(shop)
        .join(customer_names, "customer_id")
        .select("order_id", "order_number", "full_name", "status", "total_amount")
        .orderBy("order_id")
    )


def orders_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their events, sorted by order ID and event ID."""
    shop = Shop(spark, data_dir)
    orders = _read_orders(shop).select("order_id", "order_number", "status")
    events = shop.read(ORDER_EVENTS).select(
        "order_id", F.col("id").alias("event_id"), "event_type", "source_ip"
    )
    # Use an inner join plus an anti join: Spark can't split skew on the right side of a left join.
    without_events = orders.join(
        events.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        union_with_missing_columns(orders.join(events, "order_id"), without_events)
        .orderBy("order_id", "event_id")
        .withColumn("source_ip", format_address(F.col("source_ip")))
    )


def orders_ready_to_pack(
    spark: SparkSession, data_dir: str, status: str = "paid"
) -> DataFrame:
    """Return orders with the given status, by default paid orders awaiting packing."""
    orders = Shop(spark, data_dir).read_arranged(ORDERS_BY_STATUS)
    return orders.filter(has_label("status", status)).select(
        F.col("id").alias("order_id"),
        "order_number",
        "status",
        "payment_status",
        "total_amount",
    )


def latest_orders_by_status(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest orders per status, with the status's ordinal in the order lifecycle."""
    orders = Shop(spark, data_dir).read_arranged(ORDERS_BY_STATUS)
    if statuses is not None:
        orders = orders.filter(has_label("status", *statuses))
    latest_orders = top_n_per_key(
        orders, ["status"], [F.desc("created_at"), F.desc("id")], limit
    )
    status_no = label_ordinal(F.col("status"), ORDER_STATUSES).alias("status_no")
    return latest_orders.select(
        "id", status_no, "status", "pos", "order_number", "created_at"
    )


def paid_orders_without_event(
    spark: SparkSession,
    data_dir: str,
    event_types: Sequence[str] = ACCEPTED_EVENT_TYPES,
) -> DataFrame:
    """Return paid orders with no confirmation event, which the revenue report excludes."""
    shop = Shop(spark, data_dir)
    event_stats = (
        shop.read(ORDER_EVENTS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("other_events"),
            F.bool_or(is_any_of(F.col("event_type"), event_types)).alias(
                "is_confirmed"
            ),
        )
    )
    return (
        _read_orders(shop)
        .filter(F.col("payment_status") == "paid")
        .join(event_stats, "order_id", "left")
        .fillna({"other_events": 0, "is_confirmed": False})
        .filter(~F.col("is_confirmed"))
        .select("order_id", "order_number", "paid_at", "total_amount", "other_events")
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose logged payments minus refunds differ from the expected amount.

    The expected amount is the order total for paid orders and zero otherwise. Only events whose
    payload has a string ``transaction_id`` and a numeric ``amount`` count, and transactions are
    deduplicated. An order whose logged amount overflows is reported with a null ``logged_amount``.
    """
    shop = Shop(spark, data_dir)
    signed = F.when(F.col("kind") == "paid", F.col("amount")).otherwise(
        -F.col("amount")
    )
    net_amount = F.when(F.count("amount") == F.count("*"), F.try_sum(signed)).try_cast(
        TOTAL_TYPE
    )
    logged_totals = (
        _deduplicated_transactions(shop)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("transactions_count"), net_amount.alias("logged_amount")
        )
    )
    expected_amount = F.when(
        F.col("payment_status") == "paid", F.col("total_amount")
    ).otherwise(0)
    return (
        _read_orders(shop)
        .join(logged_totals, "order_id", "left")
        .withColumn(
            "logged_amount", F.nvl2("transactions_count", "logged_amount", F.lit(0))
        )
        .fillna({"transactions_count": 0})
        .select(
            *logged_totals.columns,
            expected_amount.cast(AMOUNT_TYPE).alias("expected_amount")
        )
        .withColumn(
            "difference", F.expr("logged_amount - expected_amount").try_cast(TOTAL_TYPE)
        )
        .filter(~F.col("difference").eqNullSafe(0))
    )


def _read_orders(shop: Shop) -> DataFrame:
    return shop.read(ORDERS).withColumnRenamed("id", "order_id")


def _deduplicated_transactions(shop: Shop) -> DataFrame:
    """Deduplicate payments and refunds, keeping the amount from the event with the lowest ID."""
    events = read_events_by_type(shop, ["paid", "refunded"]).withColumnRenamed(
        "event_type_key", "kind"
    )
    return (
        with_json_fields(
            events, "payload", transaction_id="transaction_id", amount="amount"
        )
        .withColumn("transaction_id", string_value(F.col("transaction_id")))
        .withColumn("amount", number_text(F.col("amount")))
        .dropna(subset=["transaction_id", "amount"])
        .groupBy("order_id", "kind", "transaction_id")
        .agg(F.min_by(F.col("amount").try_cast("decimal(38,2)"), "id").alias("amount"))
    )
