"""Cancel unpaid orders and reverse their stock deductions and loyalty points."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import resolve_batch_time, timestamp_literal
from cartwright.model.layouts import ORDERS_BY_STATUS
from cartwright.model.ledgers import POINTS_LEDGER, STOCK_LEDGER
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDERS, PRODUCTS
from cartwright.operators.adjustments import increment_column
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.keys import with_new_ids
from cartwright.sources.changes import append, merge, update
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse

# Event logged for each order cancelled by this job.
CANCELLED_EVENT_TYPE = "cancelled"
CANCELLED_EVENT_PAYLOAD = {
    "actor": "cancel_unpaid_orders",
    "reason": "not paid in time",
}


def cancel_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    placed_before: datetime = datetime(2026, 6, 15),
    now: datetime | None = None,
) -> DataFrame:
    """Cancel new, unpaid orders created before ``placed_before`` and release their stock.

    Only ledger entries are reversed, so an order that was loaded but never deducted or credited
    releases nothing. Points are debited down to a minimum balance of zero and cannot be accrued
    again. One event is logged per order. The job is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    is_unpaid = (F.col("status") == "new") & (F.col("payment_status") == "waiting")
    is_before_cutoff = F.col("created_at") < timestamp_literal(
        placed_before, "timestamp_ntz"
    )
    overdue_orders = materialize(
        warehouse.read_arranged(ORDERS_BY_STATUS).filter(is_unpaid & is_before_cutoff)
    )
    stock_entries = materialize(
        filter_with_parent(warehouse.read(STOCK_LEDGER), "order_id", overdue_orders)
    )

    orders = overdue_orders.select(F.col("id").alias("order_id"), "customer_id")
    order_points = orders.join(warehouse.read(POINTS_LEDGER), "order_id", "left")
    events = with_new_ids(
        order_points.withColumn("points_forfeited", F.zeroifnull("points")),
        ["order_id"],
        warehouse.read(ORDER_EVENTS),
    ).withColumns(
        {
            "event_type": F.lit(CANCELLED_EVENT_TYPE),
            "payload": F.lit(json.dumps(CANCELLED_EVENT_PAYLOAD)),
        }
    )

    stock_deltas = stock_entries.select("product_id", "quantity")
    points_deltas = events.select("customer_id", -F.col("points_forfeited"))
    debited_customers = increment_column(
        warehouse.read(CUSTOMERS), "loyalty_points", points_deltas
    )
    clamped_balance = F.greatest("loyalty_points", F.lit(0))
    warehouse.publish(
        [
            merge(ORDERS, overdue_orders.withColumn("status", F.lit("cancelled"))),
            update(
                PRODUCTS,
                increment_column(
                    warehouse.read(PRODUCTS), "stock_quantity", stock_deltas
                ),
            ),
            update(
                CUSTOMERS,
                debited_customers.withColumn("loyalty_points", clamped_balance),
            ),
            merge(STOCK_LEDGER, stock_entries.withColumn("quantity", F.lit(0))),
            merge(POINTS_LEDGER, orders.withColumn("points", F.lit(0))),
            append(
                ORDER_EVENTS,
                ORDER_EVENTS.with_defaults(events, resolve_batch_time(now)),
            ),
        ]
    )

    units_by_order = stock_entries.groupBy("order_id").agg(
        F.sum("quantity").alias("units")
    )
    return events.join(units_by_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.col("id").alias("event_id"),
        F.zeroifnull("units").alias("units_freed"),
        "points_forfeited",
    )
