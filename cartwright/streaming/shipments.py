"""Match payments to their subsequent shipments.

A stream-stream outer join would require a watermark and therefore drop very late shipments.
Instead, both event types are persisted and each micro-batch rematches the payments it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import fold
from cartwright.functions.times import MICROS_PER_SECOND, micros_between
from cartwright.model.raw import EVENT_FEED
from cartwright.model.table import Table, fields
from cartwright.operators.running import last_before, with_running_aggregates
from cartwright.plans.selections import prune_history_for_batch
from cartwright.sources.changes import TableChange, append, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.runner import (
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

MILESTONES = Table(
    "order_milestones",
    fields(
        message_id="bigint",
        order_id="bigint",
        created_at="timestamp",
        is_payment="boolean",
    ),
    key=("message_id",),
)

PAYMENT_SHIPMENTS = Table(
    "payment_shipments",
    fields(
        message_id="bigint",
        order_id="bigint",
        paid_at="timestamp",
        shipped_at="timestamp",
        wait_seconds="bigint",
    ),
    key=("message_id",),
)


def stream_paid_to_shipped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    within: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Match each payment event to its order's first shipment in the ``within`` window, if any."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        events_df = prune_history_for_batch(
            warehouse, MILESTONES, "order_id", batch_df
        ).unionByName(batch_df)
        matched_df = _rematch_payment_shipments(events_df, batch_df, within)
        return [append(MILESTONES, batch_df), merge(PAYMENT_SHIPMENTS, matched_df)]

    milestones_df = (
        read_stream(warehouse, EVENT_FEED, pace)
        .dropna(subset=["order_id", "created_at"])
        .withColumn("type", fold(F.col("event_type")))
        .filter(F.col("type").isin("paid", "shipped"))
        .withColumn("is_payment", F.col("type") == "paid")
        .select(*MILESTONES.field_names)
    )
    deduplicated_df = deduplicate_stream(milestones_df, "message_id")
    run_stream(warehouse, PAYMENT_SHIPMENTS.name, deduplicated_df, plan_batch, pace)
    return warehouse.read(PAYMENT_SHIPMENTS)


def _rematch_payment_shipments(
    events_df: DataFrame, batch_df: DataFrame, within: timedelta
) -> DataFrame:
    """Recompute matches for new payments and for payments that a new shipment could match."""
    event_time = F.col("created_at")
    time_bounds_df = materialize(
        batch_df.groupBy("order_id").agg(
            (F.min(event_time) - within).alias("since"),
            F.max(event_time).alias("until"),
        )
    )
    is_in_range = event_time.between(F.col("since"), F.col("until") + within)
    candidates_df = materialize(
        events_df.join(time_bounds_df, "order_id").filter(is_in_range)
    )

    # In descending time order, the last preceding shipment is the first at or after the payment.
    latest_first = [event_time.desc(), "is_payment", "message_id"]
    next_shipment = last_before(F.when(~F.col("is_payment"), event_time))
    with_next_shipment_df = with_running_aggregates(
        candidates_df, ["order_id"], latest_first, next_shipment=next_shipment
    )
    shipped_at = F.when(
        F.col("next_shipment") <= event_time + within, F.col("next_shipment")
    )
    return with_next_shipment_df.filter(
        F.col("is_payment") & (event_time <= F.col("until"))
    ).select(
        "message_id",
        "order_id",
        event_time.alias("paid_at"),
        shipped_at.alias("shipped_at"),
        F.floor(micros_between(event_time, shipped_at) / MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )
