"""Streaming jobs over the event feed. Each returns its output table once the query terminates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import TOTAL_TYPE
from cartwright.functions.text import fold, is_any_of
from cartwright.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_hour,
)
from cartwright.model.raw import EVENT_FEED
from cartwright.model.shop import ACCEPTED_EVENT_TYPES, ORDER_EVENTS, ORDERS
from cartwright.model.table import DerivedColumn, Table, fields
from cartwright.operators.keys import build_key_range_filter
from cartwright.plans.ingest.admission import get_quarantine_table
from cartwright.plans.ingest.events import judge_messages
from cartwright.plans.reports.revenue import (
    ReportParams,
    monthly_customer_revenue,
    selected_category_sales,
)
from cartwright.sources.changes import TableChange, append, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.runner import (
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

LATE_AFTER_SECONDS = 600

FEED_LOG = Table(
    "feed_log",
    fields(message_id="bigint") + ORDER_EVENTS.fields[1:],
    key=("message_id",),
    derived=(
        DerivedColumn("event_date", "date", lambda col: utc_date(col("created_at"))),
    ),
)
FEED_LOG_QUARANTINE = Table(
    "feed_log_quarantine", get_quarantine_table(EVENT_FEED).fields, sparse=True
)

HOURLY_EVENT_COUNTS = Table(
    "hourly_event_counts",
    fields(
        hour_start="timestamp",
        event_type="string",
        events_count="bigint",
        late_count="bigint",
    ),
    key=("hour_start", "event_type"),
)

ORDER_STATES = Table(
    "order_states",
    fields(
        order_id="bigint",
        events_count="bigint",
        first_event_at="timestamp",
        last_event_at="timestamp",
        last_event_type="string",
        accepted_events_count="bigint",
    ),
    key=("order_id",),
)

CONFIRMED_REVENUE = Table(
    "confirmed_revenue",
    fields(
        month_start="date",
        customer_id="bigint",
        orders_count="bigint",
        items_count="bigint",
        revenue=TOTAL_TYPE,
        last_paid_at="timestamp",
    ),
    key=("month_start", "customer_id"),
)


def stream_ingest_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append deduplicated, valid messages for known orders to ``feed_log``; quarantine the rest."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        # Filter by key range so a small batch needs only a short scan, not a shuffle of all orders.
        order_ids_df = batch_df.select(F.col("order_id").alias("id"))
        candidates_df = (
            warehouse.read(ORDERS)
            .select("id")
            .filter(build_key_range_filter(order_ids_df, "id"))
        )
        orders_df = materialize(
            candidates_df.join(order_ids_df.distinct(), "id", "left_semi")
        )
        validated_df = materialize(judge_messages(batch_df, orders_df))
        is_valid = F.col("outcome").isNull()
        return [
            append(
                FEED_LOG,
                validated_df.filter(is_valid).withColumn(
                    "source_ip", F.col("packed_ip")
                ),
            ),
            append(FEED_LOG_QUARANTINE, validated_df.filter(~is_valid)),
        ]

    messages_df = deduplicate_stream(
        read_stream(warehouse, EVENT_FEED, pace), "message_id"
    )
    run_stream(warehouse, FEED_LOG.name, messages_df, plan_batch, pace)
    feed_log_df = warehouse.read(FEED_LOG).withColumn(
        "source_ip", F.lower(F.hex("source_ip"))
    )
    return feed_log_df.withColumnRenamed("source_ip", "ip_hex")


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count total and late messages per event type and event-time hour.

    A message is late if it was received more than ten minutes after its event time. It still counts
    toward its event-time hour. Event types are normalized with ``fold``, and the counts are
    upserted into ``hourly_event_counts``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    delay_micros = micros_between("created_at", "received_at")
    messages_df = (
        read_stream(warehouse, EVENT_FEED, pace)
        .dropna(subset=["created_at", "event_type"])
        .select(
            "message_id",
            utc_hour(F.col("created_at")).alias("hour_start"),
            fold(F.col("event_type")).alias("event_type"),
            (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("is_late"),
        )
    )
    counts_df = (
        deduplicate_stream(messages_df, "message_id")
        .groupBy(*HOURLY_EVENT_COUNTS.key)
        .agg(
            F.count("*").alias("events_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    return _upsert_streaming_aggregate(warehouse, HOURLY_EVENT_COUNTS, counts_df, pace)


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track each order's event counts and latest event. Late events never overwrite newer ones."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    messages_df = (
        read_stream(warehouse, EVENT_FEED, pace)
        .dropna(subset=["order_id", "created_at", "event_type"])
        .select(
            "message_id",
            "order_id",
            "created_at",
            fold(F.col("event_type")).alias("type"),
        )
    )
    states_df = (
        deduplicate_stream(messages_df, "message_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("events_count"),
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
            F.max_by("type", F.struct("created_at", "message_id")).alias(
                "last_event_type"
            ),
            F.count_if(F.col("type").isin(*ACCEPTED_EVENT_TYPES)).alias(
                "accepted_events_count"
            ),
        )
    )
    return _upsert_streaming_aggregate(warehouse, ORDER_STATES, states_df, pace)


def stream_customer_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    terms: ReportParams = ReportParams(),
) -> DataFrame:
    """Update monthly customer revenue for the report's categories as orders are confirmed.

    Each order is counted once, using its stored values at the time its first accepted message
    arrives. Only the categories and event types in ``terms`` are used.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    # Join inside the batch: a stream-static join would shuffle all sales even for a small batch.
    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        sales_df = selected_category_sales(warehouse, terms).filter(
            build_key_range_filter(batch_df, "order_id")
        )
        increment_df = monthly_customer_revenue(
            sales_df.join(batch_df, "order_id", "left_semi")
        )
        totals_df = warehouse.read(CONFIRMED_REVENUE)
        return [
            merge(
                CONFIRMED_REVENUE,
                _accumulate_revenue(totals_df, materialize(increment_df)),
            )
        ]

    is_accepted = is_any_of(F.col("event_type"), terms.event_types)
    accepted_df = read_stream(warehouse, EVENT_FEED, pace).filter(is_accepted)
    order_ids_df = deduplicate_stream(
        accepted_df.select("order_id").dropna(), "order_id"
    )
    run_stream(warehouse, CONFIRMED_REVENUE.name, order_ids_df, plan_batch, pace)
    return warehouse.read(CONFIRMED_REVENUE)


def _accumulate_revenue(totals_df: DataFrame, increment_df: DataFrame) -> DataFrame:
    """Return updated running totals for each month and customer in ``increment_df``."""
    key_cols = list(CONFIRMED_REVENUE.key)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("orders_count", "items_count", "revenue")
    )
    return (
        increment_df.unionByName(totals_df.join(increment_df, key_cols, "left_semi"))
        .groupBy(*key_cols)
        .agg(*sum_exprs, F.max("last_paid_at").alias("last_paid_at"))
    )


def _upsert_streaming_aggregate(
    warehouse: Warehouse, table: Table, groups: DataFrame, pace: Pace
) -> DataFrame:
    """Run a streaming aggregation, upserting each micro-batch's updated groups into a table."""
    run_stream(
        warehouse, table.name, groups, lambda batch_df: [merge(table, batch_df)], pace
    )
    return warehouse.read(table)
