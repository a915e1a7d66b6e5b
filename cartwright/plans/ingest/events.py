"""Load the event feed into the order event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.addresses import pack_address
from cartwright.model.raw import EVENT_FEED
from cartwright.model.shop import ORDER_EVENTS, ORDERS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.keys import with_match_flag
from cartwright.plans.ingest.admission import (
    deduplicate_and_assign_ids,
    null_unless_loaded,
    is_loaded,
    with_validation_outcome,
    get_quarantine_table,
)
from cartwright.plans.selections import prune_history_for_batch
from cartwright.sources.changes import PlannedStep, append, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

MESSAGE_OUTCOMES = Table(
    "message_outcomes",
    fields(message_id="bigint", outcome="string", event_id="bigint", ip_hex="string"),
    key=("message_id",),
)
"""Messages with a final outcome. Needed for deduplication, as the event log has no message ids."""


def load_order_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each valid ``event_feed`` message for a known order to the event log exactly once.

    An unparseable IP address is stored as null and does not reject the event. Returns one outcome
    per message; a message loaded by an earlier run keeps its original outcome. An orphan stays in
    quarantine until the first run that finds its order, which loads and reports it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(plan_event_load(warehouse))


def plan_event_load(shop: Shop) -> PlannedStep:
    """Build the report and table changes for ``load_order_events``."""
    feed = shop.read(EVENT_FEED)
    processed = prune_history_for_batch(shop, MESSAGE_OUTCOMES, "message_id", feed)
    quarantine_table = get_quarantine_table(EVENT_FEED)
    orphans_to_retry = shop.read(quarantine_table).filter(F.col("outcome") == "orphan")
    if shop.is_published(quarantine_table):
        orphans_to_retry = materialize(
            filter_with_parent(orphans_to_retry, "order_id", shop.read(ORDERS))
        )
    messages = feed.unionByName(EVENT_FEED.conform(orphans_to_retry)).dropDuplicates(
        ["message_id"]
    )
    validated = judge_messages(
        messages.join(processed, "message_id", "left_anti"), shop.read(ORDERS)
    )
    resolved = deduplicate_and_assign_ids(
        validated, EVENT_FEED, ORDER_EVENTS, shop.read(ORDER_EVENTS)
    )

    events = resolved.filter(is_loaded()).withColumn("source_ip", F.col("packed_ip"))
    report_columns = null_unless_loaded(
        event_id=F.col("id"), ip_hex=F.lower(F.hex("packed_ip"))
    )
    outcomes = resolved.select("message_id", "outcome", *report_columns)
    quarantine_updates = union_with_missing_columns(
        resolved.filter(~is_loaded()),
        orphans_to_retry.withColumn("outcome", F.lit("loaded")),
    )
    return PlannedStep(
        outcomes.unionByName(processed.join(messages, "message_id", "left_semi")),
        [
            append(ORDER_EVENTS, events),
            append(MESSAGE_OUTCOMES, outcomes.filter(F.col("outcome") != "orphan")),
            merge(quarantine_table, quarantine_updates, remove_if=is_loaded()),
        ],
    )


def judge_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag invalid and orphan messages, and add the binary source IP as ``packed_ip``."""
    flagged = with_match_flag(messages, "has_order", "order_id", orders.select("id"))
    validated = with_validation_outcome(
        flagged, EVENT_FEED.first_violation(), F.col("has_order")
    )
    return validated.withColumn("packed_ip", pack_address(F.col("source_ip")))
