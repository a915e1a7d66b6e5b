"""Daily close pipeline: load raw batches, place pending orders and refresh derived tables."""

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import resolve_batch_time
from cartwright.model.layouts import FILTER_LAYOUTS
from cartwright.model.raw import (
    CUSTOMER_INTAKE,
    EVENT_FEED,
    ORDER_INTAKE,
    ORDER_REQUESTS,
    PRODUCT_INTAKE,
)
from cartwright.model.table import Table, fields
from cartwright.operators.keys import with_match_flag
from cartwright.plans.catalog.search_index import plan_index
from cartwright.plans.ingest.customers import plan_customer_load
from cartwright.plans.ingest.events import plan_event_load
from cartwright.plans.ingest.orders import plan_order_load
from cartwright.plans.ingest.products import plan_product_load
from cartwright.plans.maintenance.layout import plan_stale_layout_refresh
from cartwright.plans.ordering.placement import plan_placement
from cartwright.plans.quality.statistics import (
    TABLE_STATISTICS,
    compute_exact_statistics,
)
from cartwright.plans.reports.revenue import (
    REVENUE_REPORT,
    ReportParams,
    revenue_report,
)
from cartwright.sources.changes import PlannedStep, append, replace
from cartwright.sources.scratch import materialize, scratch_scope
from cartwright.sources.warehouse import Shop, Warehouse

logger = logging.getLogger(__name__)

DAILY_INPUTS = (
    CUSTOMER_INTAKE,
    PRODUCT_INTAKE,
    ORDER_INTAKE,
    EVENT_FEED,
    ORDER_REQUESTS,
)

CLOSE_LOG = Table(
    "day_close_log",
    fields(
        run_id="string",
        step_no="int",
        step_name="string",
        outcome="string",
        row_count="bigint",
    ),
)


def close_shop_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    report_params: ReportParams = ReportParams(),
    now: datetime | None = None,
) -> DataFrame:
    """Load all raw batches in dependency order, place orders, and refresh the derived tables.

    The derived tables are the search index, statistics, sorted copies and revenue report.

    Each step is published together with its entry in ``day_close_log``. Rerunning the job with
    the same ``out_dir`` and ``run_id`` resumes after the last published step. ``run_id`` defaults
    to a hash of the raw input versions, so the next day's files start a new run.

    Returns the row count per step and outcome.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    run_id, now = run_id or _hash_input_versions(warehouse), resolve_batch_time(now)
    steps: dict[str, Callable[[Shop], PlannedStep]] = {
        "load_customers": lambda shop: plan_customer_load(shop, now),
        "load_products": lambda shop: plan_product_load(shop, now),
        "load_orders": lambda shop: plan_order_load(shop, now),
        "load_events": plan_event_load,
        "place_orders": lambda shop: _plan_placement(shop, now),
        "search_index": plan_index,
        "statistics": lambda shop: _plan_table_overwrite(
            TABLE_STATISTICS, compute_exact_statistics(shop)
        ),
        "sorted_copies": _plan_layout_refresh,
        "revenue_report": lambda shop: _plan_table_overwrite(
            REVENUE_REPORT, revenue_report(shop, report_params)
        ),
    }

    checkpoint_key = f"close_shop_day:{run_id}"
    for step_no, (step_name, plan_step) in enumerate(steps.items(), start=1):
        if step_no <= warehouse.release.marks.get(checkpoint_key, 0):
            logger.info("Run %s has already published step %s", run_id, step_name)
            continue
        with scratch_scope(spark):
            result, changes = plan_step(warehouse)
            log_entry = _count_outcomes(result).withColumns(
                {
                    "run_id": F.lit(run_id),
                    "step_no": F.lit(step_no),
                    "step_name": F.lit(step_name),
                }
            )
            warehouse.publish(
                [*changes, append(CLOSE_LOG, log_entry)], {checkpoint_key: step_no}
            )
    log_entries = warehouse.read(CLOSE_LOG).filter(F.col("run_id") == run_id)
    return log_entries.drop("run_id").orderBy("step_no", "outcome")


def _hash_input_versions(shop: Shop) -> str:
    return hashlib.sha256(
        "\n".join(shop.versions(DAILY_INPUTS).values()).encode()
    ).hexdigest()[:16]


def _plan_placement(shop: Shop, now: datetime) -> PlannedStep:
    requests = shop.read(ORDER_REQUESTS)
    receipts, changes = plan_placement(shop, requests, now)
    request_ids = requests.select("request_id").distinct()
    flagged_requests = with_match_flag(
        request_ids, "is_placed", "request_id", receipts.select("request_id")
    )
    outcome = F.when(F.col("is_placed"), "placed").otherwise("rejected")
    return PlannedStep(flagged_requests.withColumn("outcome", outcome), changes)


def _plan_layout_refresh(shop: Shop) -> PlannedStep:
    changes = plan_stale_layout_refresh(shop, FILTER_LAYOUTS)
    return PlannedStep(shop.spark.range(len(changes)), changes)


def _plan_table_overwrite(table: Table, df: DataFrame) -> PlannedStep:
    df = materialize(df)
    return PlannedStep(df, [replace(table, df)])


def _count_outcomes(result: DataFrame) -> DataFrame:
    """Count rows per outcome, defaulting to ``written`` if there is no ``outcome`` column."""
    outcome = F.col("outcome") if "outcome" in result.columns else F.lit("written")
    return result.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("row_count"))
