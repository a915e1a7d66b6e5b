"""Optimize the warehouse's file layout so that common queries can skip most data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import JobError
from cartwright.functions.labels import has_label
from cartwright.functions.money import total
from cartwright.functions.times import utc_month
from cartwright.model.layouts import (
    EVENTS_BY_TYPE,
    FILTER_LAYOUTS,
    LOOKUP_LAYOUTS,
    ORDERS_BY_PAYMENT,
    ORDERS_BY_STATUS,
    PRODUCTS_BY_CATEGORY,
    PRODUCTS_BY_COLOR,
    REFERENCE_LAYOUTS,
    Layout,
)
from cartwright.model.shop import ACCEPTED_EVENT_TYPES, ORDERS
from cartwright.operators.frames import union_all
from cartwright.plans.catalog.browse import DEFAULT_PRICE_BAND
from cartwright.plans.catalog.prices import plan_price_updates
from cartwright.plans.ingest.events import plan_event_load
from cartwright.plans.maintenance.cascades import plan_delete
from cartwright.plans.reports.revenue import REPORT_PERIOD
from cartwright.plans.selections import PAID_SALES, paid_sales
from cartwright.sources.changes import TableChange, merge, replace
from cartwright.sources.warehouse import Shop, Warehouse


def write_clustered_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the sorted copies, then run a representative probe query against each one.

    Catalogue filters, order lists and revenue reports on the warehouse use a copy automatically
    as long as its source table is unchanged.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.publish(_rebuild_layout(warehouse, layout) for layout in FILTER_LAYOUTS)
    return _probe_filter_layouts(warehouse, status="paid")


def refresh_clustered_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply routine back-office updates and refresh the sorted copies.

    Marks paid orders as packed, deletes cancelled orders with their line items and events, loads
    the event feed, and applies the latest prices from ``product_intake``. Tables and copies are
    published together, so the copies stay available to readers. Returns each copy's probe results.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.publish(plan_stale_layout_refresh(warehouse, FILTER_LAYOUTS))
    delete_plan = plan_delete(warehouse, ORDERS, F.col("status") == "cancelled")
    warehouse.stage([*delete_plan.changes, plan_price_updates(warehouse)])
    paid_orders = warehouse.read(ORDERS).filter(F.col("status") == "paid")
    status_update = merge(ORDERS, paid_orders.withColumn("status", F.lit("packed")))
    warehouse.stage([status_update, *plan_event_load(warehouse).changes])
    warehouse.publish(plan_stale_layout_refresh(warehouse))
    return _probe_filter_layouts(warehouse, status="packed").drop(
        "probe_min_id", "probe_max_id"
    )


def write_lookup_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    colors: Sequence[str] = ("teal", "ecru"),
) -> DataFrame:
    """Rebuild the copies for lookups by colour, customer, order and product, and probe each one.

    Products are probed with ``colors``, and the other copies with the lookup key of their
    highest-id row. ``products_in_color`` and ``look_up_rows`` use a copy as long as its source
    table is unchanged.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.publish(_rebuild_layout(warehouse, layout) for layout in LOOKUP_LAYOUTS)
    predicates = {PRODUCTS_BY_COLOR: has_label("color_key", *colors)}
    for layout in REFERENCE_LAYOUTS:
        (lookup_key,) = (
            warehouse.read(layout.table).agg(F.max_by(layout.columns[0], "id")).first()
        )
        predicates[layout] = F.col(layout.columns[0]) == F.lit(lookup_key)
    return union_all(
        _probe_layout(warehouse, layout, predicate)
        for layout, predicate in predicates.items()
    )


def look_up_rows(
    spark: SparkSession, data_dir: str, table_name: str, column: str, ids: Sequence[int]
) -> DataFrame:
    """Return the orders, line items or events whose foreign key ``column`` is in ``ids``."""
    for layout in REFERENCE_LAYOUTS:
        if (layout.source.name, layout.columns[0]) == (table_name, column):
            return (
                Shop(spark, data_dir)
                .read_arranged(layout)
                .filter(F.col(column).isin(*ids))
            )
    raise JobError(f"{table_name}.{column} is not a foreign key")


def plan_stale_layout_refresh(
    shop: Shop, required: Iterable[Layout] = ()
) -> list[TableChange]:
    """Plan a rebuild of each required or already published copy that is missing or stale."""
    existing = (
        layout
        for layout in FILTER_LAYOUTS + LOOKUP_LAYOUTS
        if shop.is_published(layout.table)
    )
    layouts = dict.fromkeys([*required, *existing])
    changes = [
        _rebuild_layout(shop, layout)
        for layout in layouts
        if not shop.is_current(layout.table)
    ]
    if shop.is_published(PAID_SALES) and not shop.is_current(PAID_SALES):
        changes.append(replace(PAID_SALES, _get_sales_by_paid_time(shop)))
    return changes


def write_paid_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sales aggregated by paid order and category, sorted by payment time.

    Line items have no timestamp, so a monthly report otherwise has to join all of them to orders.
    While this table is up to date, sales reports scan only their period and skip the line items.
    Returns the table's line item count and revenue per month.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return (
        warehouse.store(PAID_SALES, _get_sales_by_paid_time(warehouse))
        .groupBy(utc_month(F.col("paid_at")).alias("month_start"))
        .agg(
            F.sum("lines_count").alias("lines_count"), total("revenue").alias("revenue")
        )
    )


def _rebuild_layout(shop: Shop, layout: Layout) -> TableChange:
    return replace(layout.table, layout.arrange(shop.read(layout.source)))


def _get_sales_by_paid_time(shop: Shop) -> DataFrame:
    return paid_sales(shop).orderBy("paid_at", "order_id")


def _probe_filter_layouts(shop: Shop, status: str) -> DataFrame:
    is_in_price_band = F.col("price").between(*DEFAULT_PRICE_BAND)
    was_paid_in_period = REPORT_PERIOD.contains(F.col("paid_at"))
    predicates = {
        PRODUCTS_BY_CATEGORY: (F.col("category") == "electronics") & is_in_price_band,
        ORDERS_BY_STATUS: F.col("status") == status,
        ORDERS_BY_PAYMENT: (F.col("payment_status") == "paid") & was_paid_in_period,
        EVENTS_BY_TYPE: F.col("event_type_key").isin(*ACCEPTED_EVENT_TYPES),
    }
    return union_all(
        _probe_layout(shop, layout, predicate)
        for layout, predicate in predicates.items()
    )


def _probe_layout(shop: Shop, layout: Layout, predicate: Column) -> DataFrame:
    layout_df = shop.read(layout.table)
    probe_stats = layout_df.filter(predicate).agg(
        F.count("*").alias("probe_rows"),
        F.min("id").alias("probe_min_id"),
        F.max("id").alias("probe_max_id"),
    )
    row_count = layout_df.agg(F.count("*")).scalar()
    return probe_stats.select(
        F.lit(layout.name).alias("layout_name"), row_count.alias("row_count"), "*"
    )
