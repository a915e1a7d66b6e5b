"""Idempotent writes, and the maintenance job that runs them before the exports."""

import json
from collections.abc import Sequence
from datetime import datetime
from ipaddress import ip_address

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import (
    append_to_json_array,
    compact,
    holds,
    replace_json_field,
    with_json_fields,
)
from cartwright.functions.text import is_any_of
from cartwright.functions.times import resolve_batch_time
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDERS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_all
from cartwright.operators.keys import with_new_ids
from cartwright.plans.documents import queries
from cartwright.plans.documents.exports import EVENT_LOG_EXPORT, format_event_log
from cartwright.plans.selections import read_events_by_type
from cartwright.sources.changes import PlannedStep, append, replace, update
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

# The event that marks an order as checked.
MARKER_EVENT_TYPE = "json_checked"
MARKER_EVENT_SOURCE = "10.10.0.5"
MARKER_EVENT_PAYLOAD = {
    "checked_by": "mark_orders_checked",
    "fields": ["delivery_details.city", "products.attributes.color"],
}

DEFAULT_FAVORITE_CATEGORY = "books"


def mark_orders_checked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_numbers: Sequence[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append a marker event for every order that lacks one, and return the new events.

    If ``order_numbers`` is given, only those orders are marked.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(
        plan_marker_events(warehouse, resolve_batch_time(now), order_numbers)
    )


def plan_marker_events(
    shop: Shop, now: datetime, order_numbers: Sequence[str] | None = None
) -> PlannedStep:
    """Build the report and table changes for ``mark_orders_checked``."""
    marked_ids = (
        read_events_by_type(shop, [MARKER_EVENT_TYPE]).select("order_id").distinct()
    )
    orders = shop.read(ORDERS).filter(
        _build_optional_filter("order_number", order_numbers)
    )
    unmarked_ids = orders.select(F.col("id").alias("order_id")).join(
        marked_ids, "order_id", "left_anti"
    )
    marker_events = with_new_ids(
        unmarked_ids, ["order_id"], shop.read(ORDER_EVENTS)
    ).select(
        "order_id",
        "id",
        F.lit(MARKER_EVENT_TYPE).alias("event_type"),
        F.lit(MARKER_EVENT_SOURCE).alias("source_ip"),
        F.lit(json.dumps(MARKER_EVENT_PAYLOAD)).alias("payload"),
    )
    encoded_events = marker_events.withColumn(
        "source_ip", F.lit(ip_address(MARKER_EVENT_SOURCE).packed)
    )
    return PlannedStep(
        marker_events.withColumnRenamed("id", "event_id"),
        [append(ORDER_EVENTS, ORDER_EVENTS.with_defaults(encoded_events, now))],
    )


def add_favorite_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str = DEFAULT_FAVORITE_CATEGORY,
    emails: Sequence[str] | None = None,
) -> DataFrame:
    """Append a category to each customer's existing favourites unless it is already present.

    A non-array value is wrapped in an array first. If ``emails`` is given, only those customers
    are updated. Returns every customer's preferences after the update.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(plan_add_favorite_category(warehouse, category, emails))


def plan_add_favorite_category(
    shop: Shop, category: str, emails: Sequence[str] | None = None
) -> PlannedStep:
    """Build the report and table changes for ``add_favorite_category``."""
    field_name = "favorite_categories"
    favorites = F.col("favorites")
    is_changed = F.col("changed")
    lacks_category = holds(favorites, category).eqNullSafe(False)
    updated_favorites = F.when(is_changed, append_to_json_array(favorites, category))
    updated_preferences = F.when(
        is_changed, replace_json_field(F.col("preferences"), field_name, favorites)
    )
    customers = materialize(
        with_json_fields(shop.read(CUSTOMERS), "preferences", favorites=field_name)
        .withColumn("changed", _build_optional_filter("email", emails) & lacks_category)
        .withColumn("favorites", F.coalesce(updated_favorites, favorites))
        .withColumn("preferences", F.coalesce(updated_preferences, "preferences"))
        .withColumn(field_name, compact(favorites))
        .drop("favorites")
    )
    report = customers.select(
        F.col("id").alias("customer_id"), "changed", field_name, "preferences"
    )
    return PlannedStep(report, [update(CUSTOMERS, customers)])


def run_json_maintenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run both idempotent writes, then write five exports from the updated tables.

    Returns the number of rows each step changed or exported. A rerun makes no further row changes.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    marker_step = plan_marker_events(warehouse, resolve_batch_time(now))
    favorites_step = plan_add_favorite_category(warehouse, DEFAULT_FAVORITE_CATEGORY)
    warehouse.publish(marker_step.changes + favorites_step.changes)

    exports = {
        "product_sheet": queries.product_attribute_sheet(spark, warehouse.path),
        "city_orders": queries.orders_to_city(spark, warehouse.path),
        "favorite_categories": queries.favorite_categories(spark, warehouse.path),
        "feature_products": queries.products_with_feature(spark, warehouse.path),
        EVENT_LOG_EXPORT.name: format_event_log(warehouse),
    }
    tables = [Table(name, fields(**dict(df.dtypes))) for name, df in exports.items()]
    warehouse.publish(replace(table, exports[table.name]) for table in tables)

    step_results = {
        "events_added": marker_step.result,
        "customers_updated": favorites_step.result.filter("changed"),
    }
    step_results |= {table.name: warehouse.read(table) for table in tables}
    return union_all(
        df.select(F.lit(name).alias("step_name"), F.count("*").alias("row_count"))
        for name, df in step_results.items()
    )


def _build_optional_filter(column: str, values: Sequence[str] | None) -> Column:
    return F.lit(True) if values is None else is_any_of(F.col(column), values)
