"""Cascading deletes and key updates that enforce the declared foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    get_child_tables,
)
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_all
from cartwright.operators.integrity import (
    filter_with_parent,
    remap_ids,
    with_child_count,
)
from cartwright.operators.keys import with_match_flag
from cartwright.operators.ordered import with_row_number
from cartwright.plans.selections import active_ledgers
from cartwright.session import run_concurrently
from cartwright.sources.changes import TableChange, PlannedStep, delete, replace
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

ID_MAPS = {
    table: Table(
        f"{table.name}_id_map",
        fields(old_id="bigint", new_id="bigint"),
        key=("old_id",),
    )
    for table in SHOP_TABLES
    if get_child_tables(table)
}


def plan_delete(shop: Shop, table: Table, selector: Column | DataFrame) -> PlannedStep:
    """Plan a cascading delete, skipping rows referenced through a restricting foreign key.

    ``selector`` is either a filter condition or a DataFrame of distinct ids.
    The result has each selected row's ``id``, its blocking ``child_rows`` count, and ``deleted``.
    """
    df = shop.read(table)
    is_condition = isinstance(selector, Column)
    candidates = (df.filter(selector) if is_condition else selector).select("id")
    restricting_refs = [
        shop.read(child).select(F.col(fk.column).alias("id"))
        for child, fk in get_child_tables(table)
        if not fk.cascades
    ]
    if restricting_refs:
        candidates = materialize(
            with_child_count(candidates, union_all(restricting_refs))
        )
        to_delete = candidates.filter(F.col("child_rows") == 0)
    else:
        to_delete = candidates = candidates.withColumn(
            "child_rows", F.lit(0).cast("bigint")
        )

    if is_condition and not restricting_refs:
        changes = [delete(table, df, selector)]
    else:
        changes = [_delete_referencing_rows(shop, table, "id", to_delete)]
    for child, fk in get_child_tables(table, (*SHOP_TABLES, *active_ledgers(shop))):
        if fk.cascades:
            changes.append(_delete_referencing_rows(shop, child, fk.column, to_delete))
    return PlannedStep(
        candidates.withColumn("deleted", F.col("child_rows") == 0), changes
    )


def _delete_referencing_rows(
    shop: Shop, table: Table, column: str, to_delete: DataFrame
) -> TableChange:
    flagged = with_match_flag(
        shop.read(table), "is_named", column, to_delete.select("id")
    )
    return delete(table, flagged, F.col("is_named"))


def purge_cancelled_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders with their line items and events, and list every deleted row."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    plan = plan_delete(warehouse, ORDERS, F.col("status") == "cancelled")
    deleted_by_table = {ORDERS: plan.result.withColumn("order_id", F.col("id"))}
    for child, fk in get_child_tables(ORDERS):
        deleted_by_table[child] = filter_with_parent(
            warehouse.read(child), fk.column, plan.result
        )
    warehouse.publish(plan.changes)
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "id", "order_id")
        for table, df in deleted_by_table.items()
    )


def delete_unreferenced_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete inactive customers and sold-out products not referenced by orders or line items."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    conditions = {
        CUSTOMERS: ~F.col("is_active"),
        PRODUCTS: F.col("stock_quantity") == 0,
    }
    plans = {
        table: plan_delete(warehouse, table, condition)
        for table, condition in conditions.items()
    }
    warehouse.publish(change for plan in plans.values() for change in plan.changes)
    return union_all(
        plan.result.select(F.lit(table.name).alias("table_name"), "*")
        for table, plan in plans.items()
    )


def renumber_keys_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber customers, products and orders consecutively from 1, and cascade to child tables.

    Orphaned foreign keys are set to null so that they cannot match a renumbered row. The old-to-new
    id maps are published together with the five shop tables and the ledgers; receipts from earlier
    runs keep the old ids. Returns the new keys of every line item.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def build_id_map(table: Table) -> DataFrame:
        old_ids = warehouse.read(table).select(F.col("id").alias("old_id"))
        return with_row_number(old_ids, ["old_id"], "new_id")

    id_maps = dict(zip(ID_MAPS, run_concurrently(spark, build_id_map, ID_MAPS)))
    changes = [replace(ID_MAPS[table], df) for table, df in id_maps.items()]
    for table in (*SHOP_TABLES, *active_ledgers(warehouse)):
        df = warehouse.read(table)
        if table in id_maps:
            df = remap_ids(df, "id", id_maps[table])
        for fk in table.foreign_keys:
            df = remap_ids(df, fk.column, id_maps[fk.parent])
        changes.append(replace(table, df))
    warehouse.publish(changes)

    order_customers = warehouse.read(ORDERS).select(
        F.col("id").alias("order_id"), "customer_id"
    )
    line_items = warehouse.read(ORDER_ITEMS).join(order_customers, "order_id", "left")
    return line_items.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "customer_id"
    )
