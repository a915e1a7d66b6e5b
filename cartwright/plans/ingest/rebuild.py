"""Rebuild the typed shop tables from their exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import TOTAL_TYPE
from cartwright.model.shop import TABLES_BY_DEPENDENCY_LEVEL, ORDER_ITEMS, SHOP_TABLES
from cartwright.model.table import Table
from cartwright.operators.frames import union_with_missing_columns, union_all
from cartwright.operators.integrity import with_broken_rule
from cartwright.plans.selections import active_ledgers
from cartwright.sources.changes import replace
from cartwright.sources.warehouse import Shop, Warehouse

QUARANTINE_TABLES = {table: table.quarantine("broken_rule") for table in SHOP_TABLES}


def rebuild_shop_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the five shop tables with the valid rows of the exports, adding derived columns.

    A row is quarantined if it violates a rule, or if a parent row is missing or was rejected.
    Each export is read once and written once. Returns a load summary for each table.
    """
    exports = Shop(spark, data_dir)
    warehouse = Warehouse(spark, data_dir, out_dir)
    for tables in TABLES_BY_DEPENDENCY_LEVEL:
        warehouse.stage(
            replace(
                table,
                _validate_rows(exports.read(table), table, warehouse),
                QUARANTINE_TABLES[table],
            )
            for table in tables
        )
    # Stock and points are reset to the exported values, so the existing ledger entries are stale.
    warehouse.publish(
        replace(ledger, exports.read(ledger)) for ledger in active_ledgers(warehouse)
    )
    return union_all(_summarize_rebuild(warehouse, table) for table in SHOP_TABLES)


def _validate_rows(df: DataFrame, table: Table, rebuilt_shop: Shop) -> DataFrame:
    """Add ``broken_rule``, and normalize values to their canonical spelling in valid rows only."""
    normalized_columns = {
        name: F.when(F.isnull("broken_rule"), canonical_value).otherwise(F.col(name))
        for name, canonical_value in table.stored_spellings().items()
    }
    return with_broken_rule(df, table, rebuilt_shop.read).withColumns(
        normalized_columns
    )


def _summarize_rebuild(shop: Shop, table: Table) -> DataFrame:
    line_total_sum = F.sum("line_total") if table is ORDER_ITEMS else F.lit(None)
    rejected = shop.read(QUARANTINE_TABLES[table]).select("broken_rule")
    return union_with_missing_columns(shop.read(table), rejected).select(
        F.lit(table.name).alias("table_name"),
        F.count("id").alias("rows_loaded"),
        F.count("broken_rule").alias("rows_rejected"),
        (F.zeroifnull(F.max("id")) + 1).alias("next_id"),
        line_total_sum.cast(TOTAL_TYPE).alias("line_total_sum"),
    )
