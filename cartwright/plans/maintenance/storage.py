"""Compact tables, list unused parts, and export tables for tools that cannot read releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.shop import SHOP_TABLES
from cartwright.model.table import Table
from cartwright.operators.frames import union_all
from cartwright.session import run_concurrently
from cartwright.sources.changes import rewrite
from cartwright.sources.files import StorageFolder
from cartwright.sources.warehouse import Shop, Warehouse


def export_shop_tables(
    spark: SparkSession, data_dir: str, exports_dir: str
) -> DataFrame:
    """Export the five shop tables from a single release as plain Parquet, sorted by id.

    ``exports_dir`` must not already contain them. Any job can read the output in the same way as
    the shop's own exports. Returns the row count written per table.
    """
    shop = Shop(spark, data_dir)

    def export_table(table: Table) -> None:
        df = shop.read(table).select(*table.field_names).orderBy("id")
        df.write.parquet(f"{exports_dir}/{table.export_name}")

    run_concurrently(spark, export_table, SHOP_TABLES)
    exported_shop = Shop(spark, exports_dir)
    row_count = F.count("*").alias("row_count")
    return union_all(
        exported_shop.read(table).select(
            F.lit(table.name).alias("table_name"), row_count
        )
        for table in SHOP_TABLES
    )


def compact_tables(
    spark: SparkSession, warehouse_dir: str, max_parts: int = 16
) -> DataFrame:
    """Compact tables that batch loads and streams left in many small parts, sorting them by key.

    Sorting lets id range filters skip most files. With ``max_parts=0``, every table that has a key
    is sorted. The data is unchanged, so sorted copies and the search index stay up to date.
    Returns the compacted tables with their previous part counts.
    """
    warehouse = Warehouse(spark, out_dir=warehouse_dir)
    changes, report = [], []
    for name, published in warehouse.release.tables.items():
        table = published.as_table(name)
        part_count = len(published.parts) + len(published.updates)
        if part_count > max_parts and (part_count > 1 or table.key):
            changes.append(rewrite(table, _rebalance(warehouse.read(table), table)))
            report.append((name, part_count))
    if changes:
        warehouse.publish(changes)
    return spark.createDataFrame(report, "table_name string, parts_before int")


def list_unused_parts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List obsolete or orphaned data folders that the latest release does not reference.

    Jobs never delete these folders. They are safe to delete when no job is writing and no reader
    is still using an earlier release.
    """
    shop = Shop(spark, warehouse_dir)
    root_folder = StorageFolder(spark, warehouse_dir)
    # Compare at part level, since a table may reference only a subfolder of a part.
    referenced_parts = {
        tuple(part.split("/")[:2])
        for published in shop.release.tables.values()
        for part in published.parts + published.updates
    }
    unused_parts = [
        (name, f"{shop.path}/{name}/{part}")
        for name in root_folder.subfolders()
        for part in StorageFolder(spark, f"{shop.path}/{name}").subfolders()
        if part.startswith("part=") and (name, part) not in referenced_parts
    ]
    return spark.createDataFrame(unused_parts, "table_name string, folder string")


def _rebalance(df: DataFrame, table: Table) -> DataFrame:
    if table.key:
        return df.orderBy(*table.partition_by, *table.key)
    return df.hint("rebalance", *table.partition_by)
