"""Inspect and query the tables in a data directory with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.addresses import format_address
from cartwright.model.raw import RAW_TABLES
from cartwright.model.shop import SHOP_TABLES
from cartwright.model.table import Table
from cartwright.sources.files import StorageFolder
from cartwright.sources.warehouse import Shop


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every table in the data directory."""
    columns = [
        (name, position, column, data_type)
        for name, table in sorted(_get_available_tables(Shop(spark, data_dir)).items())
        for position, (column, data_type) in enumerate(table.columns.items(), start=1)
    ]
    schema = "table_name string, pos int, column_name string, data_type string"
    return spark.createDataFrame(columns, schema)


def run_query(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the directory's tables, exposed as temporary views.

    Views with a binary ``source_ip`` also expose it as ``source_ip_text``. Spark compares strings
    exactly; use ``COLLATE UNICODE_CI_AI`` to ignore case and accents.
    """
    return execute_query(Shop(spark, data_dir), query)


def execute_query(shop: Shop, query: str) -> DataFrame:
    """Register the referenced tables as temporary views and run the query. See ``run_query``."""
    for name, table in _get_available_tables(shop).items():
        # Reading a table triggers a file listing, so skip tables that the query does not mention.
        if name in query.lower():
            df = shop.read(table)
            if table.columns.get("source_ip") == "binary":
                df = df.withColumn("source_ip_text", format_address(F.col("source_ip")))
            df.createOrReplaceTempView(name)
    return shop.spark.sql(query)


def _get_available_tables(shop: Shop) -> dict[str, Table]:
    exports_dir = StorageFolder(shop.spark, shop.exports_path())
    exported_tables = (
        table
        for table in SHOP_TABLES + RAW_TABLES
        if exports_dir.holds(table.export_name)
    )
    return {table.name: table for table in exported_tables} | shop.published_tables()
