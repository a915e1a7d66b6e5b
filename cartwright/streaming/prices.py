"""Streaming job that updates catalogue prices and stock from incoming product rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import fold
from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.plans.selections import select_product_columns
from cartwright.sources.changes import TableChange, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.runner import Pace, read_stream, run_stream

PRICE_SOURCES = Table(
    "price_sources",
    fields(product_id="bigint", source_row_id="bigint"),
    key=("product_id",),
)
"""The last intake row applied to each product, used to discard older rows that arrive late."""

_PRICE_UPDATE = Table(
    "price_update", (PRODUCT_INTAKE["price"], PRODUCT_INTAKE["stock_quantity"])
)


def stream_price_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update product prices and stock from the latest valid ``product_intake`` row per SKU.

    Other intake columns are ignored, and no products are inserted. Returns the current price and
    stock of every product.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    sku_key = fold(F.col("sku")).alias("sku_key")
    update_cols = _PRICE_UPDATE.field_names

    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        latest_df = batch_df.groupBy("sku_key").agg(
            F.max(F.struct("row_id", *update_cols)).alias("row")
        )
        candidates_df = materialize(
            warehouse.read(PRODUCTS)
            .select("*", sku_key, F.col("id").alias("product_id"))
            .drop(*update_cols)
            .join(latest_df.select("sku_key", "row.*"), "sku_key")
        )
        tracked_df = candidates_df.join(warehouse.read(PRICE_SOURCES), "product_id")
        stale_df = tracked_df.filter(F.col("row_id") <= F.col("source_row_id")).select(
            "product_id"
        )
        updates_df = candidates_df.join(stale_df, "product_id", "left_anti")
        sources_df = updates_df.withColumnRenamed("row_id", "source_row_id")
        return [merge(PRODUCTS, updates_df), merge(PRICE_SOURCES, sources_df)]

    valid_df = (
        read_stream(warehouse, PRODUCT_INTAKE, pace)
        .filter(_PRICE_UPDATE.first_violation().isNull())
        .select("row_id", sku_key, *update_cols)
    )
    run_stream(warehouse, "price_updates", valid_df, plan_batch, pace)
    products_df = select_product_columns(warehouse, *update_cols)
    return products_df.join(warehouse.read(PRICE_SOURCES), "product_id", "left")
