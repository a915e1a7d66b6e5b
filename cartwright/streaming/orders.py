"""Streaming job that places orders as requests arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import resolve_batch_time
from cartwright.model.ledgers import STOCK_LEDGER
from cartwright.model.raw import ORDER_REQUESTS
from cartwright.model.shop import PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_all
from cartwright.plans.ordering.placement import (
    RECEIPTS,
    REJECTED_REQUESTS,
    plan_placement,
)
from cartwright.sources.changes import TableChange, append
from cartwright.sources.warehouse import Shop, Warehouse
from cartwright.streaming.runner import Pace, run_stream

LATE_REQUESTS = Table(
    "late_requests", fields(request_id="bigint", served_after="bigint"), sparse=True
)
"""Out-of-order requests, which arrived after a higher request ID had already been processed."""


def stream_order_requests(
    spark: SparkSession,
    data_dir: str,
    requests_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(max_bytes=None),
) -> DataFrame:
    """Process order requests from Parquet files arriving in ``requests_dir``, without overselling.

    Each micro-batch is processed like a ``place_orders`` run, against the stock left by earlier
    batches. If files arrive in request order, the result matches a single run over all of them. By
    default a batch includes all pending files, so their relative order does not matter. An
    out-of-order request is still processed, and is recorded in ``late_requests``.

    Returns each product's sales from order requests and its remaining stock.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        changes = plan_placement(warehouse, batch_df, resolve_batch_time()).changes
        return changes + _record_late_requests(warehouse, batch_df)

    requests_df = (
        pace.reader(spark).schema(ORDER_REQUESTS.export_schema).parquet(requests_dir)
    )
    run_stream(warehouse, ORDER_REQUESTS.name, requests_df, plan_batch, pace)
    return _sales_and_stock(warehouse)


def _record_late_requests(shop: Shop, requests_df: DataFrame) -> list[TableChange]:
    ids_df = requests_df.select("request_id").distinct()
    processed_df = union_all(
        shop.read(table).select("request_id") for table in (RECEIPTS, REJECTED_REQUESTS)
    )
    processed_df = processed_df.filter(
        F.col("request_id") >= F.lit(ids_df.agg(F.min("request_id")).first()[0])
    )
    (max_processed_id,) = processed_df.agg(F.max("request_id")).first()
    if max_processed_id is None:
        return []
    late_df = ids_df.filter(F.col("request_id") < max_processed_id).join(
        processed_df, "request_id", "left_anti"
    )
    return [
        append(
            LATE_REQUESTS, late_df.withColumn("served_after", F.lit(max_processed_id))
        )
    ]


def _sales_and_stock(shop: Shop) -> DataFrame:
    agg_exprs = F.count("*").alias("orders_count"), F.sum("quantity").alias(
        "units_sold"
    )
    sale_entries_df = shop.read(STOCK_LEDGER).filter("by_request AND quantity > 0")
    product_sales_df = sale_entries_df.groupBy("product_id").agg(*agg_exprs)
    return (
        shop.read(PRODUCTS)
        .withColumnRenamed("id", "product_id")
        .join(product_sales_df, "product_id", "left")
        .select(*product_sales_df.columns, F.col("stock_quantity").alias("stock_after"))
        .fillna(0)
    )
