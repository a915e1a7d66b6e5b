"""Export a human-readable order event log, and order documents for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.addresses import format_address
from cartwright.functions.json_values import indented
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS
from cartwright.model.table import Table, fields
from cartwright.operators.running import concat_texts_per_key
from cartwright.sources.changes import replace
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

EVENT_LOG_EXPORT = Table(
    "event_log",
    fields(id="bigint", event_type="string", source_ip="string", payload="string"),
)
ORDER_DOCUMENTS = Table(
    "order_documents", fields(document="string"), file_format="text"
)


def export_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full event log in id order, with readable IP addresses and pretty-printed payloads."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.store(EVENT_LOG_EXPORT, format_event_log(warehouse))


def format_event_log(shop: Shop) -> DataFrame:
    """Format the event log for export. Rows are sorted before formatting to keep the shuffle small."""
    events = shop.read(ORDER_EVENTS).orderBy("id")
    return events.select(
        "id",
        "event_type",
        format_address(F.col("source_ip")).alias("source_ip"),
        indented(F.col("payload")).alias("payload"),
    )


def export_order_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per order, with its customer and line items nested inside.

    Line items are sorted by product, amounts have two decimals, and an unknown customer's name is
    null. Returns each order's document.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    documents = materialize(_build_order_documents(warehouse))
    warehouse.publish([replace(ORDER_DOCUMENTS, documents)])
    return documents


def _build_order_documents(shop: Shop) -> DataFrame:
    """Build one JSON document per order.

    Line items are serialized before aggregation, so very large orders are spread across tasks.
    """
    line_json = F.to_json(F.struct("product_id", "quantity", "line_total")).alias(
        "items"
    )
    lines = shop.read(ORDER_ITEMS).select("order_id", "product_id", "id", line_json)
    items = concat_texts_per_key(
        lines, ["order_id"], ["product_id", "id"], "items", separator=","
    )
    customer_names = shop.read(CUSTOMERS).select(
        F.col("id").alias("customer_id"), "full_name"
    )

    header = F.struct(
        "order_number",
        "status",
        F.struct(F.col("customer_id").alias("id"), "full_name").alias("customer"),
        F.zeroifnull("count").alias("items_count"),
    )
    json_prefix = F.rtrim(F.to_json(header, {"ignoreNullFields": "false"}), F.lit("}"))
    document = F.concat_ws("", json_prefix, F.lit(',"items":['), "items", F.lit("]}"))
    return (
        shop.read(ORDERS)
        .withColumnRenamed("id", "order_id")
        .join(customer_names, "customer_id", "left")
        .join(items, "order_id", "left")
        .select("order_id", document.alias("document"))
    )
