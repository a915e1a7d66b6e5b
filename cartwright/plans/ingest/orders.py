"""Load orders from external systems, together with their order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import AMOUNT_TYPE
from cartwright.functions.times import resolve_batch_time
from cartwright.model.raw import INTAKE_LINE, ORDER_INTAKE
from cartwright.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, line_total
from cartwright.operators.integrity import filter_orphans
from cartwright.operators.keys import with_match_flag, with_new_ids
from cartwright.plans.ingest.admission import (
    deduplicate_and_assign_ids,
    null_unless_loaded,
    is_loaded,
    with_validation_outcome,
    quarantine,
)
from cartwright.sources.changes import PlannedStep, append
from cartwright.sources.warehouse import Shop, Warehouse


def load_orders_with_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append the orders in ``order_intake`` and their lines, all-or-nothing per order.

    An order is rejected if it or a line is invalid, its customer or a product is unknown, or its
    number is a duplicate. Returns each row's outcome, with id, line count and total if loaded.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(plan_order_load(warehouse, resolve_batch_time(now)))


def plan_order_load(shop: Shop, now: datetime) -> PlannedStep:
    """Build the report and table changes for ``load_orders_with_lines``."""
    resolved = deduplicate_and_assign_ids(
        _validate_batch(shop), ORDER_INTAKE, ORDERS, shop.read(ORDERS)
    )
    loaded = resolved.filter(is_loaded())
    lines = with_new_ids(
        loaded.select(F.col("id").alias("order_id"), F.inline("order_lines")),
        ["order_id", "product_id"],
        shop.read(ORDER_ITEMS),
    )
    report_columns = null_unless_loaded(
        lines_count=F.size(_order_lines_or_empty()), total_amount=F.col("total_amount")
    )
    return PlannedStep(
        resolved.select(
            "row_id", "outcome", F.col("id").alias("order_id"), *report_columns
        ),
        [
            append(
                ORDERS, ORDERS.with_defaults(ORDERS.with_stored_spelling(loaded), now)
            ),
            append(ORDER_ITEMS, lines),
            quarantine(ORDER_INTAKE, resolved.filter(~is_loaded())),
        ],
    )


def _validate_batch(shop: Shop) -> DataFrame:
    batch = shop.read(ORDER_INTAKE)
    line_products = batch.select(
        "row_id", F.explode("order_lines.product_id").alias("product_id")
    )
    orphan_lines = filter_orphans(line_products, "product_id", shop.read(PRODUCTS))
    batch = with_match_flag(
        batch, "has_customer", "customer_id", shop.read(CUSTOMERS).select("id")
    )
    batch = with_match_flag(
        batch, "lacks_product", "row_id", orphan_lines.select("row_id").distinct()
    )

    broken_rule = F.coalesce(
        ORDER_INTAKE.first_violation(),
        _first_line_violation(),
        F.when(F.col("total_amount").isNull(), "total_amount_range"),
    )
    has_parents = F.col("has_customer") & ~F.col("lacks_product")
    return with_validation_outcome(
        batch.withColumn("total_amount", _order_total()), broken_rule, has_parents
    )


def _order_lines_or_empty() -> Column:
    return F.coalesce("order_lines", F.array())


def _order_total() -> Column:
    """Sum the line amounts, returning null if the sum or any line amount overflows."""
    return F.aggregate(
        _order_lines_or_empty(),
        F.lit(0).cast(AMOUNT_TYPE),
        lambda acc, line: (acc + line_total(line.getField)).try_cast(AMOUNT_TYPE),
    )


def _first_line_violation() -> Column:
    """Return the first rule violated by any line. A null line fails the required-field checks."""
    violations = F.transform(
        _order_lines_or_empty(), lambda line: INTAKE_LINE.first_violation(line.getField)
    )
    product_ids = _order_lines_or_empty()["product_id"]
    return F.coalesce(
        F.get(F.array_compact(violations), 0),
        F.when(
            F.size(F.array_distinct(product_ids)) < F.size(product_ids),
            "product_id_repeated",
        ),
    )
