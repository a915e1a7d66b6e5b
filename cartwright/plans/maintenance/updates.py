"""Set-based updates: each joins a table to one pre-aggregated row per key.

The stock and loyalty jobs are incremental and idempotent. They apply only entries missing from the
ledgers and publish those entries with the update, so each order is counted exactly once regardless
of which jobs run, in what order or how often.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import JobError
from cartwright.functions.labels import has_label
from cartwright.functions.money import AMOUNT_TYPE, loyalty_points, total
from cartwright.functions.text import fold_string
from cartwright.model.layouts import ORDERS_BY_STATUS
from cartwright.model.ledgers import POINTS_LEDGER, STOCK_LEDGER
from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    POINTS_BITS,
    PRODUCTS,
)
from cartwright.model.table import Table, fields
from cartwright.operators.adjustments import update_column
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.keys import with_match_flag
from cartwright.sources.changes import append, replace, update
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

STOCK_RECONCILIATION = Table(
    "stock_reconciliation",
    fields(
        products_demanded="bigint", products_changed="bigint", products_unknown="bigint"
    ),
)

REFUSED_CREDITS = Table(
    "refused_credits",
    fields(
        customer_id="bigint",
        orders_count="bigint",
        points_before="bigint",
        points_earned="bigint",
        points_after="bigint",
    ),
    sparse=True,
)
"""Customers not credited by the last run because their points balance would have overflowed."""


def backfill_search_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite products with ``color`` and ``search_properties`` derived from their attributes."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    products = warehouse.store(PRODUCTS, warehouse.read(PRODUCTS))
    return products.select("id", "sku", "color", "search_properties")


def deduct_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, status: str = "new"
) -> DataFrame:
    """Deduct the total demand of orders in ``status`` from each product with sufficient stock.

    There are no partial deductions. Returns every product as ``untouched``, ``deducted`` or
    ``short``. ``stock_reconciliation`` compares the counts of changed and demanded products. Lines
    already deducted, by this job or at order placement, are excluded from the demand.
    """
    if fold_string(status) not in ORDER_STATUSES:
        raise JobError(
            f"{status} is none of the order statuses: {', '.join(ORDER_STATUSES)}"
        )
    warehouse = Warehouse(spark, data_dir, out_dir)
    orders = warehouse.read_arranged(ORDERS_BY_STATUS).filter(
        has_label("status", status)
    )
    lines = filter_with_parent(warehouse.read(ORDER_ITEMS), "order_id", orders)
    pending_lines = lines.join(
        warehouse.read(STOCK_LEDGER), list(STOCK_LEDGER.key), "left_anti"
    )
    pending_lines = materialize(pending_lines.select(*STOCK_LEDGER.key, "quantity"))

    movements = materialize(_compute_stock_movements(warehouse, pending_lines))
    is_deducted = F.col("outcome") == "deducted"
    reconciliation = movements.agg(
        F.count_if(F.col("demand") > 0).alias("products_demanded"),
        F.count_if(is_deducted).alias("products_changed"),
        F.count_if(F.isnull("stock_before")).alias("products_unknown"),
    )
    new_stock = movements.filter(is_deducted).select("product_id", "stock_after")
    deducted_lines = pending_lines.join(new_stock, "product_id", "left_semi")
    warehouse.publish(
        [
            update(
                PRODUCTS,
                update_column(warehouse.read(PRODUCTS), "stock_quantity", new_stock),
            ),
            append(STOCK_LEDGER, deducted_lines.withColumn("by_request", F.lit(False))),
            replace(STOCK_RECONCILIATION, reconciliation),
        ]
    )
    return movements.filter(F.isnotnull("stock_before"))


def rollup_order_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set each order's total to the sum of its lines, and return the orders whose total differed.

    If the sum overflows the column, the order is still returned but keeps its stored total.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    orders = warehouse.read(ORDERS)
    computed_totals = (
        warehouse.read(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(total("line_total").alias("new_total"), F.count("*").alias("lines_count"))
    )
    corrections = materialize(
        orders.select(
            F.col("id").alias("order_id"), F.col("total_amount").alias("old_total")
        )
        .join(computed_totals, "order_id", "left")
        .fillna(0, ["new_total", "lines_count"])
        .filter(F.col("old_total") != F.col("new_total"))
    )
    new_totals = corrections.select(
        "order_id", F.col("new_total").try_cast(AMOUNT_TYPE)
    )
    warehouse.publish(
        [update(ORDERS, update_column(orders, "total_amount", new_totals))]
    )
    return corrections


def accrue_loyalty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Credit loyalty points for orders not yet credited, and return each customer's balance.

    Points are floored per order: two orders of 150.00 earn 2, not 3. A credit that would overflow
    the balance column is reported in full but not applied, and is written to ``refused_credits``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    orders = warehouse.read(ORDERS).withColumnRenamed("id", "order_id")
    credited_ids = warehouse.read(POINTS_LEDGER).select("order_id")
    points = F.when(F.col("is_credited"), 0).otherwise(
        loyalty_points(F.col("total_amount"))
    )
    accruals = with_match_flag(
        orders, "is_credited", "order_id", credited_ids
    ).withColumn("points", points)

    balances = materialize(
        _compute_points_balances(warehouse, accruals).select(*REFUSED_CREDITS.columns)
    )
    changed_balances = balances.filter("points_earned > 0")
    is_in_range = F.col("points_after") < 2**POINTS_BITS
    new_points = changed_balances.filter(is_in_range).select(
        "customer_id", "points_after"
    )
    warehouse.publish(
        [
            update(
                CUSTOMERS,
                update_column(warehouse.read(CUSTOMERS), "loyalty_points", new_points),
            ),
            append(
                POINTS_LEDGER,
                accruals.filter("points > 0").join(new_points, "customer_id"),
            ),
            replace(REFUSED_CREDITS, changed_balances.filter(~is_in_range)),
        ]
    )
    return balances


def _compute_stock_movements(shop: Shop, lines: DataFrame) -> DataFrame:
    """Return one row per stored or demanded product. ``stock_before`` is null for unknown ones."""
    demand_by_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("demand")
    )
    stock = F.col("stock_before")
    demand = F.col("demand")
    outcome = (
        F.when(demand == 0, "untouched")
        .when(demand <= stock, "deducted")
        .otherwise("short")
    )
    return (
        shop.read(PRODUCTS)
        .select(
            F.col("id").alias("product_id"),
            F.col("stock_quantity").alias("stock_before"),
        )
        .join(demand_by_product, "product_id", "full")
        .fillna({"demand": 0})
        .withColumn(
            "stock_after", F.when(demand <= stock, stock - demand).otherwise(stock)
        )
        .withColumn("outcome", outcome)
    )


def _compute_points_balances(shop: Shop, accruals: DataFrame) -> DataFrame:
    points_by_customer = accruals.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"), F.sum("points").alias("points_earned")
    )
    return (
        shop.read(CUSTOMERS)
        .select(
            F.col("id").alias("customer_id"),
            F.col("loyalty_points").alias("points_before"),
        )
        .join(points_by_customer, "customer_id", "left")
        .fillna(0, ["orders_count", "points_earned"])
        .withColumn("points_after", F.col("points_before") + F.col("points_earned"))
    )
