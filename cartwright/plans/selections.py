"""Order, sales and event queries shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.labels import has_label
from cartwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from cartwright.functions.times import Period
from cartwright.model.layouts import EVENTS_BY_TYPE, ORDERS_BY_PAYMENT
from cartwright.model.ledgers import LEDGERS
from cartwright.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import spread
from cartwright.operators.keys import build_key_range_filter
from cartwright.sources.warehouse import Shop

PAID_SALES = Table(
    "paid_sales",
    fields(
        paid_at="timestamp",
        order_id="bigint",
        customer_id="bigint",
        category="string",
        lines_count="bigint",
        units="bigint",
        revenue=TOTAL_TYPE,
        undiscounted=TOTAL_TYPE,
        top_line_total=AMOUNT_TYPE,
        top_product_id="bigint",
    ),
    built_from=(ORDERS, ORDER_ITEMS, PRODUCTS),
)
"""``category_sales`` for paid orders, with ``customer_id`` and a nullable ``paid_at``."""

_ID_DIGITS = 20

_SALT_BUCKETS = 1_024
_IDS_PER_SALT_BUCKET = 256
"""IDs are salted in ranges of this size, so nearby IDs are pre-aggregated in the same bucket."""


def select_product_columns(shop: Shop, *columns: str) -> DataFrame:
    """Select the given product columns along with the ``product_id`` join key."""
    return shop.read(PRODUCTS).select(F.col("id").alias("product_id"), *columns)


def paid_orders(shop: Shop, period: Period | None = None) -> DataFrame:
    """Return paid orders: ``order_id``, ``customer_id``, ``total_amount``, nullable ``paid_at``."""
    orders = shop.read_arranged(ORDERS_BY_PAYMENT).filter(
        F.col("payment_status") == "paid"
    )
    orders = orders.select(
        F.col("id").alias("order_id"), "customer_id", "total_amount", "paid_at"
    )
    return _filter_paid_in_period(orders, period)


def line_sales(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Return ``line_id`` and the ``category_sales`` columns per line, optionally for ``orders``."""
    lines = shop.read(ORDER_ITEMS)
    categories = select_product_columns(shop, "category")
    if orders is None:
        # With a shuffle hash join, each task holds one partition of products and needs no sort.
        categories = categories.hint("shuffle_hash")
    else:
        lines = lines.join(orders, "order_id", "left_semi")
    lines = lines.join(categories, "product_id", "left")
    return lines.select(
        F.col("id").alias("line_id"),
        "order_id",
        "category",
        F.lit(1).alias("lines_count"),
        F.col("quantity").alias("units"),
        F.col("line_total").alias("revenue"),
        (F.col("quantity") * F.col("unit_price")).alias("undiscounted"),
        F.col("line_total").alias("top_line_total"),
        F.col("product_id").alias("top_product_id"),
    )


def top_line_rank() -> Column:
    """Build a numeric sort key that ranks by largest line total, then by lowest product ID.

    A numeric key allows hash aggregation, whereas a struct forces sort-based aggregation.
    """
    return F.expr(f"top_line_total * 1E{_ID_DIGITS + 2}BD - top_product_id")


def product_id_from_rank(rank: Column) -> Column:
    """Decode the product ID from a ``top_line_rank`` value."""
    return (F.round(rank, -_ID_DIGITS) - rank).cast("bigint")


def salt_bucket(id_column: str) -> Column:
    """Assign one of a fixed number of salt buckets to distribute the rows of a skewed key."""
    return F.pmod(
        F.hash(F.expr(f"{id_column} DIV {_IDS_PER_SALT_BUCKET}")), F.lit(_SALT_BUCKETS)
    )


def category_sales(shop: Shop) -> DataFrame:
    """Aggregate lines by order and ``category``, which is null for unknown products.

    Even a very large order is reduced to a few rows. There are nearly as many groups as lines, so
    partitions are sized from the line count to bound the rows per task.
    """
    num_lines = shop.read(ORDER_ITEMS).count()
    sums = [
        F.sum(name).alias(name)
        for name in ("lines_count", "units", "revenue", "undiscounted")
    ]
    aggregates = [*sums, F.max("top_line_total").alias("top_line_total")]
    salt = salt_bucket("line_id")
    partials = (
        spread(
            line_sales(shop).withColumn("share", salt),
            "order_id",
            "share",
            size=num_lines,
        )
        .groupBy("order_id", "share", "category")
        .agg(*aggregates, F.max(top_line_rank()).alias("rank"))
    )
    return (
        spread(partials, "order_id", size=num_lines)
        .groupBy("order_id", "category")
        .agg(*aggregates, product_id_from_rank(F.max("rank")).alias("top_product_id"))
    )


def paid_sales(shop: Shop) -> DataFrame:
    """Read ``PAID_SALES`` if it is up to date, otherwise compute it from the source tables."""
    if shop.is_current(PAID_SALES):
        return shop.read(PAID_SALES)
    # Partitions of the aggregate are bounded, so they fit in a hash table and no sort is needed.
    sales = category_sales(shop).hint("shuffle_hash")
    return PAID_SALES.conform(sales.join(paid_orders(shop), "order_id"))


def paid_sales_upper_bound(shop: Shop) -> int:
    """Return an upper bound on the row count of ``paid_sales`` without computing it."""
    return shop.read(PAID_SALES if shop.is_current(PAID_SALES) else ORDER_ITEMS).count()


def period_sales(shop: Shop, period: Period) -> DataFrame:
    """Return sales for orders paid in the period, using ``PAID_SALES`` if it is up to date."""
    if shop.is_current(PAID_SALES):
        return _filter_paid_in_period(shop.read(PAID_SALES), period).drop(
            "paid_at", "customer_id"
        )
    return line_sales(shop, paid_orders(shop, period)).drop("line_id")


def prune_history_for_batch(
    shop: Shop, history: Table, key: str, batch: DataFrame
) -> DataFrame:
    """Read records from previous runs, pruned to the batch's key range."""
    df = shop.read(history)
    return (
        df.filter(build_key_range_filter(batch, key))
        if shop.is_published(history)
        else df
    )


def active_ledgers(shop: Shop) -> list[Table]:
    """Return the published ledgers, which order and product deletes or ID changes cascade to."""
    return [ledger for ledger in LEDGERS if shop.is_published(ledger)]


def read_events_by_type(shop: Shop, event_types: Sequence[str]) -> DataFrame:
    """Read events of the given types, matching on the normalized type in ``event_type_key``."""
    return shop.read_arranged(EVENTS_BY_TYPE).filter(
        has_label("event_type_key", *event_types)
    )


def _filter_paid_in_period(df: DataFrame, period: Period | None) -> DataFrame:
    return df.filter(period.contains(F.col("paid_at"))) if period else df
