"""Row, null and distinct counts for the key and lookup columns of the shop tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_all
from cartwright.sources.warehouse import Shop, Warehouse

KEY_COLUMNS = {
    CUSTOMERS: ("id", "public_code", "email"),
    PRODUCTS: ("id", "sku", "category", "price"),
    ORDERS: (
        "id",
        "order_number",
        "customer_id",
        "status",
        "payment_status",
        "created_at",
        "paid_at",
    ),
    ORDER_ITEMS: ("id", "order_id", "product_id"),
    ORDER_EVENTS: ("id", "order_id", "event_type", "created_at"),
}

LOOKUP_KEYS = {
    PRODUCTS: [("category",), ("category", "price"), ("color",)],
    ORDERS: [
        ("customer_id",),
        ("customer_id", "created_at"),
        ("status",),
        ("payment_status",),
    ],
    ORDER_ITEMS: [("order_id",), ("product_id",)],
    ORDER_EVENTS: [
        ("event_type",),
        ("event_type", "order_id"),
        ("order_id",),
        ("source_ip",),
    ],
}
"""Non-unique keys used to join, filter or sort each table."""

SKETCH_PRECISION = 15
"""2**15 HyperLogLog registers, for a standard error of about 0.6 percent."""

TABLE_STATISTICS = Table(
    "table_statistics",
    fields(
        table_name="string",
        column_name="string",
        row_count="bigint",
        null_count="bigint",
        distinct_count="bigint",
    ),
)


def profile_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the statistics table. String comparison is case- and accent-insensitive."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.store(TABLE_STATISTICS, compute_exact_statistics(warehouse))


def profile_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics with approximate distinct counts.

    Each table is scanned once, and only sketches are shuffled.
    """
    return _estimate_column_statistics(Shop(spark, data_dir))


def profile_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup key's cardinality and the row count of its most frequent value.

    This shows which sorted layouts are selective and which joins are skewed by a hot key. Null
    counts as a value, and string comparison is case- and accent-insensitive.
    """
    shop = Shop(spark, data_dir)
    return union_all(
        _count_rows_per_key(shop, table, keys) for table, keys in LOOKUP_KEYS.items()
    )


def compute_exact_statistics(shop: Shop) -> DataFrame:
    """Compute exact row, null and distinct counts for the statistics table.

    Each column is read and aggregated separately. Multiple distinct counts in one aggregate would
    expand every row once per count, each time with all the columns as the grouping key.
    """
    return union_all(
        _compute_column_counts(shop, table, name)
        for table, names in KEY_COLUMNS.items()
        for name in names
    )


def _compute_column_counts(shop: Shop, table: Table, name: str) -> DataFrame:
    value_counts = shop.read(table).select(
        table.compared(name).alias("value"), F.lit(1).alias("count")
    )
    # Primary keys are unique, so skip the groupBy for them and avoid the largest shuffles.
    if table.key != (name,):
        value_counts = value_counts.groupBy("value").count()
    return value_counts.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
    )


def _count_rows_per_key(
    shop: Shop, table: Table, keys: list[tuple[str, ...]]
) -> DataFrame:
    """Compute cardinality and skew for all the keys in a single scan, using grouping sets."""
    names = list(dict.fromkeys(name for key in keys for name in key))
    key_columns = F.concat_ws(
        ", ", *(F.when(F.grouping(name) == 0, name) for name in names)
    )
    return (
        shop.read(table)
        .select(*(table.compared(name).alias(name) for name in names))
        .groupingSets(keys, *names)
        .agg(key_columns.alias("key_columns"), F.count("*").alias("rows"))
        .groupBy(F.lit(table.name).alias("table_name"), "key_columns")
        .agg(
            F.count("*").alias("values_count"),
            F.max("rows").alias("largest_rows"),
            (F.max("rows") / F.sum("rows")).alias("largest_share"),
        )
    )


def _estimate_distinct(value: Column) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )
    return F.hll_sketch_estimate(sketch)


def _estimate_column_statistics(shop: Shop) -> DataFrame:
    def build_column_stats(table: Table, name: str) -> Column:
        # Primary keys are unique, so they need no sketch.
        distinct_estimate = (
            F.count(name)
            if table.key == (name,)
            else _estimate_distinct(table.compared(name))
        )
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            distinct_estimate.alias("distinct_estimate"),
        )

    profiles = union_all(
        shop.read(table).agg(
            F.array(*(build_column_stats(table, name) for name in names)).alias(
                "columns"
            )
        )
        for table, names in KEY_COLUMNS.items()
    )
    return profiles.select(F.inline("columns"))
