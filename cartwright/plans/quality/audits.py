"""Audits that report every rule violation, unlike loads, which report only the first per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import AuditError
from cartwright.functions.labels import (
    normalize_label,
    normalize_labels,
    label_ordinal,
    find_unknown_labels,
)
from cartwright.functions.text import fold
from cartwright.model.raw import (
    CUSTOMER_INTAKE,
    EVENT_FEED,
    INTAKE_LINE,
    ORDER_INTAKE,
    PRODUCT_INTAKE,
)
from cartwright.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TAGS,
)
from cartwright.model.table import Table, Violation, fields
from cartwright.operators.frames import union_all
from cartwright.operators.integrity import filter_orphans
from cartwright.sources.warehouse import Shop, Warehouse

COLUMN_RULES = ("required", "length", "range", "format")

COLUMN_VIOLATIONS = Table(
    "column_violations",
    fields(
        table_name="string", row_id="bigint", column_name="string", rule_name="string"
    ),
    sparse=True,
)
CHECK_VIOLATIONS = Table(
    "check_violations",
    fields(table_name="string", row_key="bigint", line_no="int", rule_name="string"),
    sparse=True,
)

_INTAKE_BY_TABLE = {
    CUSTOMERS: CUSTOMER_INTAKE,
    PRODUCTS: PRODUCT_INTAKE,
    ORDERS: ORDER_INTAKE,
}


def audit_column_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """List required, length, range and format violations in the raw customer and product batches.

    The results overwrite ``column_violations``. With ``strict``, any violation raises
    ``AuditError`` after the table is written.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    violation_dfs = []
    for table in (CUSTOMER_INTAKE, PRODUCT_INTAKE):
        checks = [
            violation
            for violation in table.column_violations()
            if violation.rule in COLUMN_RULES
        ]
        violation_dfs.append(
            warehouse.read(table).select(
                _table_name_column(table), "row_id", _explode_violations(checks)
            )
        )
    return _write_violations(
        warehouse, COLUMN_VIOLATIONS, union_all(violation_dfs), strict
    )


def audit_check_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """List check constraint violations in all raw batches. ``line_no`` is 0 unless a line failed.

    Nulls pass every check. The results overwrite ``check_violations``. With ``strict``, any
    violation raises ``AuditError`` after the table is written.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    violation_dfs = [
        warehouse.read(table).select(
            _table_name_column(table),
            F.col(table.key[0]).alias("row_key"),
            F.lit(0).alias("line_no"),
            _explode_violations(table.check_violations()),
        )
        for table in (CUSTOMER_INTAKE, PRODUCT_INTAKE, ORDER_INTAKE, EVENT_FEED)
    ]
    violation_dfs.append(
        _read_intake_lines(warehouse).select(
            _table_name_column(ORDER_INTAKE),
            F.col("row_id").alias("row_key"),
            (F.col("index") + 1).alias("line_no"),
            _explode_violations(INTAKE_LINE.check_violations(F.col("line").getField)),
        )
    )
    # Deduplicate redelivered messages on the small violations set rather than on the whole feed.
    return _write_violations(
        warehouse, CHECK_VIOLATIONS, union_all(violation_dfs).distinct(), strict
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that would violate a unique key if the raw batches were appended.

    Also reports the duplicate prices that would prevent adding a unique key on price.
    """
    shop = Shop(spark, data_dir)
    text_duplicates = [
        _find_duplicate_texts(shop.read(table), shop.read(intake), table.unique_columns)
        for table, intake in _INTAKE_BY_TABLE.items()
    ]
    is_duplicate = F.col("count") > 1
    zero_count = F.lit(0).cast("bigint")
    duplicate_prices = shop.read(PRODUCTS).groupBy("price").count().filter(is_duplicate)
    lines = _read_intake_lines(shop).select("row_id", "line.product_id").dropna()
    duplicate_lines = lines.groupBy("row_id", "product_id").count().filter(is_duplicate)
    order_product_key = F.concat_ws(":", "row_id", "product_id")
    other_duplicates = [
        duplicate_prices.select(
            F.lit("price"), F.col("price").cast("string"), "count", zero_count
        ),
        duplicate_lines.select(
            F.lit("order_product"), order_product_key, zero_count, "count"
        ),
    ]
    columns = ("key_name", "key_value", "stored_count", "intake_count")
    return union_all(df.toDF(*columns) for df in text_duplicates + other_duplicates)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned rows in the stored tables, once per violated foreign key."""
    shop = Shop(spark, data_dir)
    table_dfs = {table: shop.read(table) for table in SHOP_TABLES}
    return union_all(
        filter_orphans(
            table_dfs[table], foreign_key.column, table_dfs[foreign_key.parent]
        ).select(
            _table_name_column(table),
            F.lit(foreign_key.column).alias("column_name"),
            F.col("id").alias("child_id"),
            F.col(foreign_key.column).alias("parent_id"),
        )
        for table in SHOP_TABLES
        for foreign_key in table.foreign_keys
    )


def normalize_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw product's category and tags to the declared labels and list unknown tags.

    ``category_no`` is the category's ordinal among the declared categories, or 0 if it is unknown.
    """
    category, tags = F.col("category"), F.col("tags")
    batch = Shop(spark, data_dir).read(PRODUCT_INTAKE)
    return batch.select(
        "row_id",
        label_ordinal(category, CATEGORIES).alias("category_no"),
        normalize_label(category, CATEGORIES).alias("category"),
        normalize_labels(tags, TAGS).alias("tags"),
        find_unknown_labels(tags, TAGS).alias("unknown_tags"),
    )


def _read_intake_lines(shop: Shop) -> DataFrame:
    lines = F.posexplode("order_lines").alias("index", "line")
    return shop.read(ORDER_INTAKE).select("row_id", lines)


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _explode_violations(violations: Sequence[Violation]) -> Column:
    """Generate one ``column_name``, ``rule_name`` row per violated rule, in a single scan."""
    violation_structs = (
        F.when(
            violation.occurs,
            F.struct(
                F.lit(violation.column).cast("string").alias("column_name"),
                F.lit(violation.rule).alias("rule_name"),
            ),
        )
        for violation in violations
    )
    return F.inline(F.array_compact(F.array(*violation_structs)))


def _write_violations(
    warehouse: Warehouse, table: Table, violations: DataFrame, strict: bool
) -> DataFrame:
    written = warehouse.store(table, violations)
    if strict and (count := written.count()):
        raise AuditError(
            f"{count} violations, listed in {table.name} of {warehouse.path}"
        )
    return written


def _find_duplicate_texts(
    stored: DataFrame, intake: DataFrame, columns: Sequence[str]
) -> DataFrame:
    combined = union_all(
        df.select(*columns, F.lit(df is stored).alias("is_stored"))
        for df in (stored, intake)
    )
    return (
        combined.unpivot("is_stored", list(columns), "key_name", "key_value")
        .dropna()
        .groupBy("key_name", fold(F.col("key_value")).alias("folded"))
        .agg(
            F.min("key_value"),
            F.count_if("is_stored").alias("stored_count"),
            F.count_if(~F.col("is_stored")).alias("intake_count"),
        )
        .filter(F.col("stored_count") + F.col("intake_count") > 1)
        .drop("folded")
    )
