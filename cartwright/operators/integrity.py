"""Set-based referential integrity: orphans, duplicate keys, restricted deletes and id remapping."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.model.table import Table
from cartwright.operators.keys import with_match_flag


def filter_with_parent(
    children: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Return the child rows whose ``column`` matches a parent id."""
    return children.join(parents.select(F.col("id").alias(column)), column, "left_semi")


def filter_orphans(children: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return the child rows whose ``column`` matches no parent id."""
    return children.join(parents.select(F.col("id").alias(column)), column, "left_anti")


def with_broken_rule(
    df: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add ``broken_rule``: the first of the table's row rules or foreign keys that a row violates."""
    df = df.withColumn("broken_rule", table.first_violation())
    for foreign_key in table.foreign_keys:
        fk_violation = F.when(~F.col("has_parent"), f"{foreign_key.column}_parent")
        df = (
            with_match_flag(
                df,
                "has_parent",
                foreign_key.column,
                read_parent(foreign_key.parent).select("id"),
            )
            .withColumn("broken_rule", F.coalesce("broken_rule", fk_violation))
            .drop("has_parent")
        )
    return df


def find_duplicate_keys(
    df: DataFrame, existing_df: DataFrame, table: Table, key: tuple[str, ...]
) -> DataFrame:
    """Return the unique key values that repeat within ``df`` or also occur in ``existing_df``.

    When ``df`` is small, conflicts are found in one scan, without shuffling the table.
    """
    key_columns = [table.compared(name).alias(name) for name in key]
    new_keys = df.select(*key_columns)
    existing_keys = existing_df.select(*key_columns)
    occurrences = new_keys.unionByName(
        existing_keys.join(new_keys.distinct(), list(key), "left_semi")
    )
    return occurrences.groupBy(*key).count().filter(F.col("count") > 1)


def with_child_count(parents: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Add ``child_rows``: how often each parent id occurs in a single-column DataFrame."""
    counts = (
        referenced_ids.toDF("id").groupBy("id").agg(F.count("*").alias("child_rows"))
    )
    return parents.join(counts, "id", "left").fillna({"child_rows": 0})


def remap_ids(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    """Map ``column`` from ``old_id`` to ``new_id``. Unmapped values become null."""
    joined = df.join(id_map.withColumnRenamed("old_id", column), column, "left")
    return joined.withColumn(column, F.col("new_id")).drop("new_id")
