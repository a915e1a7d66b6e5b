"""Helpers for creating, unioning and repartitioning DataFrames."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
"""Number of narrow numeric rows that fit comfortably in a task's hash tables."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def spread(df: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Repartition rows that are about to fan out or grow well beyond their shuffle size.

    The partition count is explicit so that AQE does not coalesce the partitions while they are
    still small. It scales with ``size``, the row count, if given.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    min_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(max(min_partitions, size // ROWS_PER_TASK + 1), *keys)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the data.

    Spark estimates a side's size from its files. Id columns compress so well that millions of rows
    could fall under the broadcast threshold and be collected on the driver.
    """
    return df.hint("merge")


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals, so reading it needs no Python worker."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)
