"""Skew-tolerant running aggregates, string concatenation and exact medians per key.

A window sends all rows of a key to one task, so it is only used for keys below a row count
threshold. Rows of *hot* keys are split into sorted runs instead. Each run is processed
independently, and only one partial aggregate per run is carried over to later runs.

The input is read more than once, so pass a scan or a materialized DataFrame. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.ordered import (
    RUN_OFFSET_COLUMN,
    RUN_COLUMN,
    Order,
    sort_into_runs,
)
from cartwright.sources.scratch import materialize

MAX_WINDOW_ROWS = 20_000
"""Keys with more rows than this are treated as hot keys."""


class RunningAggregate(NamedTuple):
    """An aggregate of a value over the preceding rows with the same key.

    ``of_run`` is the same aggregate over an entire, unordered run. ``combine`` merges the result
    within a run with the result over the preceding runs, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    of_run: Column
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda current, prior: F.zeroifnull(current) + F.zeroifnull(prior),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum of the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.max(value), F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    last_in_run = F.max_by(value, F.when(value.isNotNull(), F.col(RUN_OFFSET_COLUMN)))
    return RunningAggregate(
        value, lambda col: F.last(col, ignorenulls=True), last_in_run, F.coalesce
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key. The sort order must have no ties within a key."""
    keys = list(keys)
    window = _preceding_rows_window(keys, order)
    window_columns = {
        name: agg.combine(agg.aggregate(agg.value).over(window), F.lit(None))
        for name, agg in columns.items()
    }
    regular_df, hot_runs = _split_hot_keys(df, keys, order)
    if hot_runs is None:
        return regular_df.withColumns(window_columns)
    hot_df = _aggregate_across_runs(hot_runs, keys, columns)
    return regular_df.withColumns(window_columns).unionByName(hot_df)


def with_global_running_aggregates(
    df: DataFrame, order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all rows, treating the input as a single hot key."""
    return _aggregate_across_runs(sort_into_runs(df, order), [], columns)


def concat_texts_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    separator: str,
) -> DataFrame:
    """Return each key's row ``count`` and its strings, concatenated in ascending ``order``.

    Hot keys are sorted and concatenated per run, so the final task only merges a few chunks.
    """
    keys = list(keys)
    sorted_texts = F.sort_array(F.collect_list(F.struct(*order, column)))[column]
    aggregates = [
        F.array_join(sorted_texts, separator).alias(column),
        F.sum("count").alias("count"),
    ]
    chunks, hot_runs = _split_hot_keys(df.withColumn("count", F.lit(1)), keys, order)
    if hot_runs is not None:
        start = F.min(F.struct(*order)).alias("start")
        hot_chunks = (
            hot_runs.groupBy(*keys, RUN_COLUMN)
            .agg(start, *aggregates)
            .select("*", "start.*")
        )
        chunks = union_with_missing_columns(chunks, hot_chunks)
    return chunks.groupBy(*keys).agg(*aggregates)


def lower_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact lower median per key: the value at rank ceil(n/2) in ascending order.

    A coarse histogram locates the bin containing that rank. Only that bin's values are sorted.
    """
    # Any non-decreasing binning function gives exact results. This one maps a bigint to at most
    # 110,217 bins, which bounds the size of each key's window partition.
    binned = df.withColumn(
        "_bin", F.signum(column) * F.floor(F.sqrt(F.sqrt(F.abs(column))))
    )
    frequency = F.count("*").alias("_repeats")
    key_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.sum("_repeats").over(key_window) + 1, 1)
    preceding_count = F.zeroifnull(
        F.sum("_repeats").over(_preceding_rows_window(keys, ["_bin"]))
    )
    bins = (
        binned.groupBy(*keys, "_bin")
        .agg(frequency)
        .withColumn("_place", median_rank - preceding_count)
    )
    median_bins = materialize(
        bins.filter(F.col("_place").between(1, F.col("_repeats")))
    )

    value_counts = (
        binned.join(median_bins, [*keys, "_bin"])
        .groupBy(*keys, column, "_place")
        .agg(frequency)
    )
    running_count = sum_before(F.col("_repeats"))
    cumulative_df = with_running_aggregates(
        materialize(value_counts), keys, [column], _below=running_count
    )
    is_median = (F.col("_place") - F.col("_below")).between(1, F.col("_repeats"))
    return cumulative_df.filter(is_median).select(*keys, column)


def _split_hot_keys(
    df: DataFrame, keys: list[str], order: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular-key rows and sorted runs of hot-key rows (None if no key is hot)."""
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > MAX_WINDOW_ROWS)
    )
    if hot_keys.isEmpty():
        return df, None
    regular_df = df.join(hot_keys, keys, "left_anti").select(*df.columns)
    return regular_df, sort_into_runs(
        df.join(hot_keys, keys, "left_semi"), [*keys, *order]
    )


def _aggregate_across_runs(
    runs: DataFrame, keys: list[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    # Only the first key of a run can have rows in earlier runs. This limits both broadcasts, and
    # the window over the partial aggregates, to two rows per run.
    boundary_rows = runs
    if keys:
        boundary_keys = runs.filter(
            (F.col(RUN_OFFSET_COLUMN) == 0) & (F.col(RUN_COLUMN) > 0)
        ).select(*keys)
        boundary_rows = runs.join(F.broadcast(boundary_keys), keys, "left_semi")
    partial_aggregates = boundary_rows.groupBy(RUN_COLUMN, *keys).agg(
        *(agg.of_run.alias(name) for name, agg in columns.items())
    )
    cross_run_window = _preceding_rows_window(keys, [RUN_COLUMN])
    in_run_window = _preceding_rows_window([RUN_COLUMN, *keys], [RUN_OFFSET_COLUMN])
    prefix_aggregates = partial_aggregates.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(cross_run_window)
            for name, agg in columns.items()
        }
    )
    combined_columns = {
        name: agg.combine(agg.aggregate(agg.value).over(in_run_window), F.col(name))
        for name, agg in columns.items()
    }
    joined_df = runs.join(F.broadcast(prefix_aggregates), [RUN_COLUMN, *keys], "left")
    return joined_df.withColumns(combined_columns).drop(RUN_COLUMN, RUN_OFFSET_COLUMN)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
