"""Top-N and row numbering that never move a whole table, or a whole key, into one task."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.scratch import materialize

Order = Sequence[Column | str]

RUN_COLUMN = "_run"
RUN_OFFSET_COLUMN = "_place_in_run"

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_RUN_OFFSET_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """Consecutively numbered rows and the total row count."""

    rows: DataFrame
    size: int


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``pos``. Each task keeps only its top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``pos``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("pos") <= n)


def with_row_number(
    df: DataFrame, order: Order, name: str = "pos", start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. The sort order must have no ties."""
    return number_rows(df, order, name, start).rows


def number_rows(
    df: DataFrame, order: Order, name: str = "pos", start: int = 1
) -> NumberedRows:
    """Number the rows like ``with_row_number`` and also return the row count.

    A row's number is its offset in its sorted run plus the sizes of the preceding runs. Only those
    sizes, one per shuffle partition, are collected to the driver.
    """
    runs = sort_into_runs(df, order)
    run_sizes = dict(runs.groupBy(RUN_COLUMN).count().collect())
    preceding_sizes = (
        run_sizes.get(run, 0) for run in range(max(run_sizes, default=0))
    )
    run_starts = list(accumulate(preceding_sizes, initial=start))
    # Pass the array as one JSON literal; a Python list would take a JVM call per element.
    starts_array = F.from_json(F.lit(json.dumps(run_starts)), "array<bigint>")
    numbered = runs.withColumn(
        name, starts_array[F.col(RUN_COLUMN)] + F.col(RUN_OFFSET_COLUMN)
    ).drop(RUN_COLUMN, RUN_OFFSET_COLUMN)
    return NumberedRows(numbered, sum(run_sizes.values()))


def sort_into_runs(df: DataFrame, order: Order) -> DataFrame:
    """Sort the rows into *runs*, adding the zero-based ``RUN_COLUMN`` and ``RUN_OFFSET_COLUMN``.

    Runs are the range partitions of a total order, so they are roughly equal in size however skewed
    its leading columns are. Their bounds are sampled, so the result must be materialized.
    """
    run_offset = F.monotonically_increasing_id().bitwiseAND(_RUN_OFFSET_MASK)
    sorted_df = df.orderBy(*order)
    return materialize(
        sorted_df.withColumns(
            {RUN_COLUMN: F.spark_partition_id(), RUN_OFFSET_COLUMN: run_offset}
        )
    )
