"""Cursor (keyset) and offset pagination over an ascending sort order.

The sort columns must be non-null and the last one must be unique, or rows that tie at a page
boundary would be lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators.ordered import top_n, with_row_number

MAX_TOP_ROWS = 10_000
"""Largest ``offset + size`` handled with a per-task top-N rather than a full sort."""


def paginate_by_cursor(
    df: DataFrame, order: Sequence[str], cursor: Sequence, size: int
) -> DataFrame:
    """Return the page after the cursor, numbered from 1 in ``pos``.

    The cursor holds values for the leading sort columns, usually from the last row of the previous
    page. An empty cursor returns the first page.
    """
    if cursor:
        df = df.filter(_is_after_cursor(order, cursor))
    return top_n(df, order, size)


def paginate_by_offset(
    df: DataFrame, order: Sequence[str], offset: int, size: int
) -> DataFrame:
    """Return the page after ``offset`` rows, numbered from 1 in ``pos``. A cursor is cheaper."""
    end = offset + size
    numbered = (
        top_n(df, order, end) if end <= MAX_TOP_ROWS else with_row_number(df, order)
    )
    page = numbered.filter(F.col("pos").between(offset + 1, end))
    return page.withColumn("pos", (F.col("pos") - offset).cast("int"))


def _is_after_cursor(order: Sequence[str], cursor: Sequence) -> Column:
    """Build the predicate column by column, since a struct comparison would not be pushed down."""
    column, value = F.col(order[0]), cursor[0]
    if len(cursor) == 1:
        return column > value
    return (column >= value) & (
        (column > value) | _is_after_cursor(order[1:], cursor[1:])
    )
