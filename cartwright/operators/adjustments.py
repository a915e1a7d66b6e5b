"""Single-column table updates from a DataFrame of ids and values.

The result is the full table with a ``changed`` flag. Filtering on that flag turns the left join
into an inner join, so a small update costs a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_column(df: DataFrame, column: str, updates_df: DataFrame) -> DataFrame:
    """Update the column by id. Rows with no new value are unchanged. Update ids must be unique."""
    return _apply_adjustment(df, column, updates_df, F.col("_given"))


def increment_column(df: DataFrame, column: str, amounts_df: DataFrame) -> DataFrame:
    """Increment the column by the sum of the amounts for each id."""
    totals_df = amounts_df.toDF("id", "amount").groupBy("id").agg(F.sum("amount"))
    return _apply_adjustment(df, column, totals_df, F.col(column) + F.col("_given"))


def _apply_adjustment(
    df: DataFrame, column: str, updates_df: DataFrame, new_value: Column
) -> DataFrame:
    assignments = {
        column: F.coalesce(new_value, column),
        "changed": F.isnotnull("_given"),
    }
    return (
        df.join(updates_df.toDF("id", "_given"), "id", "left")
        .withColumns(assignments)
        .drop("_given")
    )
