"""Surrogate key generation, unique key deduplication and membership tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.text import fold
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.ordered import Order, with_row_number
from cartwright.sources.scratch import materialize

MAX_LISTED_VALUES = 1_000


def with_new_ids(df: DataFrame, order: Order, existing_df: DataFrame) -> DataFrame:
    """Assign consecutive ``id`` values after the largest existing id, or from 1 if there is none."""
    (max_id,) = existing_df.agg(F.zeroifnull(F.max("id"))).first()
    return with_row_number(df, order, "id", start=max_id + 1)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for the min-to-max range of ``key``, covering all that ``df`` could match.

    Keys mostly increase over time, so Parquet statistics let a scan skip most of a long history.
    Where they do not, the filter is just less selective.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def with_match_flag(
    df: DataFrame, flag_col: str, column: str, distinct_values: DataFrame
) -> DataFrame:
    """Add a non-null flag for whether ``column`` occurs in a single-column DataFrame."""
    matches = distinct_values.toDF(column).withColumn(flag_col, F.lit(True))
    return df.join(matches, column, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def filter_by_values(df: DataFrame, distinct_values: DataFrame) -> DataFrame:
    """Keep the rows that match a single-column DataFrame on the column of the same name.

    A few values become an ``isin`` filter, which allows data skipping. More use a semi join.
    """
    (column,) = distinct_values.columns
    values = [value for (value,) in distinct_values.take(MAX_LISTED_VALUES + 1)]
    if len(values) <= MAX_LISTED_VALUES:
        return df.filter(F.col(column).isin(values))
    return df.join(materialize(distinct_values), column, "left_semi")


def deduplicate_unique_keys(
    candidates: DataFrame,
    row_key: str,
    unique_columns: Sequence[str],
    existing_df: DataFrame,
) -> DataFrame:
    """Return the keys of candidates whose unique values are in no existing row or earlier candidate.

    Text comparison ignores case and accents. Each value is aggregated to its first candidate and
    never used as a join key, so a heavily duplicated value causes no skew.
    """
    normalized = F.array(*(fold(F.col(name)) for name in unique_columns))
    exploded = F.posexplode(normalized).alias("nth", "text")
    occurrences = union_with_missing_columns(
        candidates.select(row_key, exploded), existing_df.select(exploded)
    )
    first_occurrences = (
        occurrences.groupBy("nth", "text")
        .agg(
            F.min(row_key).alias(row_key),
            F.bool_or(F.col(row_key).isNull()).alias("is_stored"),
        )
        .filter(~F.col("is_stored"))
    )
    if len(unique_columns) > 1:
        first_occurrences = (
            first_occurrences.groupBy(row_key)
            .count()
            .filter(F.col("count") == len(unique_columns))
        )
    return first_occurrences.select(row_key)
