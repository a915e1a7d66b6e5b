"""Helpers for categorical columns that hold a single label or a comma-separated list of labels.

Labels are declared in folded form (lowercase, no accents). Matching is case- and
accent-insensitive, but does not trim whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.functions.text import fold, fold_string, is_any_of


def has_label(column: str, *labels: str) -> Column:
    """Check whether the stored label is one of ``labels``, ignoring their case and accents.

    Only the arguments are folded, so the predicate can be pushed down to the Parquet scan.
    """
    return F.col(column).isin([fold_string(label) for label in labels])


def label_ordinal(value: Column, labels: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``labels``; 0 if unmatched, null for null input."""
    return F.array_position(F.lit(list(labels)), fold(value)).cast("int")


def normalize_label(value: Column, labels: Sequence[str]) -> Column:
    """Return the declared label that matches the value, or null if there is none."""
    folded = fold(value)
    return F.when(folded.isin(*labels), folded)


def split_comma_list(comma_list: Column) -> Column:
    """Split a comma-separated string, returning an empty array for an empty string."""
    return F.when(comma_list == "", F.array()).otherwise(F.split(comma_list, ","))


def normalize_labels(comma_list: Column, labels: Sequence[str]) -> Column:
    """Return the declared labels found in the list, deduplicated and in declaration order."""
    return F.array_intersect(F.lit(list(labels)), F.split(fold(comma_list), ","))


def find_unknown_labels(comma_list: Column, labels: Sequence[str]) -> Column:
    """Return the distinct items that match no label, preserving their spelling and order."""
    items = split_comma_list(comma_list)
    return F.array_distinct(F.filter(items, lambda item: ~is_any_of(item, labels)))
