"""Prevent an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once. Add it as a top-level column.

    Catalyst inlines an ordinary expression into every filter predicate that references it, but
    cannot push such a filter down through a generator.
    """
    return F.explode(F.array(expr))
