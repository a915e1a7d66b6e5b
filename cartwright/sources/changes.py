"""Table write operations that jobs plan and the warehouse commits together."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame

from cartwright.model.table import Table

TOMBSTONE_COLUMN = "_removed"
"""Boolean column that flags rows for deletion in a merge or update."""


class TableChange(NamedTuple):
    """A pending write to a table."""

    mode: Literal[
        "replace", "replace_partitions", "append", "merge", "update", "rewrite"
    ]
    table: Table
    rows: DataFrame
    quarantine: Table | None = None
    partitions: Sequence[str] = ()


class PlannedStep(NamedTuple):
    """A step's result and the table changes that must be published for it to take effect."""

    result: DataFrame
    changes: list[TableChange]

    def rows_for(self, table: Table) -> DataFrame:
        """Return the rows this step would write to ``table``."""
        return next(change.rows for change in self.changes if change.table is table)


def replace(
    table: Table, df: DataFrame, quarantine: Table | None = None
) -> TableChange:
    """Plan a full overwrite of the table.

    If ``quarantine`` is given, rows with a ``broken_rule`` overwrite that table instead.
    """
    return TableChange("replace", table, df, quarantine)


def replace_partitions(
    table: Table, df: DataFrame, partitions: Sequence[str]
) -> TableChange:
    """Plan an overwrite of the given partitions. The table must have one partition column."""
    return TableChange("replace_partitions", table, df, partitions=partitions)


def append(table: Table, df: DataFrame) -> TableChange:
    """Plan an append. The keys in ``df`` must not already exist in the table."""
    return TableChange("append", table, df)


def merge(table: Table, df: DataFrame, remove_if: Column | None = None) -> TableChange:
    """Plan an upsert by key.

    Rows matching ``remove_if`` are tombstones that delete their key from the table instead.
    """
    if remove_if is not None:
        df = df.withColumn(TOMBSTONE_COLUMN, remove_if)
    return TableChange("merge", table, df)


def update(table: Table, df: DataFrame) -> TableChange:
    """Plan an update. ``df`` is the full new snapshot, with modified rows flagged ``changed``."""
    return TableChange("update", table, df)


def delete(table: Table, df: DataFrame, condition: Column) -> TableChange:
    """Plan a delete of the rows matching ``condition``. ``df`` must contain the full table."""
    return update(
        table, df.withColumns({"changed": condition, TOMBSTONE_COLUMN: condition})
    )


def rewrite(table: Table, df: DataFrame) -> TableChange:
    """Plan a rewrite of the table's existing rows to new files. Derived tables stay up to date."""
    return TableChange("rewrite", table, df)
