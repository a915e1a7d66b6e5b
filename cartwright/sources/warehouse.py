"""Read the shop's tables and publish multi-table changes atomically.

An export directory contains one ``<table>.parquet`` per table. Jobs never modify those files and
publish to a warehouse directory instead::

    <warehouse>/<table>/part=<id>/...     immutable, plain Parquet data
    <warehouse>/_releases/<number>.json   manifest listing the parts of each table
"""

import dataclasses
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import IntegrityError, JobError
from cartwright.model.layouts import Layout
from cartwright.model.table import Table, fields
from cartwright.session import apply_job_settings, run_concurrently
from cartwright.sources.changes import (
    TOMBSTONE_COLUMN,
    TableChange,
    PlannedStep,
    replace,
)
from cartwright.sources.files import StorageFolder
from cartwright.sources.releases import Published, commit_release, find_latest_release
from cartwright.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

MAX_UPDATE_PARTS = 8
"""Maximum number of update parts a table accumulates before they are compacted into one."""

MAX_UPDATED_ROWS = 1_000_000
"""Updates above this row count rewrite the whole table, to avoid a large join on every read."""

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Shop:
    """Read access to an export directory, or to a warehouse snapshot taken when it was opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_job_settings(spark)
        self.spark = spark
        self._folder = StorageFolder(spark, folder)
        self.path = self._folder.qualified_path()
        self.release = find_latest_release(self._folder)
        self._source = self._open_source()
        self._opened: dict[tuple, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, including derived columns."""
        # Memoize the DataFrame: opening a table lists its files, which is slow for large tables.
        published = self._published(table)
        cache_key = (
            table.name,
            table.schema,
            published and (*published.parts, *published.updates),
        )
        if cache_key not in self._opened:
            self._opened[cache_key] = self._open(table)
        return self._opened[cache_key]

    def read_arranged(self, layout: Layout) -> DataFrame:
        """Read a table's sorted copy, or the table itself if the copy is missing or stale."""
        if self.is_current(layout.table):
            return self.read(layout.table)
        return layout.with_folded_keys(self.read(layout.source))

    def is_published(self, table: Table) -> bool:
        """Return whether a job has written the table, here or in the source."""
        return self._published(table) is not None

    def is_current(self, derived: Table) -> bool:
        """Return whether a derived table is published and up to date with its upstream tables."""
        published = self._published(derived)
        return published is not None and published.built_from == self.versions(
            derived.built_from
        )

    def enforces_unique(self, table: Table, column: str) -> bool:
        """Return whether an optional unique constraint is enabled, here or in the source."""
        is_inherited = bool(
            self._source and self._source.enforces_unique(table, column)
        )
        return is_inherited or unique_key_marker(table, column) in self.release.marks

    def versions(self, tables: Iterable[Table]) -> dict[str, str]:
        """Map each table name to a version that changes whenever its data may have changed."""
        return {table.name: self._version(table) for table in tables}

    def published_tables(self) -> dict[str, Table]:
        """Return all tables published here or in the source, keyed by name."""
        inherited = self._source.published_tables() if self._source else {}
        return inherited | {
            name: entry.as_table(name) for name, entry in self.release.tables.items()
        }

    def exports_path(self) -> str:
        """Return the landing directory for raw inputs."""
        return self._lineage()[-1]

    def _lineage(self) -> list[str]:
        """Return this directory's path followed by those of its upstream sources, nearest first."""
        return [self.path, *(self._source._lineage() if self._source else [])]

    def _open_source(self) -> "Shop | None":
        return Shop(self.spark, self.release.source) if self.release.source else None

    def _published(self, table: Table) -> Published | None:
        inherited = self._source._published(table) if self._source else None
        return self.release.tables.get(table.name, inherited)

    def _version(self, table: Table) -> str:
        if published := self._published(table):
            return published.version
        exports_folder = StorageFolder(self.spark, self.exports_path())
        return exports_folder.stamp(table.export_name) if table.exported else "empty"

    def _open(self, table: Table) -> DataFrame:
        if table.name in self.release.tables:
            return self._read_published(table)
        if self._source:
            return self._source.read(table)
        if table.exported:
            export_path = f"{self.path}/{table.export_name}"
            return table.with_derived(
                self.spark.read.schema(table.export_schema).parquet(export_path)
            )
        return self._read_parts(table, [])

    def _read_published(self, table: Table) -> DataFrame:
        published = self.release.tables[table.name]
        base_df = self._read_parts(table, published.parts)
        if not published.updates:
            return base_df
        # Merge the update parts with each other first, so the large base data is joined only once.
        updates_df = self._newest_updates(table, published.updates)
        unchanged_df = base_df.join(
            self._read_parts(table, published.updates), list(table.key), "left_anti"
        )
        return _drop_tombstones(updates_df).unionByName(unchanged_df)

    def _newest_updates(self, table: Table, parts: list[str]) -> DataFrame:
        update_dfs = (
            self._read_parts(_with_tombstone_field(table), [part]) for part in parts
        )
        return reduce(lambda acc, df: _upsert_rows(table, acc, df), update_dfs)

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
            # limit(0) lets Catalyst detect the empty relation and eliminate joins with it.
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(table.schema).format(table.file_format)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.path}/{table.name}")
        return reader.load([f"{self.path}/{part}" for part in parts]).selectExpr(
            *table.columns
        )


class Warehouse(Shop):
    """A writable warehouse that falls back to ``data_dir`` for tables it does not contain.

    If ``data_dir`` is omitted, the existing source is kept. If ``out_dir`` is omitted, a new
    warehouse is created in the scratch directory. Only one writer is supported at a time: a job
    that conflicts with a newer release fails with ``FileExistsError`` and publishes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        out_dir: str | None = None,
    ) -> None:
        super().__init__(spark, out_dir or new_scratch_path(spark, "warehouse"))
        source_path = (
            StorageFolder(spark, data_dir).qualified_path() if data_dir else self.path
        )
        if source_path not in (self.path, self.release.source):
            self.release = dataclasses.replace(self.release, source=source_path)
            self.follow_source()
            if self.path in self._source._lineage():
                raise JobError(
                    f"{source_path} is built on {self.path}, so it cannot become its source"
                )

    def follow_source(self) -> None:
        """Refresh the source to pick up releases published since it was opened."""
        self._source = self._open_source()
        self._opened.clear()

    def stage(self, changes: Iterable[TableChange]) -> None:
        """Write the changes, at most one per table, hidden from other readers until ``publish``."""
        changes = list(changes)
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(
                f"A step can change a table only once, but got {table_names}"
            )
        for staged in run_concurrently(self.spark, self._write, changes):
            self._list(staged)
        for change in changes:
            self._require_optional_keys(change.table)
        # Upstream tables may be among the changes, so record their versions after all writes.
        for table in (change.table for change in changes if change.table.built_from):
            staged = self.release.tables[table.name]
            upstream_versions = self.versions(table.built_from)
            self._list(
                {table.name: dataclasses.replace(staged, built_from=upstream_versions)}
            )

    def publish(
        self,
        changes: Iterable[TableChange] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Write the changes and commit them atomically with any previously staged changes."""
        self.stage(changes)
        marks = self.release.marks | dict(marks or {})
        release = dataclasses.replace(
            self.release, number=self._next_number, marks=marks
        )
        commit_release(self._folder, release)
        self.release = release
        logger.info("Published release %d of %s", release.number, self.path)

    def carry_out(self, step: PlannedStep) -> DataFrame:
        """Publish a step's changes and return its result."""
        self.publish(step.changes)
        return step.result

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its published contents."""
        self.publish([replace(table, df)])
        return self.read(table)

    @property
    def _next_number(self) -> int:
        return self.release.number + 1

    def _list(self, tables: dict[str, Published]) -> None:
        self.release = dataclasses.replace(
            self.release, tables=self.release.tables | tables
        )

    def _require_optional_keys(self, table: Table) -> None:
        for column in table.optional_unique:
            if self.enforces_unique(table, column):
                counts_df = self.read(table).groupBy(column).count()
                if duplicate_count := counts_df.filter(F.col("count") > 1).count():
                    raise IntegrityError(
                        f"{duplicate_count} values of {table.name}.{column} would repeat"
                    )

    def _write(self, change: TableChange) -> dict[str, Published]:
        """Write one change and return the new manifest entries of the affected tables."""
        mode, table, df, quarantine_table, partition_values = change
        logger.info("Writing %s (%s)", table.name, mode)
        if quarantine_table:
            return self._write_divided(table, quarantine_table, df)
        if mode == "replace_partitions":
            return {table.name: self._write_partitions(table, df, partition_values)}
        return {table.name: self._write_table(mode, table, df)}

    def _write_table(self, mode: str, table: Table, df: DataFrame) -> Published:
        """Write a table in the given mode and return its new manifest entry.

        The first write copies the full table, so that it no longer depends on its export.
        Subsequent appends, merges and small updates are written incrementally.
        """
        current = self.release.tables.get(table.name)
        if not current or mode == "replace":
            return self._write_whole(mode, table, df)
        if mode == "rewrite":
            rewritten = self._write_whole(mode, table, df)
            return dataclasses.replace(
                rewritten, version=current.version, built_from=current.built_from
            )
        # An appended row may reuse a deleted key, in which case it must override the tombstone.
        if mode == "append" and not current.has_removals:
            return current.with_part(self._write_part(table, table.conform(df)))

        changed_df = df.filter("changed") if mode == "update" else df
        if mode == "update" and changed_df.count() > MAX_UPDATED_ROWS:
            return self._write_whole(mode, table, df)
        has_tombstones = TOMBSTONE_COLUMN in df.columns
        update_table = _with_tombstone_field(table) if has_tombstones else table
        updated = current.with_update(
            self._write_part(update_table, update_table.conform(changed_df)),
            has_tombstones,
        )
        if len(updated.updates) <= MAX_UPDATE_PARTS:
            return updated
        compacted_df = self._newest_updates(table, updated.updates).hint("rebalance")
        return dataclasses.replace(
            updated, updates=[self._write_part(table, compacted_df)]
        )

    def _write_partitions(
        self, table: Table, df: DataFrame, partition_values: Sequence[str]
    ) -> Published:
        """Overwrite the given partitions, leaving all other partitions in place."""
        current = self.release.tables.get(table.name)
        if not current and self.is_published(table):
            current = self._write_whole("replace", table, self.read(table))
        replaced_values = {value or _EMPTY_PARTITION for value in partition_values}
        partition_dirs = [
            path
            for part in (current.parts if current else [])
            for path in self._leaves(part)
        ]
        retained_dirs = [
            path
            for path in partition_dirs
            if unquote(path.rpartition("=")[2]) not in replaced_values
        ]
        return Published.of(
            table,
            retained_dirs + self._leaves(self._write_part(table, table.conform(df))),
        )

    def _leaves(self, part: str) -> list[str]:
        """Return a part's partition directories, or the part itself if it already is one."""
        if part.count("/") > 1:
            return [part]
        return [
            f"{part}/{name}"
            for name in StorageFolder(self.spark, f"{self.path}/{part}").subfolders()
        ]

    def _write_whole(self, mode: str, table: Table, df: DataFrame) -> Published:
        output_df = table.conform(_drop_tombstones(df))
        if mode == "append":
            output_df = self.read(table).unionByName(output_df)
        elif mode == "merge":
            output_df = output_df.unionByName(
                self.read(table).join(df, list(table.key), "left_anti")
            )
        return Published.of(table, [self._write_part(table, output_df)])

    def _write_divided(
        self, table: Table, quarantine_table: Table, df: DataFrame
    ) -> dict[str, Published]:
        """Write valid and quarantined rows in a single pass, as two partitions of one part."""
        part = self._new_part(table)
        df = table.with_derived(quarantine_table.conform(df))
        writer = df.withColumn("refused", F.isnotnull("broken_rule")).write
        writer.partitionBy("refused").parquet(f"{self.path}/{part}")
        dirs_by_table = {
            table: f"{part}/refused=false",
            quarantine_table: f"{part}/refused=true",
        }
        return {
            target.name: Published.of(
                target, [path] if self._folder.holds(path) else []
            )
            for target, path in dirs_by_table.items()
        }

    def _write_part(self, table: Table, df: DataFrame) -> str:
        part = self._new_part(table)
        if table.in_key_order:
            df = df.orderBy(*table.key)
        elif table.sparse:
            df = df.hint("rebalance")
        writer = df.write.format(table.file_format).partitionBy(*table.partition_by)
        writer.save(f"{self.path}/{part}")
        return part

    def _new_part(self, table: Table) -> str:
        return f"{table.name}/part=r{self._next_number}-{uuid4().hex}"


def unique_key_marker(table: Table, column: str) -> str:
    """Return the ``Release.marks`` key that flags an optional unique constraint as enabled."""
    return f"unique:{table.name}.{column}"


def _upsert_rows(table: Table, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return updates_df.unionByName(
        base_df.join(updates_df, list(table.key), "left_anti")
    )


def _with_tombstone_field(table: Table) -> Table:
    """Add the tombstone column to a table definition. It is null in parts without deletes."""
    return dataclasses.replace(
        table, fields=table.fields + fields(**{TOMBSTONE_COLUMN: "boolean"})
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if TOMBSTONE_COLUMN not in df.columns:
        return df
    return df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(TOMBSTONE_COLUMN)
