"""Declarative table definitions.

Parquet does not support constraints, defaults or generated columns, so each definition holds them
as column expressions that are shared by loads, audits and writes.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.text import fold
from cartwright.functions.times import timestamp_literal

ColumnResolver = Callable[[str], Column]
"""Resolves a column by name: ``F.col`` for a row, ``getField`` for a nested struct."""

NOW = object()
"""Sentinel for a column that defaults to the run timestamp."""


@dataclass(frozen=True)
class Rule:
    """A validation predicate on a single value, with an optional normaliser for valid values."""

    name: str
    holds: Callable[[Column], Column]
    stored_as: Callable[[Column], Column] | None = None


class Violation(NamedTuple):
    """A row predicate for a rule violation. As in SQL, a rule fails only on false; null passes."""

    column: str | None
    rule: str
    occurs: Column

    @property
    def label(self) -> str:
        """The rule name, prefixed with the column name if there is one."""
        return f"{self.column}_{self.rule}" if self.column else self.rule


@dataclass(frozen=True)
class Field:
    """A column with its type, validation rules and the default used when a batch omits it."""

    name: str
    data_type: str
    rules: tuple[Rule, ...] = ()
    default: object = None

    def arriving_as(self, data_type: str, *rules: Rule) -> "Field":
        """Return the raw-input version of this field, with a looser type and any extra rules."""
        return replace(self, data_type=data_type, rules=self.rules + rules)

    def default_at(self, now: datetime) -> Column:
        """Return the default value as a typed literal."""
        if self.default is NOW:
            return timestamp_literal(now, self.data_type)
        return F.lit(self.default).cast(self.data_type)


@dataclass(frozen=True)
class DerivedColumn:
    """A generated column, computed from the other columns on every write."""

    name: str
    data_type: str
    compute: Callable[[ColumnResolver], Column]


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing a parent's id. Unless ``cascades`` is set, child rows block deletes."""

    column: str
    parent: "Table"
    cascades: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, integrity constraints and storage layout.

    An ``exported`` table is read from the input directory until a job publishes it. All other
    tables are job outputs and are empty until published. A ``sparse`` table receives a few rows
    from each of many tasks, so it is compacted before writing to avoid small files. A table with
    ``in_key_order`` is sorted before writing so that lookups can skip most files. A table that is
    ``built_from`` others, such as an index, becomes stale when any of them changes. Columns in
    ``optional_unique`` may contain duplicates until a job enables their unique constraint.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    checks: Mapping[str, Callable[[ColumnResolver], Column]] = field(
        default_factory=dict
    )
    unique_keys: tuple[tuple[str, ...], ...] = ()
    optional_unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()
    built_from: tuple["Table", ...] = ()
    exported: bool = False
    sparse: bool = False
    in_key_order: bool = False
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def field_names(self) -> list[str]:
        """The column names, excluding derived columns."""
        return [column.name for column in self.fields]

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column name to data type, including derived columns."""
        return {column.name: column.data_type for column in self.fields + self.derived}

    @property
    def unique_columns(self) -> list[str]:
        """The columns with a single-column unique constraint, excluding the id."""
        return [key[0] for key in self.unique_keys if len(key) == 1]

    @property
    def export_name(self) -> str:
        """The file or directory name of the table's export."""
        return f"{self.name}.parquet"

    @property
    def export_schema(self) -> str:
        """The DDL schema of an export, which excludes derived columns."""
        return _to_ddl(self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table, including derived columns."""
        return _to_ddl(self.fields + self.derived)

    def compared(self, name: str) -> Column:
        """Return the column's comparison key, which is case- and accent-insensitive for strings."""
        return fold(F.col(name)) if self.columns[name] == "string" else F.col(name)

    def checks_named(
        self, *names: str
    ) -> dict[str, Callable[[ColumnResolver], Column]]:
        """Return the named checks, for raw inputs that lack the columns the other checks need."""
        return {name: self.checks[name] for name in names}

    def column_violations(self, resolver: ColumnResolver = F.col) -> list[Violation]:
        """Return one violation predicate per column rule."""
        return [
            Violation(column.name, rule.name, ~rule.holds(resolver(column.name)))
            for column in self.fields
            for rule in column.rules
        ]

    def check_violations(self, resolver: ColumnResolver = F.col) -> list[Violation]:
        """Return one violation predicate per row-level check."""
        return [
            Violation(None, name, ~check(resolver))
            for name, check in self.checks.items()
        ]

    def first_violation(self, resolver: ColumnResolver = F.col) -> Column:
        """Return the label of the first violated column rule or check, or null for a valid row."""
        violations = self.column_violations(resolver) + self.check_violations(resolver)
        return F.coalesce(
            *(F.when(violation.occurs, violation.label) for violation in violations)
        )

    def with_defaults(self, df: DataFrame, now: datetime) -> DataFrame:
        """Add missing columns with their default values. Explicit nulls are preserved."""
        missing_fields = [
            column for column in self.fields if column.name not in df.columns
        ]
        return df.withColumns(
            {column.name: column.default_at(now) for column in missing_fields}
        )

    def stored_spellings(self) -> dict[str, Column]:
        """Return the expressions for columns that are normalised when stored, such as enums."""
        return {
            column.name: rule.stored_as(F.col(column.name))
            for column in self.fields
            for rule in column.rules
            if rule.stored_as
        }

    def with_stored_spelling(self, df: DataFrame) -> DataFrame:
        """Normalise the values of valid rows to their canonical stored form."""
        return df.withColumns(self.stored_spellings())

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Recompute the derived columns."""
        if not self.derived:
            return df
        return df.withColumns(
            {column.name: column.compute(F.col) for column in self.derived}
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, recomputing derived columns."""
        casts = (f"CAST({column.name} AS {column.data_type})" for column in self.fields)
        return self.with_derived(df.selectExpr(*casts))

    def quarantine(self, *reason_columns: str) -> "Table":
        """Return the quarantine table, which stores rejected rows unchanged with the reason."""
        reason_fields = tuple(Field(name, "string") for name in reason_columns)
        return Table(
            f"{self.name}_quarantine",
            self.fields + reason_fields,
            self.key,
            sparse=True,
        )


def fields(**data_types: str) -> tuple[Field, ...]:
    """Build fields without rules or defaults from ``name=data_type`` arguments."""
    return tuple(Field(name, data_type) for name, data_type in data_types.items())


def _to_ddl(columns: Iterable[Field | DerivedColumn]) -> str:
    return ", ".join(f"{column.name} {column.data_type}" for column in columns)
