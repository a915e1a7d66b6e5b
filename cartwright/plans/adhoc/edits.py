"""Insert, update and delete rows in the five shop tables, enforcing their constraints.

Unlike loads, edits do not quarantine rows: if any row violates a constraint, nothing is changed.

Conditions use the shop's case- and accent-insensitive collation. Only JSON is compared exactly.
"""

import dataclasses
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import IntegrityError, JobError
from cartwright.functions.addresses import pack_address
from cartwright.functions.text import fold, is_any_of
from cartwright.functions.times import resolve_batch_time
from cartwright.model.raw import CUSTOMER_INTAKE
from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_EVENTS,
    PRODUCTS,
    STORED_JSON_COLUMNS,
    get_shop_table,
)
from cartwright.model.table import Table
from cartwright.operators.frames import union_all
from cartwright.operators.integrity import find_duplicate_keys, with_broken_rule
from cartwright.operators.keys import with_match_flag, with_new_ids
from cartwright.plans.adhoc.queries import execute_query
from cartwright.plans.maintenance.cascades import plan_delete
from cartwright.sources.changes import PlannedStep, append, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse


@dataclasses.dataclass(frozen=True)
class Edit:
    """An update that sets columns to Spark SQL ``values``, or a delete if ``values`` is None.

    A row matches if it satisfies the Spark SQL condition ``where`` and, when a string ``column`` is
    given, its value is in ``one_of`` (a sequence of strings or a single-column DataFrame).
    """

    table: Table
    values: Mapping[str, str] | None = None
    where: str = "true"
    column: str | None = None
    one_of: Sequence[str] | DataFrame = ()


def insert_rows(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    query: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append the result of a Spark SQL query to a table and return the rows as stored.

    Columns are matched by name. Omitted columns use their defaults, and rows are assigned new ids.
    IP addresses may be given as strings.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = get_shop_table(table_name)
    source_df = execute_query(warehouse, query)
    _require_updatable_columns(table, source_df.columns)
    typed_df = _cast_to_schema(
        table, table.with_defaults(source_df, resolve_batch_time(now))
    )
    keyed_df = with_new_ids(typed_df, source_df.columns, warehouse.read(table))
    valid_df = _validate_and_normalize(warehouse, table, keyed_df, table.field_names)
    warehouse.publish([append(table, valid_df)])
    return valid_df


def update_rows(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    values: Mapping[str, str],
    where: str = "true",
    out_dir: str | None = None,
) -> DataFrame:
    """Set columns to Spark SQL expressions in the matching rows and return the rows that changed.

    Expressions are evaluated against the original row. Derived columns are recomputed automatically.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = get_shop_table(table_name)
    matched_df = materialize(_find_matching_rows(warehouse, Edit(table, values, where)))
    return warehouse.carry_out(_plan_update(warehouse, table, matched_df, values))


def delete_rows(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    where: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete the rows matching a Spark SQL condition and return whether each one was deleted.

    Deleting an order cascades to its lines and events. Referenced customers and products are kept.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = get_shop_table(table_name)
    matched_ids = materialize(
        _find_matching_rows(warehouse, Edit(table, where=where)).select("id")
    )
    return warehouse.carry_out(plan_delete(warehouse, table, matched_ids))


def edit_rows_where(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean up customers, products and order events with four conditional edits in one transaction.

    Activates re-registered customers, sets the stock of ecru products to zero, normalizes the
    ``paid`` event type and deletes status poll events. Returns the ``apply_edits`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    intake_emails = warehouse.read(CUSTOMER_INTAKE).select("email")
    edits = [
        Edit(CUSTOMERS, {"is_active": "true"}, column="email", one_of=intake_emails),
        Edit(PRODUCTS, {"stock_quantity": "0"}, column="color", one_of=["ecru"]),
        Edit(
            ORDER_EVENTS, {"event_type": "'paid'"}, column="event_type", one_of=["paid"]
        ),
        Edit(ORDER_EVENTS, column="event_type", one_of=["status_polled"]),
    ]
    return apply_edits(warehouse, edits)


def apply_edits(warehouse: Warehouse, edits: Sequence[Edit]) -> DataFrame:
    """Apply the edits in order and publish them atomically. Each edit sees the earlier ones.

    Returns the ``id`` of each matched row, the original value of the edit's column as
    ``matched_text``, and whether the row ``changed``.
    """
    reports = []
    for edit_no, edit in enumerate(edits, start=1):
        matched_df = materialize(_find_matching_rows(warehouse, edit))
        if edit.values is None:
            outcomes, changes = plan_delete(warehouse, edit.table, matched_df)
            changed_df = outcomes.filter("deleted")
        else:
            changed_df, changes = _plan_update(
                warehouse, edit.table, matched_df, edit.values
            )
        warehouse.stage(changes)
        matched_text = F.col(edit.column) if edit.column else F.lit(None).cast("string")
        report = matched_df.select(
            "id", F.lit(edit_no).alias("edit_no"), matched_text.alias("matched_text")
        )
        reports.append(
            with_match_flag(report, "changed", "id", changed_df.select("id"))
        )
    warehouse.publish()
    return union_all(reports).select("edit_no", "id", "matched_text", "changed")


def _find_matching_rows(shop: Shop, edit: Edit) -> DataFrame:
    df = shop.read(edit.table)
    if isinstance(edit.one_of, DataFrame):
        lookup_df = materialize(
            edit.one_of.select(fold(edit.one_of[0]).alias("wanted")).distinct()
        )
        df = df.join(
            lookup_df, fold(F.col(edit.column)) == F.col("wanted"), "left_semi"
        )
    elif edit.column:
        df = df.filter(is_any_of(F.col(edit.column), edit.one_of))
    collated_columns = {
        name: F.col(name).cast("string collate UNICODE_CI_AI")
        for name, data_type in edit.table.columns.items()
        if data_type == "string" and (edit.table, name) not in STORED_JSON_COLUMNS
    }
    collated_df = df.withColumn("_stored", F.struct("*")).withColumns(collated_columns)
    return collated_df.filter(edit.where).select("_stored.*")


def _plan_update(
    shop: Shop, table: Table, df: DataFrame, values: Mapping[str, str]
) -> PlannedStep:
    _require_updatable_columns(table, list(values))
    updated_df = df.withColumns({name: F.expr(value) for name, value in values.items()})
    changed_df = _validate_and_normalize(
        shop,
        table,
        materialize(_cast_to_schema(table, updated_df).subtract(df)),
        values,
    )
    return PlannedStep(changed_df, [merge(table, changed_df)])


def _require_updatable_columns(table: Table, column_names: list[str]) -> None:
    if invalid_columns := [
        name for name in column_names if name == "id" or name not in table.field_names
    ]:
        raise JobError(
            f"{table.name} has no settable column {', '.join(invalid_columns)}"
        )


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    if ("source_ip", "string") in df.dtypes:
        df = df.withColumn("source_ip", pack_address(F.col("source_ip")))
    return table.conform(df)


def _validate_and_normalize(
    shop: Shop, table: Table, df: DataFrame, written_columns: Collection[str]
) -> DataFrame:
    """Return the rows normalized for storage, or raise ``IntegrityError`` on a constraint violation.

    Only keys that involve ``written_columns`` are checked, so existing orphan rows can be edited.
    """
    unchanged_df = shop.read(table).join(df, "id", "left_anti")
    foreign_keys = tuple(
        key for key in table.foreign_keys if key.column in written_columns
    )
    checked_df = with_broken_rule(
        df, dataclasses.replace(table, foreign_keys=foreign_keys), shop.read
    )
    violations = [checked_df.select("broken_rule").dropna()]
    for key in (
        key for key in table.unique_keys if not set(key).isdisjoint(written_columns)
    ):
        rule = F.lit("_".join([*key, "unique"])).alias("broken_rule")
        violations.append(
            find_duplicate_keys(df, unchanged_df, table, key).select(rule)
        )
    if violation_counts := sorted(
        union_all(violations).groupBy("broken_rule").count().collect()
    ):
        summary = ", ".join(f"{rule} ({count})" for rule, count in violation_counts)
        raise IntegrityError(f"The edit breaks rules of {table.name}: {summary}")
    return table.with_stored_spelling(df)
