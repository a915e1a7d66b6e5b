"""Helpers for creating and collecting DataFrames and comparing them with DuckDB results."""

import math
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.raw import RAW_TABLES
from cartwright.model.shop import SHOP_TABLES
from cartwright.model.table import Table
from cartwright.sources.warehouse import Shop


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SHOP_TABLES + RAW_TABLES:
            path = Path(data_dir, table.export_name)
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def create_int_df(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Create a DataFrame of 64-bit integer columns."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, column_names))


def evaluate(
    spark: SparkSession, function: Callable[[Column], Column], values: Sequence
) -> list:
    """Apply a column function to each value and return the results."""
    input_df = spark.createDataFrame(pa.table({"value": list(values)}))
    result_df = input_df.select(function(F.col("value")).alias("result"))
    return [row["result"] for row in collect_dicts(result_df)]


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts in their original order, with timestamps as naive UTC datetimes."""
    table = _to_arrow_table(result)
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns with nulls last."""
    rows = (tuple(row.values()) for row in collect_dicts(result))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_stored_rows(
    spark: SparkSession, data_dir: str, table: Table, *columns: str
) -> list[tuple]:
    """Read a table with a fresh reader and return its sorted rows, optionally only `columns`."""
    return collect_sorted_rows(
        Shop(spark, data_dir).read(table).select(*(columns or table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small float tolerance."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} != {_normalized_schema(expected)}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types without engine-specific details.

    Time zones, nullability and list element names are stripped.
    """
    engine_specific_pattern = r", tz=[^\]]*| not null|(?<=list<)\w*: "
    return [
        (field.name, re.sub(engine_specific_pattern, "", str(field.type)))
        for field in table.schema
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
