"""Profile the types and structure of the JSON columns."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import (
    is_valid_json,
    mask_json_values,
    top_level_type,
)
from cartwright.model.raw import (
    CUSTOMER_INTAKE,
    EVENT_FEED,
    ORDER_INTAKE,
    ORDER_REQUESTS,
    PRODUCT_INTAKE,
)
from cartwright.model.shop import STORED_JSON_COLUMNS
from cartwright.operators.frames import union_all
from cartwright.sources.warehouse import Shop

RAW_JSON_COLUMNS = (
    (CUSTOMER_INTAKE, "preferences"),
    (PRODUCT_INTAKE, "attributes"),
    (ORDER_INTAKE, "delivery_details"),
    (EVENT_FEED, "payload"),
    (ORDER_REQUESTS, "items_json"),
    (ORDER_REQUESTS, "delivery_details"),
)


def json_document_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw JSON column by top-level JSON type.

    Shows what a load would reject. Nulls are reported as ``MISSING``, and text that is not exactly
    one JSON value as ``MALFORMED``.
    """
    shop = Shop(spark, data_dir)
    documents = union_all(
        shop.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("text"),
        )
        for table, column in RAW_JSON_COLUMNS
    )
    json_type = top_level_type(F.col("text")).alias("json_type")
    return documents.groupBy("table_name", "column_name", json_type).agg(
        F.count("*").alias("row_count")
    )


def json_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values, and the rows containing them, per path and type in the stored JSON columns.

    Shows which fields are frequent and consistent enough to promote to columns. As in the other
    jobs, a malformed document is treated as having no fields.
    """
    shop = Shop(spark, data_dir)
    shapes = union_all(
        shop.read(table)
        .select(F.lit(table.name), mask_json_values(F.col(column)))
        .toDF("table", "shape")
        for table, column in STORED_JSON_COLUMNS
    )
    shape_counts = shapes.groupBy("table", "shape").count()
    partial_counts = _count_json_paths(
        shape_counts.withColumn("is_sound", is_valid_json(F.col("shape")))
    )
    return partial_counts.groupBy("table_name", "json_path", "json_type").agg(
        F.sum("values_count").alias("values_count"),
        F.sum("rows_count").alias("rows_count"),
    )


def _count_json_paths(shapes: DataFrame) -> DataFrame:
    """Count JSON paths, parsing each distinct shape (a document with masked values) once.

    The original documents never leave the JVM. Shapes are parsed in Python because they can nest
    to any depth, and column expressions would need one pass per level.
    """
    token_pattern = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")\s*:|(""|\w+|[][{}])')
    type_names = {
        "{": "OBJECT",
        "[": "ARRAY",
        '""': "STRING",
        "0": "NUMBER",
        "null": "NULL",
    }

    def iter_typed_paths(shape: str) -> Iterator[tuple[str, str]]:
        # Each node is (type, children keyed by name or index), so duplicate keys count once.
        root, name = {}, None
        stack = [root]
        for quoted_name, token in token_pattern.findall(shape):
            if quoted_name:
                name = (
                    json.loads(quoted_name).encode(errors="backslashreplace").decode()
                )
            elif token in "]}":
                stack.pop()
            else:
                siblings, children = stack[-1], {}
                node = type_names.get(token, "BOOLEAN"), children
                siblings[len(siblings) if name is None else name], name = node, None
                if token in "[{":
                    stack.append(children)
        queue = [("$", root[0][1])]
        for path, members in queue:
            for key, (json_type, children) in members.items():
                queue.append(
                    (
                        f"{path}.{key}" if isinstance(key, str) else f"{path}[*]",
                        children,
                    )
                )
                yield queue[-1][0], json_type

    def count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value_counts, row_counts = Counter(), Counter()
            for table, shape, document_count, is_valid in batch.itertuples(index=False):
                for entry, occurrences in Counter(
                    iter_typed_paths(shape) if is_valid else ()
                ).items():
                    value_counts[table, *entry] += document_count * occurrences
                    row_counts[table, *entry] += document_count
            yield pd.DataFrame(
                [
                    (*entry, value_counts[entry], row_counts[entry])
                    for entry in row_counts
                ],
                columns=[
                    "table_name",
                    "json_path",
                    "json_type",
                    "values_count",
                    "rows_count",
                ],
            )

    key_schema = "table_name string, json_path string, json_type string"
    return shapes.mapInPandas(
        count_paths, f"{key_schema}, values_count bigint, rows_count bigint"
    )
