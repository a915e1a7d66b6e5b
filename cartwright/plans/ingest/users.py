"""Import user CSV files and match the users to customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import fold, is_full_match
from cartwright.model.raw import USER_CSV_LINES
from cartwright.model.rules import max_characters
from cartwright.model.shop import CUSTOMERS
from cartwright.model.table import Field, Rule, Table, fields
from cartwright.sources.changes import replace, replace_partitions
from cartwright.sources.scratch import materialize
from cartwright.sources.user_csv import (
    NULL_MARKER,
    read_lines,
    require_readable_files,
    target_table,
    with_user_fields,
)
from cartwright.sources.warehouse import Shop, Warehouse

_EMAIL_REQUIRED = Rule("required", lambda email: email != NULL_MARKER)
_REJECTED_LINE_FIELDS = fields(
    file_path="string", raw_line="string", broken_rule="string"
)

LOADED_USERS = Table(
    "load_data_users",
    (
        Field("email", "string", (_EMAIL_REQUIRED, max_characters(320))),
        Field("city", "string", (max_characters(160),)),
    ),
)
LOADED_USERS_QUARANTINE = Table(
    "load_data_users_quarantine", _REJECTED_LINE_FIELDS, sparse=True
)

IMPORTED_USERS = Table(
    "imported_users",
    LOADED_USERS.fields + fields(table_name="string"),
    partition_by=("table_name",),
)
"""All target tables of the import, each stored as a partition with ``email`` and ``city``."""
IMPORTED_USERS_QUARANTINE = Table(
    "imported_users_quarantine",
    _REJECTED_LINE_FIELDS + fields(table_name="string"),
    sparse=True,
    partition_by=("table_name",),
)


def load_user_files(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    escaped_names: bool = False,
) -> DataFrame:
    """Overwrite ``load_data_users`` with the valid lines of all files under ``csv_dir``; return it.

    Blank lines and lines with a null e-mail or an over-long value are quarantined. Duplicate lines
    are kept, and fields after the second are ignored. If Spark would not read a file, the run fails
    with that file's name; set ``escaped_names`` if names are percent-encoded to avoid this.
    """
    require_readable_files(spark, csv_dir)
    warehouse = Warehouse(spark, out_dir=out_dir)
    loaded, rejected = split_valid_and_rejected(
        parse_and_validate_lines(read_lines(spark.read, csv_dir, escaped_names))
    )
    warehouse.publish(
        [replace(LOADED_USERS, loaded), replace(LOADED_USERS_QUARANTINE, rejected)]
    )
    return warehouse.read(LOADED_USERS)


def import_user_files(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    escaped_names: bool = False,
) -> DataFrame:
    """Load each file under ``csv_dir`` into the target table derived from its file name.

    Only tables with a matching file are overwritten. Returns the counts per table.
    Lines and file names are handled as in ``load_user_files``.
    """
    require_readable_files(spark, csv_dir)
    warehouse = Warehouse(spark, out_dir=out_dir)
    lines = materialize(
        parse_and_validate_lines(read_lines(spark.read, csv_dir, escaped_names))
    )
    is_valid = F.col("broken_rule").isNull()
    summary = materialize(
        lines.groupBy("table_name").agg(
            F.count_distinct("file_path").alias("files_read"),
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(~is_valid).alias("rows_rejected"),
            F.count_if(is_valid & F.col("city").isNull()).alias("null_cities"),
            F.count_distinct(F.when(is_valid, F.col("city"))).alias("distinct_cities"),
        )
    )

    # Safe to collect: there is at most one partition per file, and Spark has already listed the files.
    partitions = [name for (name,) in summary.select("table_name").collect()]
    outputs = zip(
        (IMPORTED_USERS, IMPORTED_USERS_QUARANTINE), split_valid_and_rejected(lines)
    )
    warehouse.publish(
        replace_partitions(table, df, partitions) for table, df in outputs
    )
    return summary


def read_imported_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read ``email`` and ``city`` from one target table of the import."""
    users = imported_users(Shop(spark, data_dir))
    return users.filter(F.col("table_name") == table_name).drop("table_name")


def imported_users(shop: Shop) -> DataFrame:
    """Read all target tables, restoring the empty ``table_name`` partition value Spark reads as null."""
    return shop.read(IMPORTED_USERS).fillna({"table_name": ""})


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed fields, its target ``table_name`` and the ``broken_rule``, if any."""
    blank_line_violation = F.when(
        is_full_match(F.col("raw_line"), r"\r*"), "line_blank"
    )
    return with_user_fields(lines).withColumns(
        {
            "table_name": target_table(F.col("file_path")),
            "broken_rule": F.coalesce(
                blank_line_violation, LOADED_USERS.first_violation()
            ),
        }
    )


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into those to load and those to quarantine."""
    is_valid = F.col("broken_rule").isNull()
    return validated.filter(is_valid), validated.filter(~is_valid)


def match_imported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to the CSV lines on normalized e-mail, and return each one's latest city.

    The latest city is the last non-empty one, ordered by file path and then line number.
    """
    shop = Shop(spark, data_dir)
    email_key = fold(F.col("email")).alias("email_key")
    city_sort_key = F.when(F.col("city") != "", F.struct("file_path", "line_no"))
    users = (
        with_user_fields(shop.read(USER_CSV_LINES))
        .groupBy(email_key)
        .agg(
            F.count("*").alias("lines_count"),
            F.count_distinct("file_path").alias("files_count"),
            F.max_by("city", city_sort_key).alias("city"),
        )
    )
    customers = shop.read(CUSTOMERS).select(
        email_key, F.col("id").alias("customer_id"), "email"
    )
    return customers.join(users, "email_key").drop("email_key")
