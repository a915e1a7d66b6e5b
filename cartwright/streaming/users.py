"""Streaming ingestion of user CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.plans.ingest.users import (
    IMPORTED_USERS,
    IMPORTED_USERS_QUARANTINE,
    imported_users,
    parse_and_validate_lines,
    split_valid_and_rejected,
)
from cartwright.sources.changes import TableChange, append
from cartwright.sources.user_csv import read_lines, require_readable_files
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.runner import Pace, run_stream


def stream_user_files(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    escaped_names: bool = False,
) -> DataFrame:
    """Append each new file under ``csv_dir`` exactly once to the table given by its file name.

    Files must be moved into the directory atomically. Returns user counts per table and city.
    A file name that ``load_user_files`` would reject fails the stream at startup or on the next
    micro-batch.
    """
    require_readable_files(spark, csv_dir)
    warehouse = Warehouse(spark, out_dir=out_dir)

    def plan_batch(batch_df: DataFrame) -> list[TableChange]:
        require_readable_files(spark, csv_dir)
        valid_df, rejected_df = split_valid_and_rejected(batch_df)
        return [
            append(IMPORTED_USERS, valid_df),
            append(IMPORTED_USERS_QUARANTINE, rejected_df),
        ]

    parsed_df = parse_and_validate_lines(
        read_lines(pace.reader(spark), csv_dir, escaped_names)
    )
    run_stream(warehouse, IMPORTED_USERS.name, parsed_df, plan_batch, pace)
    users_df = imported_users(warehouse)
    return users_df.groupBy("table_name", "city").agg(F.count("*").alias("users_count"))
