"""Run streaming queries so that each micro-batch is published exactly once.

Spark replays any batch that was in flight when a query stopped. The batch ID is committed in the
same release as the batch's changes, so replaying an already published batch is a no-op. The
checkpoint is stored inside the warehouse to keep it together with the data.

None of the streams use a watermark, because messages must be counted however late they arrive.
State therefore grows with the number of keys; it is limited to IDs and a few numbers per key, and
is stored in RocksDB.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartwright.model.table import Table
from cartwright.sources.changes import TableChange
from cartwright.sources.scratch import materialize, scratch_scope
from cartwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger mode and micro-batch size limits for a streaming query.

    Without ``interval``, the query processes the available files and terminates, and the next run
    resumes from the checkpoint. With an interval such as ``"1 minute"``, it runs until stopped.
    ``max_files`` takes precedence over ``max_bytes``. If neither is set, a batch includes all
    pending files.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int | None = 64 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the size limits and does not skip old files."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_files:
            return reader.option("maxFilesPerTrigger", self.max_files)
        return (
            reader.option("maxBytesPerTrigger", self.max_bytes)
            if self.max_bytes
            else reader
        )


def read_stream(warehouse: Warehouse, table: Table, trigger_config: Pace) -> DataFrame:
    """Read a raw input as a stream with its declared schema. New rows arrive as new files."""
    # Use a glob pattern so that the path can match either a single file or a directory.
    path = f"{warehouse.exports_path()}/{{{table.export_name}}}"
    return (
        trigger_config.reader(warehouse.spark).schema(table.export_schema).parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row for each key across the entire stream.

    Spark's streaming deduplication shuffles every row. Deduplicating each Arrow batch first
    reduces skew, since all duplicates of a hot key would otherwise go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    plan_batch: Callable[[DataFrame], list[TableChange]],
    trigger_config: Pace,
) -> None:
    """Apply ``plan_batch`` to each micro-batch's new or updated rows and publish the changes."""
    progress_key = f"stream:{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Replayed batches must still be computed, or Spark's state store would miss them.
            materialized_df = materialize(batch_df, warehouse.spark)
            if batch_id > warehouse.release.marks.get(progress_key, -1):
                warehouse.follow_source()
                warehouse.publish(plan_batch(materialized_df), {progress_key: batch_id})

    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
