"""Remove duplicate order events caused by sender retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.shop import ORDER_EVENTS
from cartwright.sources.changes import merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse


def purge_retried_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate events on all columns except ``id``, timestamp included, keeping the lowest id.

    Retries inflate the revenue report's event counts. Returns the retained events that had
    duplicates.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    events = warehouse.read(ORDER_EVENTS)
    content = F.struct(*(name for name in ORDER_EVENTS.field_names if name != "id"))
    # Shuffle a hash instead of the payloads. Use epoch micros because JSON loses timestamp precision.
    hash_input = content.withField("created_at", F.unix_micros("created_at"))
    digests = events.select(
        "id", F.unhex(F.sha2(F.to_json(hash_input), 256)).alias("digest")
    )
    duplicate_groups = materialize(
        digests.groupBy("digest")
        .agg(F.min("id").alias("first_id"), (F.count("*") - 1).alias("retries_removed"))
        .filter(F.col("retries_removed") > 0)
    )
    duplicates = digests.join(duplicate_groups, "digest").filter(
        F.col("id") != F.col("first_id")
    )
    to_delete = materialize(events.join(duplicates, "id", "left_semi"))
    warehouse.publish([merge(ORDER_EVENTS, to_delete, remove_if=F.lit(True))])
    retained_events = events.join(
        duplicate_groups.withColumnRenamed("first_id", "id"), "id"
    )
    return retained_events.select("id", "order_id", "event_type", "retries_removed")
