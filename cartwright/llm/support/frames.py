"""Size-aware join, sampling and grouping helpers that rely on actual row counts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.llm.support.workers import prepare_workers
from cartwright.operators.frames import spread
from cartwright.sources.scratch import materialize

MAX_BROADCAST_ITEMS = 2_000_000
"""Maximum number of ids, or other items of a few numbers each, to broadcast in a join."""

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HASH_RANGE = 2**62


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless explicitly configured.

    Use this for steps that are materialized one at a time, whose shuffle files would otherwise
    remain until garbage collection.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def broadcast_if_small(df: DataFrame, items_per_row: Column | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ITEMS`` items.

    Larger inputs are left to a shuffle join. The input is read twice, so pass a scan or a
    materialized DataFrame.
    """
    count_expr = F.count("*") if items_per_row is None else F.sum(items_per_row)
    item_count = df.agg(count_expr).first()[0] or 0
    return F.broadcast(df) if item_count <= MAX_BROADCAST_ITEMS else df


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the single-column ``ids``, avoiding a shuffle when ``ids`` is small."""
    return df.join(broadcast_if_small(ids), ids.columns, "left_semi")


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Keep the row with the smallest ``value_column`` for each id, ordering nulls last.

    All rows with a null id are kept. Only rows with duplicate ids are grouped.
    """
    counts = df.select(F.col(id_column).alias("id")).dropna().groupBy("id").count()
    duplicate_ids = counts.where(F.col("count") > 1).select("id")
    if not duplicate_ids.count():
        return df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    join_condition = df[id_column] == duplicate_ids["id"]
    sort_key = F.struct(F.isnull(value_column), value_column)
    deduplicated = (
        df.join(duplicate_ids, join_condition, "left_semi")
        .select(id_column, F.struct("*").alias("row"), sort_key.alias("preference"))
        .groupBy(id_column)
        .agg(F.min_by("row", "preference").alias("row"))
    )
    return df.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``size`` of ``total_rows`` rows, selected and ordered by the hash of ``keys``.

    The sample is independent of partitioning. Rows are filtered before sorting, so the tasks emit
    only about twice the sample size in total, regardless of the number of tasks.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(total_rows, 1))
    return (
        df.where(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    compare: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Compare every pair of left and right rows with the same key exactly once, block by block.

    For each key, each side is counted and hash-partitioned on its first column (an id) into blocks
    of about ``block_rows`` rows. A hot key therefore becomes many *tiles* (block pairs), which are
    distributed across all tasks. ``compare`` takes a tile's two blocks and returns the result
    columns. Both sides are read twice.
    """
    prepare_workers(left.sparkSession)
    keys, arrow_schema = list(keys), to_arrow_schema(StructType.fromDDL(schema))
    left_keys = left.select(*keys, F.lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(*keys, F.lit(False)))
    block_counts = all_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / block_rows).alias("left_blocks"),
        F.ceil(F.count_if(~F.col("is_left")) / block_rows).alias("right_blocks"),
    )
    block_counts = broadcast_if_small(
        materialize(block_counts.where("left_blocks > 0 AND right_blocks > 0"))
    )
    tile_keys = [*keys, "left_block", "right_block"]

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        block_id = F.pmod(F.xxhash64(df.columns[0]), F.col(f"{side}_blocks"))
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        replicated = df.join(block_counts, keys).select(
            *(F.col(name).alias(name) for name in df.columns),
            block_id.alias(f"{side}_block"),
            other_block_ids.alias(f"{other_side}_block"),
        )
        return spread(replicated, *tile_keys).groupBy(*tile_keys)

    def apply(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        return pa.table(list(compare(left_block, right_block)), schema=arrow_schema)

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(apply, schema)
