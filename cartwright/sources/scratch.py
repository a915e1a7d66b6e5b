"""Intermediate results, written to shared scratch storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.files import StorageFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwright-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cartwright-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_scope_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new directory and delete it on exit.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    root = get_scratch_root(spark)
    scope_name = f"scope-{uuid4().hex}"
    token = _scope_folder.set(f"{root}/{scope_name}")
    try:
        yield
    finally:
        _scope_folder.reset(token)
        StorageFolder(spark, root).remove_child(scope_name)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, optionally moving it to another session.

    Parquet works better than ``checkpoint()`` here: downstream steps benefit from column pruning,
    and Spark plans their joins from the actual data size instead of an estimate.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
