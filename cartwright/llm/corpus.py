"""Readers for the tables in a corpus directory, and the training/held-out split.

::

    documents.parquet    doc_id, text, lang, source, n_chars
    labels.parquet       doc_id, quality, toxic   (0 or 1, for some of the documents)
    embeddings.parquet   vec_id, embedding, label
    pages.parquet        page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.support.frames import broadcast_if_small
from cartwright.llm.support.workers import prepare_workers

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_documents(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``label`` for the labelled documents that are not held out."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        F.isnotnull(label) & ~is_held_out()
    )
    labels_df = labels_df.select("doc_id", F.col(label).alias("label"))
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return texts_df.join(broadcast_if_small(labels_df), "doc_id")
