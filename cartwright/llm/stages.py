"""Corpus pipeline stages, configured with production parameters.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. The
toxicity and quality classifiers are trained on the labelled documents in that directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.corpus import read_training_documents
from cartwright.llm.packing import TextEncoder, tokenize_and_chunk, pack_chunks
from cartwright.llm.quality import fit_quality_model
from cartwright.llm.simhash import drop_near_duplicates
from cartwright.llm.substrings import remove_repeated_passages
from cartwright.llm.toxicity import fit_toxicity_model

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic rows. Rows are scored independently, and null text is treated as empty."""
    model = fit_toxicity_model(read_training_documents(spark, data_dir, "toxic"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality rows. Rows are scored independently, and null text is treated as empty."""
    model = fit_quality_model(read_training_documents(spark, data_dir, "quality"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and update ``n_chars`` if present.

    Documents left empty by the removal are dropped. Those already null or empty are kept.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    has_removals = F.col("removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.filter(~has_removals | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each chunk's position in a 4096-token sequence and the CRC-32 of its token ids.

    Null or empty text yields only the EOS token. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks_df = tokenize_and_chunk(
        docs, TextEncoder(path, drops_white_space=True), EOS_TOKEN_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
