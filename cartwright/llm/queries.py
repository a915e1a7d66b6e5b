"""Jobs that run each corpus operator on a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import stages
from cartwright.llm.corpus import is_held_out, read_table, read_training_documents
from cartwright.llm.embedding_dedup import find_embedding_components
from cartwright.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from cartwright.llm.licenses import scan_licenses
from cartwright.llm.multi_index import build_multi_index, search
from cartwright.llm.quality import fit_quality_model
from cartwright.llm.simhash import find_simhash_components
from cartwright.llm.substrings import remove_repeated_passages
from cartwright.llm.toxicity import fit_toxicity_model
from cartwright.llm.unigram import UnigramCodec, UnigramVocabulary

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
DUPLICATE_COSINE_THRESHOLD = 0.93

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= {DUPLICATE_COSINE_THRESHOLD}
), reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       min(other_id) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
"""Brute-force DuckDB reference query for ``embedding_duplicates``."""


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign all documents to 4096-token sequences, returning one row per document chunk."""
    return stages.pack(
        spark, read_table(spark, data_dir, "documents"), data_dir, tokenizer_dir
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    components_df = find_simhash_components(
        documents, stages.SHINGLE_WORDS, stages.MAX_HAMMING_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on labelled documents that are not held out."""
    model = fit_quality_model(read_training_documents(spark, data_dir, "quality"))
    return _predict_labels(
        spark, data_dir, model.score("text"), stages.QUALITY_THRESHOLD
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages repeated from earlier documents and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether it round-trips exactly."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    codec = UnigramCodec(spark, UnigramVocabulary.from_model_file(path))
    encoded_df = read_table(spark, data_dir, "documents").withColumn(
        "ids", codec.encode("text")
    )
    return encoded_df.select(
        "doc_id",
        F.col("ids").alias("token_ids"),
        F.array_size("ids").alias("n_tokens"),
        codec.decode("ids").eqNullSafe(F.col("text")).alias("round_trips"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other vectors by inner product for every 20th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search(build_multi_index(embeddings), queries_df, NUM_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on labelled documents that are not held out."""
    model = fit_toxicity_model(read_training_documents(spark, data_dir, "toxic"))
    return _predict_labels(
        spark, data_dir, model.score("text"), stages.TOXICITY_THRESHOLD
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the coverage and span of every match."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licenses", "license_matches")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on common layouts and markup labels."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the lowest id per group as kept."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def _predict_labels(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
