"""Term frequencies and TF-IDF relevance over any text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.evaluation import evaluate_once
from cartwright.functions.text import fold, is_indexable_term, words

# Replaces num_docs / doc_freq when every document contains the term, so its weight is not zero.
UBIQUITOUS_TERM_RATIO = 1.0001

RANKING_DECIMALS = 6


def extract_terms(df: DataFrame, key: str, text: Column) -> DataFrame:
    """Return one row of ``key`` and ``term`` per occurrence of an indexable word in the text."""
    # Normalizing word by word lets all but the few accented words take the fast path.
    tokens = df.select(key, F.explode(words(text)).alias("word"))
    return tokens.select(key, evaluate_once(fold(F.col("word"))).alias("term")).filter(
        is_indexable_term(F.col("term"))
    )


def compute_term_frequencies(occurrences: DataFrame) -> DataFrame:
    """Return the postings: the term frequency ``tf`` per term and key."""
    return occurrences.groupBy(*occurrences.columns).agg(F.count("*").alias("tf"))


def compute_document_frequencies(postings: DataFrame) -> DataFrame:
    """Return ``df`` per term: the number of documents that contain it."""
    return postings.groupBy("term").agg(F.count("*").alias("df"))


def term_weight(doc_freq: Column, num_docs: Column) -> Column:
    """Return the score of one occurrence of a term: its squared inverse document frequency."""
    ratio = F.when(doc_freq == num_docs, UBIQUITOUS_TERM_RATIO).otherwise(
        num_docs / doc_freq
    )
    return F.pow(F.log10(ratio), 2)


def relevance_order(key: str) -> list[Column | str]:
    """Return the ranking order. Scores are rounded so that summation order cannot break a tie."""
    return [F.round("score", RANKING_DECIMALS).desc(), key]
