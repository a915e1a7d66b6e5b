"""Substring and relevance-ranked search over the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.evaluation import evaluate_once
from cartwright.functions.json_values import contains_string_value, may_contain_string
from cartwright.functions.text import fold, fold_string
from cartwright.model.raw import SAVED_SEARCHES
from cartwright.model.shop import PRODUCTS
from cartwright.operators.frames import create_single_row_df
from cartwright.operators.keys import filter_by_values
from cartwright.operators.ordered import top_n_per_key, with_row_number
from cartwright.operators.relevance import (
    relevance_order,
    compute_document_frequencies,
    compute_term_frequencies,
    extract_terms,
    term_weight,
)
from cartwright.plans.catalog.search_index import (
    INDEX_SIZE,
    POSTINGS,
    extract_product_terms,
)
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop


def search_substring(
    spark: SparkSession, data_dir: str, word: str = "mechanical"
) -> DataFrame:
    """Return the products that contain a word, with flags showing which fields matched.

    Title and description use a case- and accent-insensitive substring match. Attributes require
    an exact match on a string value at any depth.
    """
    attributes = F.col("attributes")
    in_attributes = may_contain_string(attributes, word) & contains_string_value(
        F.try_parse_json(attributes), word
    )
    match_conditions = {
        "in_title": fold(F.col("title")).contains(fold_string(word)),
        "in_description": fold(F.col("description")).contains(fold_string(word)),
        "in_attributes": in_attributes,
    }
    flags = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in match_conditions.items()
    )
    products = (
        Shop(spark, data_dir)
        .read(PRODUCTS)
        .withColumn("found", evaluate_once(F.struct(*flags)))
    )
    flagged_df = products.select("id", "sku", "title", "found.*")
    return flagged_df.filter(
        F.col("in_title") | F.col("in_description") | F.col("in_attributes")
    )


def search_ranked(
    spark: SparkSession, data_dir: str, query: str = "mechanical backlight"
) -> DataFrame:
    """Return all products that contain any query term, ranked by relevance.

    Title, description and searchable attributes are weighted equally. Each occurrence of a query
    term adds ``log10(product count / document frequency)`` squared to the score. Terms are not
    stemmed, and case, accents and stop words are ignored.
    """
    shop = Shop(spark, data_dir)
    search_df = create_single_row_df(spark, search_id=1, query_text=query)
    scores = compute_relevance_scores(shop, search_df).select(
        F.col("product_id").alias("id"), "score"
    )
    matched_df = shop.read(PRODUCTS).select("id", "sku", "title").join(scores, "id")
    return with_row_number(matched_df, relevance_order("id")).select(
        "id", "pos", "sku", "title", "score"
    )


def run_saved_searches(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products for each saved search, in one pass over the catalogue or its index.

    Products are scored as in ``search_ranked``. Searches with no matches produce no rows.
    """
    shop = Shop(spark, data_dir)
    scores = compute_relevance_scores(shop, shop.read(SAVED_SEARCHES))
    top_results = top_n_per_key(
        scores, ["search_id"], relevance_order("product_id"), limit
    )
    return top_results.select("search_id", "pos", "product_id", "score")


def compute_relevance_scores(shop: Shop, searches: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``score`` of each product for each ``search_id`` whose ``query_text`` it matches.

    Uses the index if it is up to date. Otherwise tokenises the catalogue and filters to the query
    terms before aggregating.
    """
    query_terms = extract_terms(searches, "search_id", F.col("query_text")).distinct()
    distinct_terms = query_terms.select("term").distinct()
    if shop.is_current(POSTINGS):
        postings = filter_by_values(shop.read(POSTINGS), distinct_terms)
        products_count = shop.read(INDEX_SIZE).scalar()
    else:
        products = shop.read(PRODUCTS)
        occurrences = filter_by_values(extract_product_terms(products), distinct_terms)
        postings = materialize(compute_term_frequencies(occurrences))
        products_count = products.agg(F.count("*")).scalar()

    weights = compute_document_frequencies(postings).select(
        "term", term_weight(F.col("df"), products_count).alias("weight")
    )
    return (
        postings.join(materialize(query_terms.join(weights, "term")), "term")
        .groupBy("search_id", "product_id")
        .agg(F.sum(F.col("tf") * F.col("weight")).alias("score"))
    )
