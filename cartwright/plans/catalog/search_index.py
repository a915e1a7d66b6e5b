"""The catalogue's full-text index: postings sorted by term, term statistics and product count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import MIN_TERM_LENGTH, fold
from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import spread
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.relevance import (
    compute_document_frequencies,
    compute_term_frequencies,
    extract_terms,
)
from cartwright.sources.changes import TableChange, PlannedStep, merge, replace
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

POSTINGS = Table(
    "search_postings",
    fields(term="string", product_id="bigint", tf="bigint"),
    key=("term", "product_id"),
    built_from=(PRODUCTS,),
    in_key_order=True,
)
"""Postings are clustered by term, and a frequent term spans multiple files."""

TERMS = Table(
    "search_terms", fields(term="string", df="bigint"), key=("term",), in_key_order=True
)
INDEX_SIZE = Table("search_index_size", fields(products_count="bigint"))


def searchable_text() -> Column:
    """Concatenate a product's title, description and searchable attributes."""
    return F.concat_ws(" ", "title", "description", "search_properties")


def extract_product_terms(products: DataFrame) -> DataFrame:
    """Return one ``product_id`` and ``term`` row per indexed token in each product's text."""
    products = products.withColumnRenamed("id", "product_id").withColumn(
        "text", searchable_text()
    )
    return extract_terms(products, "product_id", F.col("text"))


def build_product_postings(products: DataFrame) -> DataFrame:
    """Build the index postings for the given products."""
    # Repartitioning the text by product is much cheaper than shuffling tokens to count them.
    # Each text explodes into many rows, so size the partitions by the maximum possible token count.
    (total_bytes,) = products.agg(
        F.zeroifnull(F.sum(F.octet_length(searchable_text())))
    ).first()
    max_tokens = total_bytes // (MIN_TERM_LENGTH + 1)
    return compute_term_frequencies(
        extract_product_terms(spread(products, "id", size=max_tokens))
    )


def plan_index(shop: Shop) -> PlannedStep:
    """Plan a full index rebuild, returning the postings and the table changes to publish."""
    products = shop.read(PRODUCTS)
    postings = materialize(build_product_postings(products))
    return PlannedStep(
        postings,
        [
            replace(POSTINGS, postings),
            replace(TERMS, compute_document_frequencies(postings)),
            _plan_index_size_update(products),
        ],
    )


def build_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the whole catalogue and return each posting with its term's document frequency."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.carry_out(plan_index(warehouse))
    return warehouse.read(POSTINGS).join(warehouse.read(TERMS), "term")


def refresh_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new titles and descriptions from ``product_intake`` to the catalogue and its index.

    Only updated products are re-tokenised, and only changed postings are written. A missing or
    stale index is built first. Returns the postings whose term frequency changed, with 0 where
    the term is absent before or after the update.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if not warehouse.is_current(POSTINGS):
        warehouse.carry_out(plan_index(warehouse))
    products = warehouse.read(PRODUCTS)
    postings = warehouse.read(POSTINGS)
    updated_products = materialize(
        _get_updated_products(products, warehouse.read(PRODUCT_INTAKE))
    )

    old_postings = filter_with_parent(
        postings, "product_id", updated_products
    ).withColumnRenamed("tf", "old_tf")
    new_postings = build_product_postings(updated_products).withColumnRenamed(
        "tf", "new_tf"
    )
    joined_df = old_postings.join(new_postings, list(POSTINGS.key), "full").fillna(
        0, ["old_tf", "new_tf"]
    )
    changed_postings = materialize(joined_df.filter(F.col("old_tf") != F.col("new_tf")))

    term_updates = _compute_term_updates(warehouse.read(TERMS), changed_postings)
    warehouse.publish(
        [
            merge(PRODUCTS, updated_products),
            merge(
                POSTINGS,
                changed_postings.withColumnRenamed("new_tf", "tf"),
                remove_if=F.col("tf") == 0,
            ),
            merge(TERMS, term_updates, remove_if=F.col("df") == 0),
            _plan_index_size_update(products),
        ]
    )
    return changed_postings


def _plan_index_size_update(products: DataFrame) -> TableChange:
    return replace(INDEX_SIZE, products.agg(F.count("*").alias("products_count")))


def _compute_term_updates(terms: DataFrame, changed_postings: DataFrame) -> DataFrame:
    """Compute the new ``df`` of each term whose document frequency changed."""
    delta = F.count_if(F.col("old_tf") == 0) - F.count_if(F.col("new_tf") == 0)
    term_deltas = (
        changed_postings.groupBy("term")
        .agg(delta.alias("gain"))
        .filter(F.col("gain") != 0)
    )
    return term_deltas.join(terms, "term", "left").withColumn(
        "df", F.zeroifnull("df") + F.col("gain")
    )


def _get_updated_products(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Return existing products with the title and description of their sku's latest titled row."""
    sku_key = fold(F.col("sku")).alias("sku_key")
    latest_texts = (
        batch.filter(F.col("title").isNotNull())
        .groupBy(sku_key)
        .agg(F.max_by(F.struct("title", "description"), "row_id").alias("texts"))
        .select("sku_key", "texts.*")
    )
    return (
        products.drop("title", "description")
        .select("*", sku_key)
        .join(latest_texts, "sku_key")
    )
