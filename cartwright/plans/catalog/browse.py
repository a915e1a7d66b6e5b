"""Catalogue filtering, pagination and faceting."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import (
    coerce_to_array,
    string_value,
    get_distinct_strings,
    with_json_fields,
)
from cartwright.functions.labels import has_label, split_comma_list
from cartwright.model.layouts import PRODUCTS_BY_CATEGORY, PRODUCTS_BY_COLOR
from cartwright.model.shop import PRODUCTS
from cartwright.operators.ordered import with_row_number
from cartwright.operators.paging import paginate_by_cursor, paginate_by_offset
from cartwright.sources.warehouse import Shop

DEFAULT_PRICE_BAND = (Decimal("1000.00"), Decimal("10000.00"))
PAGE_SIZE = 50

PRICE_ASC_ORDER = ("price", "id")
"""The catalogue sort order. Prices are not unique, so cursors need the id as a tiebreaker."""


def products_in_price_band(
    spark: SparkSession,
    data_dir: str,
    band: tuple[Decimal, Decimal] = DEFAULT_PRICE_BAND,
) -> DataFrame:
    """Return the products in an inclusive price band, numbered by ascending price."""
    products = Shop(spark, data_dir).read_arranged(PRODUCTS_BY_CATEGORY)
    return _number_by_price(
        products.filter(F.col("price").between(*band)), "sku", "title", "price"
    )


def products_in_categories(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("electronics", "digital"),
) -> DataFrame:
    """Return the products in any of the given categories."""
    products = Shop(spark, data_dir).read_arranged(PRODUCTS_BY_CATEGORY)
    filtered_df = products.filter(has_label("category", *categories))
    return filtered_df.select("id", "sku", "title", "category")


def products_in_color(
    spark: SparkSession, data_dir: str, color: str = "teal"
) -> DataFrame:
    """Return the products matching a normalized colour. Warehouse reads need no JSON parsing."""
    products = Shop(spark, data_dir).read_arranged(PRODUCTS_BY_COLOR)
    return products.filter(has_label("color_key", color)).select(
        "id", "sku", "title", "color"
    )


def catalog_filter(
    spark: SparkSession,
    data_dir: str,
    category: str = "electronics",
    band: tuple[Decimal, Decimal] = DEFAULT_PRICE_BAND,
) -> DataFrame:
    """Return the products in a category and price band, numbered by ascending price."""
    predicate = has_label("category", category) & F.col("price").between(*band)
    products = (
        Shop(spark, data_dir).read_arranged(PRODUCTS_BY_CATEGORY).filter(predicate)
    )
    return _number_by_price(products, "sku", "title", "category", "price")


def catalog_page_after_cursor(
    spark: SparkSession,
    data_dir: str,
    last_price: Decimal = Decimal("2490.00"),
    last_id: int | None = None,
    pages: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the catalogue pages after a price or (price, id) cursor, in ascending price order.

    Pass the last row of one page to get the next. Price ties never cause skipped or repeated
    products, and the price predicate is pushed down to the scan at any page depth.
    """
    cursor = [last_price] if last_id is None else [last_price, last_id]
    products = Shop(spark, data_dir).read_arranged(PRODUCTS_BY_CATEGORY)
    row_index = F.col("pos") - 1
    return paginate_by_cursor(
        products, PRICE_ASC_ORDER, cursor, pages * page_size
    ).select(
        "id",
        (F.floor(row_index / page_size) + 1).cast("int").alias("page_no"),
        (row_index % page_size + 1).alias("pos"),
        "sku",
        "title",
        "price",
    )


def catalog_page_at_offset(
    spark: SparkSession,
    data_dir: str,
    offset: int = PAGE_SIZE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page at a row offset, for callers that have no cursor."""
    products = (
        Shop(spark, data_dir).read(PRODUCTS).select("id", "sku", "title", "price")
    )
    page = paginate_by_offset(products, PRICE_ASC_ORDER, offset, page_size)
    return page.select("id", "pos", "sku", "title", "price")


def catalog_page_index(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each page's offset and first and last product, to map page numbers to cursors."""
    products = Shop(spark, data_dir).read(PRODUCTS).select(*PRICE_ASC_ORDER)
    page_no = F.floor(F.col("place") / page_size) + 1
    return (
        with_row_number(products, PRICE_ASC_ORDER, "place", start=0)
        .groupBy(page_no.alias("page_no"))
        .agg(
            F.min("place").alias("row_offset"),
            F.count("*").cast("int").alias("products_count"),
            F.min("price").alias("first_price"),
            F.min_by("id", "place").alias("first_id"),
            F.max("price").alias("last_price"),
            F.max_by("id", "place").alias("last_id"),
        )
    )


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts, in-stock counts and price range per category and facet value.

    The tag, colour and feature facets populate the catalogue's filter panel. Colours and features
    must be JSON strings and are compared exactly. Values are deduplicated within each product.
    """
    facets = F.create_map(
        F.lit("tag"),
        F.array_distinct(split_comma_list(F.col("tags"))),
        F.lit("color"),
        F.array_compact(F.array(string_value(F.col("color")))),
        F.lit("feature"),
        get_distinct_strings(coerce_to_array(F.col("features"))),
    )
    products = Shop(spark, data_dir).read(PRODUCTS)
    return (
        with_json_fields(products, "attributes", color="color", features="features")
        .select(
            "category",
            "price",
            "stock_quantity",
            F.explode(facets).alias("facet", "values"),
        )
        .withColumn("facet_value", F.explode("values"))
        .groupBy("category", "facet", "facet_value")
        .agg(
            F.count("*").alias("products_count"),
            F.count_if(F.col("stock_quantity") > 0).alias("in_stock_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _number_by_price(products: DataFrame, *columns: str) -> DataFrame:
    numbered_df = with_row_number(products.select("id", *columns), PRICE_ASC_ORDER)
    return numbered_df.select("id", "pos", *columns)
