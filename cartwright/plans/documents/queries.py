"""Queries over the JSON columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import (
    compact,
    get_variant_elements,
    holds,
    may_contain_string,
    extract_json_field,
    scalar_text,
    string_value,
    unquoted,
    with_json_fields,
)
from cartwright.model.shop import CUSTOMERS, ORDERS, PRODUCTS
from cartwright.sources.warehouse import Shop

DEFAULT_CITY = "Moscow"
DEFAULT_FEATURE = "mechanical"


def product_attribute_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's colour and width as strings, and its features as JSON.

    A missing field yields null, whereas a JSON null yields the string ``null``.
    """
    products = Shop(spark, data_dir).read(PRODUCTS)
    json_paths = {
        "color": "color",
        "width": "dimensions.width_mm",
        "features": "features",
    }
    return with_json_fields(products, "attributes", **json_paths).select(
        "id",
        "sku",
        "title",
        unquoted(F.col("color")).alias("indexed_color"),
        unquoted(F.col("width")).alias("width_mm"),
        compact(F.col("features")).alias("features"),
    )


def orders_to_city(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the orders delivered to ``city`` (exact match), with their courier and latitude."""
    orders = (
        Shop(spark, data_dir)
        .read(ORDERS)
        .filter(may_contain_string(F.col("delivery_details"), city))
    )
    json_paths = {
        "city": "city",
        "company": "courier.company",
        "latitude": "coordinates.lat",
    }
    return (
        with_json_fields(orders, "delivery_details", **json_paths)
        .filter(string_value(F.col("city")) == city)
        .select(
            F.col("id").alias("order_id"),
            "order_number",
            F.lit(city).alias("city"),
            unquoted(F.col("company")).alias("courier_company"),
            unquoted(F.col("latitude")).alias("latitude"),
        )
    )


def favorite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each customer's favourites array into rows; non-array values yield no rows.

    Order and duplicates are preserved. Null, array and object elements get a null category.
    """
    favorites = get_variant_elements(
        extract_json_field(F.col("preferences"), "favorite_categories")
    )
    customers = Shop(spark, data_dir).read(CUSTOMERS)
    return customers.select(
        "*", F.posexplode(favorites).alias("index", "favorite")
    ).select(
        F.col("id").alias("customer_id"),
        (F.col("index") + 1).alias("element_no"),
        "full_name",
        scalar_text(F.col("favorite")).alias("category"),
    )


def products_with_feature(
    spark: SparkSession, data_dir: str, feature: str = DEFAULT_FEATURE
) -> DataFrame:
    """Return products whose ``features`` equals ``feature`` or has it as a top-level element."""
    products = (
        Shop(spark, data_dir)
        .read(PRODUCTS)
        .filter(may_contain_string(F.col("attributes"), feature))
    )
    return (
        with_json_fields(products, "attributes", features="features")
        .filter(holds(F.col("features"), feature))
        .select("id", "sku", "title", compact(F.col("features")).alias("features"))
    )
