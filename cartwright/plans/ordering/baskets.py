"""Parse the JSON baskets of order requests into priced lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import parse_json_array, get_variant_field
from cartwright.model.raw import ORDER_REQUESTS
from cartwright.plans.selections import select_product_columns
from cartwright.sources.warehouse import Shop


def price_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's merged lines at current prices, marked ``ok``, ``short`` or ``unknown``.

    A basket element is valid if its ``product_id`` and ``quantity`` are positive whole JSON
    numbers. Each line is checked independently against current stock. An id, quantity or total that
    overflows its column becomes null; the line is still returned, as ``unknown`` or ``short``.
    """
    shop = Shop(spark, data_dir)
    return build_priced_lines(
        deduplicate_requests(shop.read(ORDER_REQUESTS)), shop
    ).drop("stock")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def build_priced_lines(requests: DataFrame, shop: Shop) -> DataFrame:
    """Return one line per request and product, with the product's price and ``stock``."""
    products = select_product_columns(shop, "price", "stock_quantity")
    quantity = F.col("quantity")
    stock = F.col("stock_quantity")
    availability = (
        F.when(stock.isNull(), "unknown")
        .when(quantity <= stock, "ok")
        .otherwise("short")
    )
    line_total = quantity.try_cast("decimal(27,0)") * F.col("price")
    return (
        _aggregate_request_lines(requests)
        .join(products, "product_id", "left")
        .select(
            "request_id",
            "product_id",
            quantity.try_cast("bigint").alias("quantity"),
            "elements_merged",
            F.col("price").alias("unit_price"),
            line_total.try_cast("decimal(30,2)").alias("line_total"),
            availability.alias("availability"),
            stock.alias("stock"),
        )
    )


def _aggregate_request_lines(requests: DataFrame) -> DataFrame:
    """Sum ``quantity`` per request and product, ignoring elements without a valid id or quantity.

    A sum of more than 38 digits becomes null. An id that overflows ``bigint`` also becomes null,
    but only after grouping, so distinct overflowing ids are not merged.
    """
    parsed_fields = {
        name: _normalize_positive_integer(get_variant_field(F.col("item"), name))
        for name in ("product_id", "quantity")
    }
    is_complete = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    quantity = F.col("quantity").try_cast("decimal(38,0)")
    all_in_range = F.count(quantity) == F.count("quantity")
    # Filter on the aggregate so that Catalyst does not parse each element's fields twice.
    return (
        requests.select(
            "request_id", F.explode(parse_json_array(F.col("items_json"))).alias("item")
        )
        .withColumns(parsed_fields)
        .groupBy("request_id", "product_id")
        .agg(
            F.when(all_in_range, F.try_sum(quantity)).alias("quantity"),
            F.count_if(is_complete).cast("int").alias("elements_merged"),
        )
        .filter(F.col("elements_merged") > 0)
        .withColumn("product_id", F.col("product_id").try_cast("bigint"))
    )


def _normalize_positive_integer(value: Column) -> Column:
    """Return the canonical string for a positive whole JSON number, or null for any other value."""
    # Spark serializes whole decimals as plain digits, and numbers with an exponent as doubles.
    json_text = F.to_json(value)
    as_double = json_text.try_cast("double")
    is_whole = json_text.rlike(r"\.0$|E") & (as_double == F.rint(as_double))
    normalized = F.coalesce(
        json_text.try_cast("decimal(38,0)").cast("string"), json_text
    )
    return F.when(json_text.rlike(r"^[1-9]\d*$"), json_text).when(
        is_whole & (as_double > 0), normalized
    )
