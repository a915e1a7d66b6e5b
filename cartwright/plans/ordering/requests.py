"""Validate each order request independently, before stock is allocated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_values import is_json_array, is_object_text
from cartwright.model.raw import ORDER_REQUESTS
from cartwright.model.shop import CUSTOMERS, QUANTITY_BITS
from cartwright.operators.keys import with_match_flag
from cartwright.plans.ordering.baskets import deduplicate_requests, build_priced_lines
from cartwright.sources.warehouse import Shop

# Rejection reasons reported to the caller, in order of precedence.
NOT_AN_ARRAY = "Order items must be a JSON array"
QUANTITY_OUT_OF_RANGE = "Quantity out of range"
EMPTY_BASKET = "Order items are empty"
NO_ACTIVE_CUSTOMER = "Customer was not found or inactive"
UNKNOWN_PRODUCTS = "Some products were not found"
NOT_ENOUGH_STOCK = "Not enough products in stock"
CONSTRAINT_VIOLATED = "Constraint violated"

MAX_QUANTITY = 2**QUANTITY_BITS - 1
ORDER_TOTAL_LIMIT = 10**10
"""Exclusive upper bound on the order total that can be stored."""


def validate_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first failure reason, or null if it is valid.

    Requests are checked independently against current stock. Counts of total, unknown and
    understocked products are included regardless of the reason.
    """
    shop = Shop(spark, data_dir)
    requests = deduplicate_requests(shop.read(ORDER_REQUESTS))
    return with_request_validation(
        requests, build_priced_lines(requests, shop), shop
    ).select(
        "request_id", "reason", "items_count", "missing_products", "short_products"
    )


def with_request_validation(
    requests: DataFrame, lines: DataFrame, shop: Shop
) -> DataFrame:
    """Add the basket's counts and total, the first failure ``reason`` and ``is_eligible``.

    A request is eligible if it passes every check other than stock availability.
    """
    active_ids = shop.read(CUSTOMERS).filter("is_active").select("id")
    enriched = with_match_flag(
        _with_basket_totals(requests, lines), "is_active", "customer_id", active_ids
    )

    empty_reason = F.when(is_json_array(F.col("items_json")), EMPTY_BASKET).otherwise(
        NOT_AN_ARRAY
    )
    validation_error = (
        F.when(F.col("items_count") == 0, empty_reason)
        .when(~F.col("quantities_fit"), QUANTITY_OUT_OF_RANGE)
        .when(~F.col("is_active"), NO_ACTIVE_CUSTOMER)
        .when(F.col("missing_products") > 0, UNKNOWN_PRODUCTS)
    )
    is_storable = is_object_text(F.col("delivery_details")) & (
        F.col("total_amount") < ORDER_TOTAL_LIMIT
    )
    reason = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("short_products") > 0, NOT_ENOUGH_STOCK)
        .when(~F.col("is_storable"), CONSTRAINT_VIOLATED)
    )
    return (
        enriched.withColumns(
            {"fault": validation_error, "is_storable": is_storable.eqNullSafe(True)}
        )
        .withColumns(
            {"reason": reason, "is_eligible": F.isnull("fault") & F.col("is_storable")}
        )
        .drop("fault", "is_storable", "is_active", "quantities_fit")
    )


def _with_basket_totals(requests: DataFrame, lines: DataFrame) -> DataFrame:
    count_exprs = {
        "items_count": F.count("*"),
        "missing_products": F.count_if(F.col("availability") == "unknown"),
        "short_products": F.count_if(F.col("availability") == "short"),
    }
    basket_totals = lines.groupBy("request_id").agg(
        *(expr.cast("int").alias(name) for name, expr in count_exprs.items()),
        F.bool_and((F.col("quantity") <= MAX_QUANTITY).eqNullSafe(True)).alias(
            "quantities_fit"
        ),
        F.sum("line_total").alias("total_amount"),
    )
    return requests.join(basket_totals, "request_id", "left").fillna(
        0, list(count_exprs)
    )
