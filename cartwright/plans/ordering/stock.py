"""Simulate stock allocation across pending requests without modifying any tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model.raw import ORDER_REQUESTS
from cartwright.operators.allocation import CLAIM_COLUMNS, refused_requests
from cartwright.operators.keys import with_match_flag
from cartwright.operators.running import sum_before, with_running_aggregates
from cartwright.plans.ordering.baskets import deduplicate_requests, build_priced_lines
from cartwright.plans.ordering.requests import with_request_validation
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to eligible requests in order, returning the stock available to each line.

    A request is accepted only if all its lines can be fulfilled. A rejected request consumes no
    stock, so a later, smaller request may still succeed.
    """
    shop = Shop(spark, data_dir)
    requests = deduplicate_requests(shop.read(ORDER_REQUESTS))
    lines = materialize(build_priced_lines(requests, shop))
    eligible = with_request_validation(requests, lines, shop).filter("is_eligible")
    claims = materialize(
        lines.join(eligible, "request_id", "left_semi").select(*CLAIM_COLUMNS)
    )

    flagged_claims = materialize(
        with_match_flag(claims, "is_refused", "request_id", refused_requests(claims))
    )
    allocated_before = sum_before(F.when(~F.col("is_refused"), F.col("quantity")))
    return with_running_aggregates(
        flagged_claims, ["product_id"], ["request_id"], taken=allocated_before
    ).select(
        "request_id",
        "product_id",
        F.col("quantity").cast("int"),
        (F.col("stock") - F.col("taken")).alias("stock_before"),
        (~F.col("is_refused")).alias("accepted"),
    )


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose pending demand exceeds their stock, for restocking.

    ``requests_blocked`` counts the requests with insufficient stock of the product. Adding each
    product's ``units_missing`` to its stock would allow all eligible requests to be accepted.
    """
    is_short = F.col("quantity") > F.col("stock_before")
    return (
        allocate_stock(spark, data_dir)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_requested"),
            (F.sum("quantity") - F.max("stock_before")).alias("units_missing"),
            F.count_if(is_short).alias("requests_blocked"),
            F.min(F.when(is_short, F.col("request_id"))).alias(
                "first_blocked_request_id"
            ),
        )
        .filter(F.col("units_missing") > 0)
    )
