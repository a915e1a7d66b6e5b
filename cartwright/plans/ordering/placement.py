"""Create orders from order requests and update stock, loyalty points, ledgers and events."""

from datetime import datetime
from ipaddress import ip_address

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import IntegrityError, OrderRejectedError
from cartwright.functions.money import AMOUNT_TYPE, loyalty_points
from cartwright.functions.times import resolve_batch_time, timestamp_literal
from cartwright.model.ledgers import POINTS_LEDGER, STOCK_LEDGER
from cartwright.model.raw import ORDER_REQUESTS
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.adjustments import increment_column
from cartwright.operators.allocation import refused_requests
from cartwright.operators.frames import create_single_row_df, union_all
from cartwright.operators.keys import with_match_flag
from cartwright.operators.ordered import NumberedRows, number_rows
from cartwright.plans.ordering.baskets import deduplicate_requests, build_priced_lines
from cartwright.plans.ordering.numbers import (
    COUNTERS,
    Counters,
    read_counters,
    with_order_numbers,
)
from cartwright.plans.ordering.requests import NOT_ENOUGH_STOCK, with_request_validation
from cartwright.plans.selections import prune_history_for_batch
from cartwright.sources.changes import PlannedStep, append, replace, update
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

# Event logged for each placed order.
PLACED_EVENT_TYPE = "created_by_procedure"
PLACED_EVENT_SOURCE = "127.0.0.1"
PLACED_EVENT_ACTOR = "place_orders"

RECEIPTS = Table(
    "order_receipts",
    fields(
        request_id="bigint",
        customer_id="bigint",
        order_id="bigint",
        order_number="string",
        items_count="int",
        total_amount=AMOUNT_TYPE,
        points_earned="bigint",
    ),
    key=("request_id",),
)

REJECTED_REQUESTS = Table(
    "rejected_requests",
    ORDER_REQUESTS.fields + fields(reason="string"),
    key=("request_id",),
)


def place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Process ``order_requests`` in order, each all-or-nothing, and return the receipts.

    Orders, lines, stock, loyalty points and events are published together. A request processed by
    an earlier run is skipped; if it was accepted, its existing receipt is returned.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    requests = warehouse.read(ORDER_REQUESTS)
    return warehouse.carry_out(
        plan_placement(warehouse, requests, resolve_batch_time(now))
    )


def place_order(
    spark: SparkSession,
    data_dir: str,
    request_id: int,
    customer_id: int,
    items_json: str,
    delivery_details: str,
    comment: str | None = None,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Place a single order and return its receipt, or raise ``OrderRejectedError`` without writing.

    ``items_json`` is an array of objects with a ``product_id`` and a ``quantity``. ``request_id``
    is an idempotency key: reusing it returns the same receipt. It must not collide with an id in
    ``order_requests``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    now = resolve_batch_time(now)
    request = create_single_row_df(
        spark,
        request_id=request_id,
        customer_id=customer_id,
        items_json=items_json,
        delivery_details=delivery_details,
        customer_comment=comment,
        requested_at=timestamp_literal(now),
    )
    plan = plan_placement(warehouse, materialize(ORDER_REQUESTS.conform(request)), now)
    if plan.result.isEmpty():
        rejection = plan.rows_for(REJECTED_REQUESTS).first()
        raise OrderRejectedError(
            rejection["reason"] if rejection else "Refused by an earlier run"
        )
    return warehouse.carry_out(plan)


def plan_placement(shop: Shop, requests: DataFrame, now: datetime) -> PlannedStep:
    """Build the receipts and table changes for the given requests, without publishing them."""
    new_requests, existing_receipts = _split_new_and_placed_requests(requests, shop)
    priced_lines = materialize(build_priced_lines(new_requests, shop))
    decisions = _reject_out_of_stock(
        materialize(with_request_validation(new_requests, priced_lines, shop)),
        priced_lines,
    )

    counters = read_counters(shop)
    accepted = number_rows(
        decisions.filter(F.col("reason").isNull()).drop("items_json"), ["request_id"]
    )
    issued_numbers = union_all(
        shop.read(table).select("order_number") for table in (ORDERS, RECEIPTS)
    )
    orders = _build_orders(accepted, counters, issued_numbers)
    lines, lines_count = _build_order_lines(orders, priced_lines, counters)
    updated_counters = counters.after(accepted.size, lines_count)

    receipts = RECEIPTS.conform(orders.withColumnRenamed("id", "order_id"))
    points_deltas = receipts.select("customer_id", "points_earned")
    product_sales = materialize(_aggregate_sales_by_product(lines))
    return PlannedStep(
        receipts.unionByName(existing_receipts),
        [
            append(ORDERS, ORDERS.with_defaults(orders, now)),
            append(ORDER_ITEMS, ORDER_ITEMS.with_defaults(lines, now)),
            append(
                ORDER_EVENTS,
                ORDER_EVENTS.with_defaults(_build_order_events(orders, counters), now),
            ),
            update(PRODUCTS, _deduct_stock(shop.read(PRODUCTS), product_sales)),
            update(
                CUSTOMERS,
                increment_column(shop.read(CUSTOMERS), "loyalty_points", points_deltas),
            ),
            append(RECEIPTS, receipts),
            append(REJECTED_REQUESTS, decisions.filter(F.col("reason").isNotNull())),
            append(STOCK_LEDGER, lines.withColumn("by_request", F.lit(True))),
            append(
                POINTS_LEDGER, receipts.withColumnRenamed("points_earned", "points")
            ),
            replace(
                COUNTERS, create_single_row_df(shop.spark, **updated_counters._asdict())
            ),
        ],
    )


def _split_new_and_placed_requests(
    requests: DataFrame, shop: Shop
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated new requests and the receipts of previously placed ones."""
    unique_requests = deduplicate_requests(requests)
    placed = prune_history_for_batch(shop, RECEIPTS, "request_id", requests)
    rejected = prune_history_for_batch(shop, REJECTED_REQUESTS, "request_id", requests)
    processed_ids = placed.select("request_id").union(rejected.select("request_id"))
    receipts = placed.join(unique_requests, "request_id", "left_semi")
    return unique_requests.join(processed_ids, "request_id", "left_anti"), receipts


def _reject_out_of_stock(validated: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Set ``reason`` on otherwise valid requests whose stock was allocated to earlier requests."""
    claims = priced_lines.join(
        validated.filter(F.col("reason").isNull()), "request_id", "left_semi"
    )
    flagged = with_match_flag(
        validated, "is_refused", "request_id", refused_requests(claims)
    )
    stock_reason = F.when(F.col("is_refused"), NOT_ENOUGH_STOCK)
    return flagged.withColumn("reason", F.coalesce("reason", stock_reason))


def _build_orders(
    accepted: NumberedRows, counters: Counters, issued_numbers: DataFrame
) -> DataFrame:
    return with_order_numbers(accepted, counters, issued_numbers).withColumns(
        {
            "id": F.col("pos") + counters.order_id,
            "points_earned": loyalty_points(F.col("total_amount")),
        }
    )


def _build_order_lines(
    orders: DataFrame, priced_lines: DataFrame, counters: Counters
) -> NumberedRows:
    lines = priced_lines.join(
        orders.select("request_id", F.col("id").alias("order_id")), "request_id"
    )
    lines = lines.select("order_id", "product_id", "quantity", "unit_price")
    return number_rows(
        lines, ["order_id", "product_id"], "id", start=counters.line_id + 1
    )


def _build_order_events(orders: DataFrame, counters: Counters) -> DataFrame:
    payload = F.struct(
        F.lit(PLACED_EVENT_ACTOR).alias("actor"), "items_count", "total_amount"
    )
    return orders.withColumnRenamed("id", "order_id").select(
        (F.col("pos") + counters.event_id).alias("id"),
        "order_id",
        F.lit(PLACED_EVENT_TYPE).alias("event_type"),
        F.lit(ip_address(PLACED_EVENT_SOURCE).packed).alias("source_ip"),
        F.to_json(payload).alias("payload"),
    )


def _aggregate_sales_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count("*").alias("orders_count"), F.sum("quantity").alias("units_sold")
    )


def _deduct_stock(products: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Return the products with updated stock, raising ``IntegrityError`` if any is oversold."""
    stock_deltas = product_sales.select("product_id", -F.col("units_sold"))
    updated_products = increment_column(products, "stock_quantity", stock_deltas)
    is_covered = F.col("changed") & (F.col("stock_quantity") >= 0)
    covered_count, expected_count = updated_products.agg(
        F.count_if(is_covered), product_sales.agg(F.count("*")).scalar()
    ).first()
    if covered_count != expected_count:
        raise IntegrityError(
            f"Stock covers only {covered_count} of {expected_count} sold products"
        )
    return updated_products
