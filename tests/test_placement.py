"""Test that batch order placement is equivalent to processing requests sequentially."""

import json
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from cartwright.errors import IntegrityError, OrderRejectedError
from cartwright.model.ledgers import STOCK_LEDGER
from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from cartwright.plans.ingest.orders import load_orders_with_lines
from cartwright.plans.maintenance.cascades import purge_cancelled_orders
from cartwright.plans.ordering import placement, requests
from cartwright.plans.ordering.baskets import price_basket_lines
from cartwright.plans.ordering.cancellation import cancel_unpaid_orders
from cartwright.plans.ordering.placement import REJECTED_REQUESTS, place_orders
from cartwright.plans.ordering.stock import allocate_stock, stock_shortfalls
from cartwright.sources.warehouse import Shop
from tests.support.comparison import (
    collect_dicts,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.support.serial_shop import SequentialShopModel
from tests.support.shop_builder import NOON, basket


@pytest.fixture
def scarce_shop(shop):
    """Return a shop with three units and three requests; the second exceeds the remaining stock."""
    shop.customer(1)
    shop.product(1, price="150", stock_quantity=3)
    for request_id, quantity in enumerate((2, 2, 1), start=1):
        shop.request(request_id, basket((1, quantity)))
    return shop


def test_allocation_reports_available_stock_per_request(spark, data_dir):
    expected = [
        (
            outcome.request["request_id"],
            product,
            quantity,
            outcome.stock_before[product],
            outcome.accepted,
        )
        for outcome in SequentialShopModel(data_dir).served
        for product, quantity in outcome.basket.items()
    ]
    assert collect_sorted_rows(allocate_stock(spark, data_dir)) == sorted(expected)


def test_receipts_and_all_five_tables_match_sequential_model(spark, data_dir, out_dir):
    model = SequentialShopModel(data_dir)
    receipts = collect_dicts(
        place_orders(spark, data_dir, out_dir, NOON).orderBy("request_id")
    )

    def get_inserted_rows(table):
        before_df, after_df = (
            Shop(spark, folder).read(table) for folder in (data_dir, out_dir)
        )
        assert before_df.exceptAll(after_df).isEmpty()
        rows = collect_dicts(after_df.exceptAll(before_df).orderBy("id"))
        (last_id,) = max(collect_sorted_rows(before_df.select("id")), default=(0,))
        assert [row["id"] for row in rows] == list(
            range(last_id + 1, last_id + 1 + len(rows))
        )
        return rows

    expected_lines = []
    placements = zip(
        model.placed,
        receipts,
        get_inserted_rows(ORDERS),
        get_inserted_rows(ORDER_EVENTS),
        strict=True,
    )
    for outcome, receipt, order, event in placements:
        summary = {"items_count": len(outcome.basket), "total_amount": outcome.total}
        assert receipt == summary | {
            "request_id": outcome.request["request_id"],
            "customer_id": outcome.request["customer_id"],
            "order_id": order["id"],
            "order_number": order["order_number"],
            "points_earned": outcome.total // 100,
        }
        assert re.fullmatch(r"ORD-\d{10}", order["order_number"])
        assert (order["status"], order["payment_status"]) == ("new", "waiting")
        assert (order["total_amount"], order["created_at"]) == (outcome.total, NOON)
        for column in ("customer_id", "delivery_details", "customer_comment"):
            assert order[column] == outcome.request[column]

        assert (event["order_id"], event["event_type"]) == (
            order["id"],
            "created_by_procedure",
        )
        assert (event["source_ip"], event["created_at"]) == (
            bytes([127, 0, 0, 1]),
            NOON,
        )
        payload = json.loads(event["payload"], parse_float=Decimal)
        assert payload == summary | {"actor": "place_orders"}
        for product, quantity in sorted(outcome.basket.items()):
            price = model.prices[product]
            expected_lines.append(
                (order["id"], product, quantity, price, 0, quantity * price)
            )

    assert [
        tuple(line.values())[1:] for line in get_inserted_rows(ORDER_ITEMS)
    ] == expected_lines
    assert (
        dict(read_stored_rows(spark, out_dir, PRODUCTS, "id", "stock_quantity"))
        == model.stock
    )
    assert (
        dict(read_stored_rows(spark, out_dir, CUSTOMERS, "id", "loyalty_points"))
        == model.points
    )
    order_numbers = [
        number.lower()
        for (number,) in read_stored_rows(spark, out_dir, ORDERS, "order_number")
    ]
    assert len(set(order_numbers)) == len(order_numbers)


def test_placement_is_atomic_and_idempotent(spark, scarce_shop, out_dir, crashing):
    data_dir = scarce_shop.write()
    with crashing():
        place_orders(spark, data_dir, out_dir)
    assert not Shop(spark, out_dir).published_tables()

    receipts = collect_sorted_rows(place_orders(spark, data_dir, out_dir))
    snapshot = [read_stored_rows(spark, out_dir, table) for table in SHOP_TABLES]
    assert [receipt[0] for receipt in receipts] == [1, 3]
    assert collect_sorted_rows(place_orders(spark, data_dir, out_dir)) == receipts
    assert [
        read_stored_rows(spark, out_dir, table) for table in SHOP_TABLES
    ] == snapshot
    reasons = read_stored_rows(
        spark, out_dir, REJECTED_REQUESTS, "request_id", "reason"
    )
    assert reasons == [(2, requests.NOT_ENOUGH_STOCK)]


def test_single_order_is_placed_once_or_rejected_with_reason(
    spark, scarce_shop, out_dir
):
    data_dir = scarce_shop.write()

    def place(request_id):
        order_args = (request_id, 1, basket((1, 1), (1, 1)), '{"city": "Oslo"}')
        return collect_sorted_rows(
            placement.place_order(spark, data_dir, *order_args, out_dir=out_dir)
        )

    assert place(-1) == place(-1) == [(-1, 1, 1, "ORD-0000000001", 1, 300, 3)]
    release = Shop(spark, out_dir).release
    with pytest.raises(OrderRejectedError, match=requests.NOT_ENOUGH_STOCK):
        place(-2)
    assert Shop(spark, out_dir).release == release
    assert read_stored_rows(spark, out_dir, PRODUCTS, "stock_quantity") == [(1,)]


def test_id_and_order_number_sequences_continue_across_jobs(spark, shop, out_dir):
    shop.customer(1)
    shop.product(1)
    shop.order_intake(1, order_number="ord-0000000040")
    for request_id in (1, 2, 3):
        shop.request(request_id, basket((1, 1)))
        place_orders(spark, shop.write(), out_dir)
        if request_id == 2:
            load_orders_with_lines(spark, shop.write(), out_dir)

    order_numbers = read_stored_rows(spark, out_dir, ORDERS, "id", "order_number")
    assert [int(number[4:]) for _, number in order_numbers] == [1, 2, 40, 41]
    assert read_stored_rows(spark, out_dir, ORDER_ITEMS, "id", "order_id") == [
        (n, n) for n in (1, 2, 3, 4)
    ]
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS, "id", "order_id") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


def test_overselling_fails_before_publishing(spark, scarce_shop, out_dir, monkeypatch):
    monkeypatch.setattr(placement, "refused_requests", lambda claims: spark.range(0))
    with pytest.raises(IntegrityError):
        place_orders(spark, scarce_shop.write(), out_dir)
    assert not Shop(spark, out_dir).published_tables()


def test_cancelling_unpaid_orders_restores_stock_and_points(
    spark, scarce_shop, out_dir
):
    scarce_shop.order(
        1, status="new", payment_status="waiting", created_at=NOON + timedelta(1)
    )
    data_dir = scarce_shop.write()
    place_orders(spark, data_dir, out_dir, NOON)
    for expected in ([(2, 1, 3, 2, 3), (3, 1, 4, 1, 1)], []):
        cancelled_df = cancel_unpaid_orders(
            spark, data_dir, out_dir, NOON + timedelta(1)
        )
        assert collect_sorted_rows(cancelled_df) == expected

    for table in (PRODUCTS, CUSTOMERS):
        assert read_stored_rows(spark, out_dir, table) == read_stored_rows(
            spark, data_dir, table
        )
    statuses = read_stored_rows(spark, out_dir, ORDERS, "id", "status")
    assert statuses == [(1, "new"), (2, "cancelled"), (3, "cancelled")]
    events = read_stored_rows(
        spark, out_dir, ORDER_EVENTS, "id", "order_id", "event_type"
    )
    assert events[2:] == [(3, 2, "cancelled"), (4, 3, "cancelled")]


def test_purged_order_number_is_not_reused(spark, shop, out_dir):
    shop.customer(1)
    shop.product(1)
    shop.request(1, basket((1, 1)))
    place_orders(spark, shop.write(), out_dir, NOON)
    cancel_unpaid_orders(spark, out_dir, out_dir)
    purge_cancelled_orders(spark, out_dir, out_dir)
    shop.request(2, basket((1, 1)))
    receipts_df = place_orders(spark, shop.write(), out_dir).select(
        "order_id", "order_number"
    )
    assert collect_sorted_rows(receipts_df) == [
        (1, "ORD-0000000001"),
        (1, "ORD-0000000002"),
    ]
    assert read_stored_rows(spark, out_dir, STOCK_LEDGER) == [(1, 1, 1, True)]


def test_shortfall_is_demand_in_excess_of_opening_stock(spark, data_dir):
    requests_by_product = defaultdict(list)
    for outcome in SequentialShopModel(data_dir).served:
        for product, available in outcome.stock_before.items():
            requests_by_product[product].append(
                (outcome.request["request_id"], outcome.basket[product], available)
            )

    expected = []
    for product, stock in read_stored_rows(
        spark, data_dir, PRODUCTS, "id", "stock_quantity"
    ):
        demand = sum(quantity for _, quantity, _ in requests_by_product[product])
        blocked_ids = [
            request_id
            for request_id, quantity, available in requests_by_product[product]
            if quantity > available
        ]
        if demand > stock:
            first_blocked_id = min(blocked_ids, default=None)
            expected.append(
                (product, demand, demand - stock, len(blocked_ids), first_blocked_id)
            )
    assert collect_sorted_rows(stock_shortfalls(spark, data_dir)) == expected


def test_requests_with_numeric_overflow_are_rejected(spark, shop):
    shop.customer(1)
    shop.product(1)
    shop.request(1, basket((1, 2**62), (1, 2**62)))
    shop.request(2, basket((1, 10**50)))
    shop.request(3, basket((10**30, 1), (10**31, 2), (1, 1)))
    validated_df = requests.validate_order_requests(spark, shop.write()).select(
        "request_id", "reason"
    )
    assert collect_sorted_rows(validated_df) == [
        (1, requests.QUANTITY_OUT_OF_RANGE),
        (2, requests.QUANTITY_OUT_OF_RANGE),
        (3, requests.UNKNOWN_PRODUCTS),
    ]
    assert collect_sorted_rows(price_basket_lines(spark, shop.write())) == [
        (1, 1, None, 2, 10, 10 * 2**63, "short"),
        (2, 1, None, 1, 10, None, "short"),
        (3, 1, 1, 1, 10, 10, "ok"),
        (3, None, 1, 1, None, None, "unknown"),
        (3, None, 2, 1, None, None, "unknown"),
    ]
