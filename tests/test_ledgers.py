"""Tests that stock deductions and loyalty credits apply once per order for any job sequence."""

import pytest

from cartwright.model.ledgers import POINTS_LEDGER, STOCK_LEDGER
from cartwright.model.shop import CUSTOMERS, PRODUCTS
from cartwright.plans.adhoc.edits import update_rows
from cartwright.plans.ingest.customers import load_customers
from cartwright.plans.ingest.orders import load_orders_with_lines
from cartwright.plans.ingest.products import upsert_products
from cartwright.plans.ingest.rebuild import rebuild_shop_tables
from cartwright.plans.maintenance.cascades import renumber_keys_cascade
from cartwright.plans.maintenance.updates import (
    REFUSED_CREDITS,
    accrue_loyalty,
    deduct_stock,
)
from cartwright.plans.ordering.cancellation import cancel_unpaid_orders
from cartwright.plans.ordering.placement import place_orders
from tests.support.comparison import collect_sorted_rows, read_stored_rows
from tests.support.shop_builder import NOON, basket, intake_line

UNPAID = {"status": "new", "payment_status": "waiting"}
STEPS = {
    "load": lambda *args: load_orders_with_lines(*args, NOON),
    "place": lambda *args: place_orders(*args, NOON),
    "deduct": deduct_stock,
    "accrue": accrue_loyalty,
    "cancel": cancel_unpaid_orders,
    "renumber": renumber_keys_cascade,
    "rebuild": rebuild_shop_tables,
}


@pytest.mark.parametrize(
    "history",
    [
        [
            ("place deduct accrue", 7, 3),
            ("load cancel", 10, 0),
            ("deduct accrue", 10, 0),
        ],
        [
            ("load deduct accrue", 6, 4),
            ("renumber deduct accrue", 6, 4),
            ("cancel", 10, 0),
        ],
        [("load deduct", 6, 0), ("rebuild", 10, 0), ("load deduct", 6, 0)],
    ],
    ids=["placed", "loaded", "rebuilt"],
)
def test_stock_and_points_stay_consistent_across_jobs(spark, shop, out_dir, history):
    shop.customer(5)
    shop.product(9, price="100", stock_quantity=10)
    shop.request(1, basket((9, 3)), customer_id=5)
    shop.order_intake(1, 5, order_lines=[intake_line(9, 4, "100")], **UNPAID)
    for steps, expected_stock, expected_points in history:
        for step in steps.split():
            # Rewriting the exports changes their timestamps, which must not affect the result.
            STEPS[step](spark, shop.write(), out_dir)
        assert read_stored_rows(spark, out_dir, PRODUCTS, "stock_quantity") == [
            (expected_stock,)
        ]
        assert read_stored_rows(spark, out_dir, CUSTOMERS, "loyalty_points") == [
            (expected_points,)
        ]


def test_deduct_stock_retries_shortage_after_restock_and_reports_new_products(
    spark, shop, out_dir
):
    shop.product(1, stock_quantity=1)
    shop.order(1, **UNPAID)
    shop.line(1, 1, quantity=4)
    shop.product_intake(1, sku="p1", stock_quantity=50)
    shop.product_intake(2, stock_quantity=2)
    assert collect_sorted_rows(deduct_stock(spark, shop.write(), out_dir)) == [
        (1, 1, 4, 1, "short")
    ]
    upsert_products(spark, out_dir, out_dir)
    movements = collect_sorted_rows(deduct_stock(spark, out_dir, out_dir))
    assert movements == [(1, 50, 4, 46, "deducted"), (2, 2, 0, 2, "untouched")]
    assert read_stored_rows(spark, out_dir, STOCK_LEDGER) == [(1, 1, 4, False)]


def test_accrue_loyalty_rejects_overflow_and_reports_new_customers(
    spark, shop, out_dir
):
    for customer_id, points in ((1, 0), (2, 2**32 - 2)):
        shop.customer(customer_id, loyalty_points=points)
        shop.order(customer_id, customer_id, total_amount=250)
    shop.customer_intake(1)
    rejected_credit = (2, 1, 2**32 - 2, 2, 2**32)
    assert collect_sorted_rows(accrue_loyalty(spark, shop.write(), out_dir)) == [
        (1, 1, 0, 2, 2),
        rejected_credit,
    ]
    load_customers(spark, out_dir, out_dir)
    balances = collect_sorted_rows(accrue_loyalty(spark, out_dir, out_dir))
    assert balances == [(1, 1, 2, 0, 2), rejected_credit, (3, 0, 0, 0, 0)]
    assert read_stored_rows(spark, out_dir, REFUSED_CREDITS) == [rejected_credit]
    assert read_stored_rows(spark, out_dir, POINTS_LEDGER) == [(1, 2)]


def test_cancellation_clamps_loyalty_points_at_zero(spark, shop, out_dir):
    shop.customer(1)
    shop.order(1, total_amount=500, **UNPAID)
    accrue_loyalty(spark, shop.write(), out_dir)
    update_rows(
        spark, out_dir, CUSTOMERS.name, {"loyalty_points": "2"}, out_dir=out_dir
    )
    cancel_unpaid_orders(spark, out_dir, out_dir)
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "loyalty_points") == [(0,)]
