"""Tests for cascading key changes and for refreshing clustered tables after their sources change."""

import pytest

from cartwright.errors import JobError
from cartwright.model.layouts import FILTER_LAYOUTS
from cartwright.model.ledgers import STOCK_LEDGER
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.plans.maintenance.key_changes import (
    REFUSED_KEY_CHANGES,
    change_keys,
    change_keys_cascade,
)
from cartwright.plans.maintenance.layout import refresh_clustered_tables
from cartwright.plans.maintenance.updates import deduct_stock
from cartwright.sources.warehouse import Shop
from tests.support.comparison import collect_sorted_rows, read_stored_rows


def test_change_keys_cascades_valid_ids_and_records_rejection_reasons(
    spark, shop, out_dir
):
    for product_id in range(1, 7):
        shop.product(product_id)
    shop.order(1, status="new")
    for product_id in (1, 2, 30):
        shop.line(1, product_id)
    deduct_stock(spark, shop.write(), out_dir)
    id_mapping_sql = "VALUES (1, 10), (2, 1), (3, 30), (4, 40), (5, 40), (6, 1e30), (7, 70) t (old_id, new_id)"

    assert collect_sorted_rows(
        change_keys(spark, out_dir, PRODUCTS.name, id_mapping_sql, out_dir)
    ) == [
        (ORDER_ITEMS.name, "product_id", 1, 1, 10),
        (PRODUCTS.name, "id", 1, 1, 10),
    ]
    assert dict(
        read_stored_rows(spark, out_dir, REFUSED_KEY_CHANGES, "old_id", "reason")
    ) == {
        2: "id_in_use",
        3: "id_named_by_orphan",
        4: "ambiguous",
        5: "ambiguous",
        6: "id_out_of_range",
        7: "not_stored",
    }
    expected_skus = {10: "p1"} | {
        product_id: f"p{product_id}" for product_id in range(2, 7)
    }
    assert read_stored_rows(spark, out_dir, PRODUCTS, "id", "sku") == sorted(
        expected_skus.items()
    )
    assert read_stored_rows(spark, out_dir, ORDER_ITEMS, "id", "product_id") == [
        (1, 10),
        (2, 2),
        (3, 30),
    ]
    assert read_stored_rows(spark, out_dir, STOCK_LEDGER, "product_id") == [(2,), (10,)]
    with pytest.raises(JobError, match="parent tables"):
        change_keys(spark, out_dir, ORDER_ITEMS.name, id_mapping_sql)


def test_resumed_key_change_applies_offset_once(spark, shop, out_dir, crashing):
    shop.customer(1, is_active=False)
    shop.order(2, status="cancelled")
    with crashing(committed=True):
        change_keys_cascade(spark, shop.write(), out_dir, offset=100)
    assert collect_sorted_rows(
        change_keys_cascade(spark, out_dir, out_dir, offset=100)
    ) == [
        (CUSTOMERS.name, "id", 1, 1, 101),
        (ORDERS.name, "customer_id", 2, 1, 101),
        (ORDERS.name, "id", 2, 2, 102),
    ]
    assert read_stored_rows(spark, out_dir, ORDERS, "id", "customer_id") == [(102, 101)]


def test_clustered_tables_match_updated_sources_after_rerun(
    spark, shop, out_dir, crashing
):
    shop.product(1)
    for row_id, price in enumerate(("5", "2000", "n/a")):
        shop.product_intake(row_id, sku="P1", price=price)
    for order_id, status in enumerate(("paid", "cancelled"), start=1):
        shop.order(order_id, status=status)
        shop.event(order_id, "created")
        shop.message(order_id, order_id=order_id)
    with crashing(nth=2, committed=True):
        refresh_clustered_tables(spark, shop.write(), out_dir)
    assert collect_sorted_rows(refresh_clustered_tables(spark, out_dir, out_dir)) == [
        ("events_type_order", 2, 1),
        ("orders_payment_paid", 1, 1),
        ("orders_status_created", 1, 1),
        ("products_category_price", 1, 1),
    ]
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS, "event_type") == [
        ("created",),
        ("paid",),
    ]
    for layout in FILTER_LAYOUTS:
        assert Shop(spark, out_dir).is_current(layout.table)
        clustered_rows = read_stored_rows(
            spark, out_dir, layout.table, *layout.source.columns
        )
        assert clustered_rows == read_stored_rows(spark, out_dir, layout.source)
