"""Test jobs against hand-computed results for a shop with three customers and four products."""

import math
from decimal import Decimal
from ipaddress import ip_address

import pytest

from cartwright.model.shop import CUSTOMERS, PRODUCTS
from cartwright.plans.catalog import browse, search
from cartwright.plans.ordering.placement import place_orders
from cartwright.plans.reports import orders, revenue
from tests.support.comparison import (
    collect_dicts,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.support.shop_builder import basket


def populate_shop(shop, cups=1, cup_category="home"):
    for customer_id, points in enumerate((1_200, 350, 0), start=1):
        shop.customer(customer_id, loyalty_points=points, rating=6 - customer_id)
    features = '{"features": ["mechanical", "backlight"]}'
    shop.product(
        1,
        title="Mechanical keys",
        description="Has a backlight",
        price=8990,
        attributes=features,
    )
    shop.product(2, title="Cup", category=cup_category, price=690)
    shop.product(3, title="Manual", category="books", price=2490)
    shop.product(4, title="Lessons", category="digital", price=12900)

    shop.order(1, 1)
    shop.line(1, 1, unit_price="8990")
    shop.line(1, 2, cups, unit_price="690")
    shop.event(1, "created", source_ip=ip_address("192.0.2.1").packed)
    shop.event(1, "paid")
    shop.order(2, 2, status="new", payment_status="waiting", paid_at=None)
    shop.line(2, 3, unit_price="2490")
    shop.order(3, 3, status="completed")
    shop.line(3, 4, unit_price="12900")
    shop.event(3, "access_granted", source_ip=ip_address("2001:db8::7").packed)
    return shop


def run_both_report_variants(spark, shop):
    """Return (customer, top product, event count) rows for the original and rewritten reports."""
    columns = ("customer_id", "top_product", "accepted_events_count")
    report_jobs = (
        revenue.customer_revenue_report,
        revenue.customer_revenue_report_rewritten,
    )
    data_dir = shop.write()
    return [
        [
            tuple(row[name] for name in columns)
            for row in collect_dicts(job(spark, data_dir))
        ]
        for job in report_jobs
    ]


def test_report_variants_match_on_baseline_data(spark, shop):
    original, rewritten = run_both_report_variants(spark, populate_shop(shop))
    assert original == rewritten == [(3, "Lessons", 1), (1, "Mechanical keys", 1)]


def test_other_categories_raise_threshold_only_in_original_report(spark, shop):
    original, rewritten = run_both_report_variants(spark, populate_shop(shop, cups=10))
    assert (len(original), len(rewritten)) == (1, 2)


def test_rewritten_report_counts_each_event_once_per_line(spark, shop):
    original, rewritten = run_both_report_variants(
        spark, populate_shop(shop, cup_category="electronics")
    )
    assert (original[1], rewritten[1]) == (
        (1, "Mechanical keys", 1),
        (1, "Mechanical keys", 2),
    )


def test_unconfirmed_order_affects_top_product_only_in_original_report(spark, shop):
    populate_shop(shop).order(4, 3)
    shop.line(4, 1, unit_price="13000")
    original, rewritten = run_both_report_variants(spark, shop)
    assert original == [(3, "Mechanical keys", 1)]
    assert rewritten == [(3, "Lessons", 1), (1, "Mechanical keys", 1)]


def test_revenue_threshold_is_inclusive(spark, shop):
    shop.product(1)
    for key, amount in enumerate(("6.99", "7", "16.01"), start=1):
        shop.customer(key)
        shop.order(key, key)
        shop.line(key, 1, unit_price=amount)
        shop.event(key)
    for report in run_both_report_variants(spark, shop):
        assert [row[0] for row in report] == [3, 2]


def test_catalog_filtering_pagination_and_search(spark, shop):
    data_dir = populate_shop(shop).write()

    def collect_ids(df):
        return [
            product_id for _, product_id in collect_sorted_rows(df.select("pos", "id"))
        ]

    assert collect_ids(browse.products_in_price_band(spark, data_dir)) == [3, 1]
    assert collect_ids(browse.catalog_filter(spark, data_dir, "BOOKS")) == [3]
    assert collect_ids(browse.catalog_page_after_cursor(spark, data_dir)) == [1, 4]
    assert collect_ids(
        browse.catalog_page_after_cursor(spark, data_dir, Decimal(2490), 2)
    ) == [3, 1, 4]
    search_results = collect_sorted_rows(
        search.search_ranked(spark, data_dir).select("id", "score")
    )
    assert search_results == [(1, pytest.approx(4 * math.log10(4) ** 2))]


def test_order_lists_are_sorted(spark, shop, many_partitions):
    data_dir = populate_shop(shop).write()
    event_rows = collect_dicts(orders.orders_with_events(spark, data_dir))
    assert [
        (row["order_id"], row["event_id"], row["source_ip"]) for row in event_rows
    ] == [
        (1, 1, "192.0.2.1"),
        (1, 2, None),
        (2, None, None),
        (3, 3, "2001:db8::7"),
    ]
    customer_rows = collect_dicts(orders.orders_with_customer(spark, data_dir))
    assert [row["order_id"] for row in customer_rows] == [1, 2, 3]


def test_single_request_creates_one_order(spark, shop, out_dir):
    populate_shop(shop).request(1, basket((1, 1), (2, 1)))
    receipts = collect_sorted_rows(place_orders(spark, shop.write(), out_dir))
    assert receipts == [(1, 1, 4, "ORD-0000000001", 2, 9_680, 96)]
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "id", "loyalty_points")[0] == (
        1,
        1_296,
    )
    assert read_stored_rows(spark, out_dir, PRODUCTS, "stock_quantity") == [
        (99,),
        (99,),
        (100,),
        (100,),
    ]
