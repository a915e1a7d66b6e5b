"""Check reports on a small shop dataset against hand-computed rows and schemas."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from ipaddress import ip_address

import pytest

from cartwright.jobs import discover_jobs
from tests.support.comparison import collect_sorted_rows
from tests.support.shop_builder import NOON, ShopBuilder, basket, intake_line

JOBS = discover_jobs()
APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
DAY = date(2026, 5, 9)
SECOND = timedelta(seconds=1)
PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
TOTAL = "decimal(22,2)"


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    shop = ShopBuilder(tmp_path_factory.mktemp("worked"))
    prefs_with_limit = '{"favorite_categories": ["books", "books"], "limits": {"max_order_amount": 100}}'
    shop.customer(1, preferences=prefs_with_limit)
    shop.customer(2, preferences='{"favorite_categories": "electronics"}')
    teal_attributes = (
        '{"warranty_months": 12.0, "features": ["quiet", "quiet", 5], "color": "Téal"}'
    )
    shop.product(1, price=100, tags="new", attributes=teal_attributes)
    shop.product(2, price=20, category="books", attributes='{"color": null}')
    shop.product(3, price=100, stock_quantity=0, attributes='{"features": "quiet"}')

    swift_delivery = '{"city": "Oslo", "courier": {"company": "Swift", "tracking": 7}}'
    delivery_window = {
        "delivery_date": DAY,
        "delivery_time_from": "09:30:00",
        "delivery_time_to": "11:00:00",
    }
    shop.order(
        1,
        1,
        total_amount=120,
        status="shipped",
        delivery_details=swift_delivery,
        **delivery_window,
    )
    for product_id, price in ((1, "30"), (2, "60"), (3, "30")):
        shop.line(1, product_id, unit_price=price)
    shop.order(2, 2, total_amount=100, delivery_details=swift_delivery)
    shop.line(2, 1, 2, "100", discount_percent="50")
    shop.order(3, 1, total_amount=10, paid_at=datetime(2026, 4, 30, 23, 59, 59))
    shop.line(3, 1)
    shop.order(4, 2, total_amount=5, status="cancelled", paid_at=None)

    payment_template = '{"transaction_id": "t", "amount": %s}'
    shop.event(1, "created", source_ip=ip_address("192.0.2.9").packed)
    shop.event(
        1, "PAID", payload=payment_template % "119.995", created_at=NOON + SECOND
    )
    shop.event(1, "paid", payload=payment_template % "1", created_at=NOON + 3 * SECOND)
    shop.event(
        2,
        "paid",
        payload=payment_template % "1e30",
        source_ip=ip_address("2001:db8:7:1::").packed,
    )
    shop.event(3, "access_granted", source_ip=ip_address("192.0.2.1").packed)
    shop.event(4, "paid ")

    shop.request(1, basket((1, 2), (1, 1), (3, 1), (9, 1), (2, 0), ("2", 1), (2, 1.5)))
    shop.request(2, "[1] 2", delivery_details=None)
    shop.customer_intake(1, email="Ć1@shop.test", preferences=" null ")
    shop.order_intake(7, order_lines=[intake_line(2), intake_line(2)])
    shop.csv_file("a.csv", "C1@shop.test,Oslo", "c2@shop.test ,Nice")
    shop.csv_file("b.csv", "c1@shop.test,Turku\r", "c1@shop.test,\\N")
    return shop.write()


EXPECTED = {
    "backfill_search_columns": (
        "id bigint, sku string, color string, search_properties string",
        [
            (1, "p1", "Téal", 'Téal ["quiet","quiet",5] 12'),
            (2, "p2", "null", "null"),
            (3, "p3", None, "quiet"),
        ],
    ),
    "price_basket_lines": (
        "request_id bigint, product_id bigint, quantity bigint, elements_merged int, "
        f"unit_price {PRICE}, line_total decimal(30,2), availability string",
        [
            (1, 1, 3, 2, 100, 300, "ok"),
            (1, 3, 1, 1, 100, 100, "short"),
            (1, 9, 1, 1, None, None, "unknown"),
        ],
    ),
    "json_document_types": (
        "table_name string, column_name string, json_type string, row_count bigint",
        [
            ("customer_intake", "preferences", "NULL", 1),
            ("order_intake", "delivery_details", "OBJECT", 1),
            ("order_requests", "delivery_details", "MISSING", 1),
            ("order_requests", "delivery_details", "OBJECT", 1),
            ("order_requests", "items_json", "ARRAY", 1),
            ("order_requests", "items_json", "MALFORMED", 1),
        ],
    ),
    "catalog_facets": (
        "category string, facet string, facet_value string, products_count bigint, "
        f"in_stock_count bigint, min_price {PRICE}, max_price {PRICE}",
        [
            ("electronics", "color", "Téal", 1, 1, 100, 100),
            ("electronics", "feature", "quiet", 2, 1, 100, 100),
            ("electronics", "tag", "new", 1, 1, 100, 100),
        ],
    ),
    "products_in_color": (
        "id bigint, sku string, title string, color string",
        [(1, "p1", "Item p1", "Téal")],
    ),
    "paid_orders_without_event": (
        f"order_id bigint, order_number string, paid_at timestamp, total_amount {AMOUNT}, "
        "other_events bigint",
        [(4, "O-4", None, 5, 1)],
    ),
    # May averages 110 over all lines and 80 over qualifying lines, so the thresholds are 77 and 56.
    "compare_revenue_reports": (
        f"customer_id bigint, revenue {TOTAL}, in_original boolean, in_rewritten boolean, "
        "events_original bigint, events_rewritten bigint",
        [(1, 60, False, True, 2, 4), (2, 100, True, True, 1, 1)],
    ),
    "monthly_revenue_leaders": (
        f"month_start date, customer_id bigint, pos bigint, orders_count bigint, revenue {TOTAL}, "
        "previous_pos bigint",
        [(APRIL, 1, 1, 1, 10, None), (MAY, 1, 2, 1, 60, 1), (MAY, 2, 1, 1, 100, None)],
    ),
    "customer_cohort_retention": (
        "cohort_month date, months_since int, cohort_size bigint, buyers_count bigint, "
        f"orders_count bigint, paid_amount {TOTAL}, retention double",
        [
            (APRIL, 0, 1, 1, 1, 10, 1.0),
            (APRIL, 1, 1, 1, 1, 120, 1.0),
            (MAY, 0, 1, 1, 1, 100, 1.0),
        ],
    ),
    "favorite_category_spend": (
        f"customer_id bigint, revenue {TOTAL}, favorite_revenue {TOTAL}, favorite_share double",
        [(1, 130, 60, pytest.approx(6 / 13)), (2, 100, 0, 0.0)],
    ),
    "city_courier_summary": (
        "city string, courier_company string, orders_count bigint, cancelled_count bigint, "
        f"untracked_count bigint, paid_amount {TOTAL}",
        [("Oslo", "Swift", 2, 0, 1, 220), (None, None, 2, 1, 0, 15)],
    ),
    "orders_over_customer_limit": (
        f"order_id bigint, customer_id bigint, total_amount {AMOUNT}, order_limit {TOTAL}",
        [(1, 1, 120, 100)],
    ),
    "reconcile_payments": (
        f"order_id bigint, transactions_count bigint, logged_amount {TOTAL}, "
        f"expected_amount {AMOUNT}, difference {TOTAL}",
        [(2, 1, None, 100, None), (3, 0, 0, 10, -10), (4, 0, 0, 5, -5)],
    ),
    "delivery_hour_load": (
        "delivery_date date, hour_of_day int, orders_count bigint, weight_grams bigint",
        [(DAY, 9, 1, 0), (DAY, 10, 1, 0)],
    ),
    "order_event_transitions": (
        "from_type string, to_type string, transitions_count bigint, orders_count bigint, "
        "median_wait_us bigint, max_wait_us bigint",
        [
            ("created", "paid", 1, 1, 10**6, 10**6),
            ("paid", "paid", 1, 1, 2 * 10**6, 2 * 10**6),
        ],
    ),
    "event_traffic_by_network": (
        "network string, events_count bigint, addresses_count bigint, orders_count bigint, "
        "customers_count bigint, first_seen_at timestamp, last_seen_at timestamp",
        [
            ("192.0.2.0/24", 2, 2, 2, 1, NOON, NOON),
            ("2001:db8:7::/48", 1, 1, 1, 1, NOON, NOON),
        ],
    ),
    "match_imported_users": (
        "customer_id bigint, email string, lines_count bigint, files_count bigint, city string",
        [(1, "c1@shop.test", 3, 2, "Turku")],
    ),
    "audit_unique_keys": (
        "key_name string, key_value string, stored_count bigint, intake_count bigint",
        [
            ("email", "c1@shop.test", 1, 1),
            ("order_product", "7:2", 0, 2),
            ("price", "100.00", 2, 0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_schema_and_rows(spark, worked_dir, name):
    result_df = JOBS[name](spark, worked_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)),
        collect_sorted_rows(result_df),
    ) == EXPECTED[name]


def test_offset_pagination_breaks_price_ties_by_id(spark, worked_dir):
    page_df = JOBS["catalog_page_at_offset"](
        spark, worked_dir, offset=1, page_size=1
    ).drop("pos")
    assert collect_sorted_rows(page_df) == [(1, "p1", "Item p1", Decimal("100.00"))]
    assert dict(page_df.dtypes) == {
        "id": "bigint",
        "sku": "string",
        "title": "string",
        "price": PRICE,
    }
