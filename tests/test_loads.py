"""Tests for the ingestion jobs: loaded rows, quarantined rows and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cartwright.errors import AuditError, JobError
from cartwright.model import raw
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.plans.ingest import users
from cartwright.plans.ingest.admission import get_quarantine_table
from cartwright.plans.ingest.customers import load_customers
from cartwright.plans.ingest.events import load_order_events
from cartwright.plans.ingest.orders import load_orders_with_lines
from cartwright.plans.ingest.products import load_products, upsert_products
from cartwright.plans.ingest.rebuild import QUARANTINE_TABLES, rebuild_shop_tables
from cartwright.plans.quality import audits
from cartwright.sources.warehouse import Shop
from cartwright.streaming.users import stream_user_files
from tests.support.comparison import collect_sorted_rows, read_stored_rows
from tests.support.shop_builder import NOON, ShopBuilder, intake_line

NOW = datetime(2026, 7, 1, 8, 30, 0, 123_456)


def refused(spark, warehouse_dir, intake_table):
    return read_stored_rows(
        spark,
        warehouse_dir,
        get_quarantine_table(intake_table),
        *intake_table.key,
        "outcome",
        "broken_rule",
    )


def test_rebuild_quarantines_invalid_rows_and_their_child_rows(spark, shop, out_dir):
    shop.customer(1)
    shop.customer(2, rating=6)
    shop.product(1, category="HOME", tags="heavy,new", attributes='{"color": "red"}')
    shop.product(2, category="toys")
    shop.order(1)
    shop.order(2, customer_id=2)
    shop.order(3, delivery_time_from="12:00:00", delivery_time_to="11:00:00")
    shop.order(4)
    for order_id, product_id in ((1, 1), (1, 2), (2, 1)):
        shop.line(order_id, product_id, quantity=3)
    shop.line(4, 1, quantity=65_535, unit_price="99999999")
    shop.event(1, payload="[]")
    shop.event(3)

    summary = collect_sorted_rows(rebuild_shop_tables(spark, shop.write(), out_dir))
    assert summary[2] == (ORDER_ITEMS.name, 1, 3, 2, 30)
    assert [
        read_stored_rows(spark, out_dir, table, "id", "broken_rule")
        for table in QUARANTINE_TABLES.values()
    ] == [
        [(2, "rating_max")],
        [(2, "category_label")],
        [(2, "customer_id_parent"), (3, "delivery_window")],
        [(2, "product_id_parent"), (3, "order_id_parent"), (4, "line_total_range")],
        [(1, "payload_object"), (2, "order_id_parent")],
    ]
    columns = ("category", "tags", "color", "search_properties")
    assert read_stored_rows(spark, out_dir, PRODUCTS, *columns) == [
        ("home", "new,heavy", "red", "red")
    ]


def test_interrupted_rebuild_leaves_existing_tables_unchanged(
    spark, shop, out_dir, crashing
):
    def get_row_counts():
        return [
            len(read_stored_rows(spark, out_dir, table))
            for table in (CUSTOMERS, ORDERS)
        ]

    shop.customer(1)
    rebuild_shop_tables(spark, shop.write(), out_dir)
    shop.customer(2)
    shop.order(1)
    with crashing():
        rebuild_shop_tables(spark, shop.write(), out_dir)
    assert get_row_counts() == [1, 0]
    rebuild_shop_tables(spark, shop.write(), out_dir)
    assert get_row_counts() == [2, 1]


def test_load_customers_appends_once_with_defaults(spark, shop, out_dir):
    shop.customer(7, loyalty_points=5, is_active=False)
    shop.customer_intake(1, birth_date="1990-01-31")
    shop.customer_intake(2, email="C7@shop.test")
    shop.customer_intake(3, rating=None)
    data_dir = shop.write()

    load_customers(spark, data_dir, out_dir, NOW)
    assert refused(spark, out_dir, raw.CUSTOMER_INTAKE) == [
        (2, "duplicate", None),
        (3, "invalid", "rating_required"),
    ]
    load_customers(spark, data_dir, out_dir)
    columns = ("id", "birth_date", "loyalty_points", "is_active", "registered_at")
    assert read_stored_rows(spark, out_dir, CUSTOMERS, *columns) == [
        (7, None, 5, False, NOON),
        (8, date(1990, 1, 31), 0, True, NOW),
    ]


def test_load_products_appends_once_with_derived_columns(spark, shop, out_dir):
    attributes = (
        '{"color": "teal", "features": ["quiet", "slim"], "warranty_months": 12}'
    )
    shop.product_intake(1, price="7.5", tags="NEW,fragile", attributes=attributes)
    shop.product_intake(2, price="7,5")
    data_dir = shop.write()

    load_products(spark, data_dir, out_dir, NOW)
    assert refused(spark, out_dir, raw.PRODUCT_INTAKE) == [
        (2, "invalid", "price_format")
    ]
    load_products(spark, data_dir, out_dir)
    columns = ("id", "price", "tags", "search_properties", "created_at")
    assert read_stored_rows(spark, out_dir, PRODUCTS, *columns) == [
        (1, Decimal("7.50"), "fragile,new", 'teal ["quiet","slim"] 12', NOW)
    ]


def test_upsert_preserves_product_identity_and_is_idempotent(spark, shop, out_dir):
    shop.product(4, weight_grams=10, attributes='{"color": "red"}')
    shop.product_intake(1, sku="P4", attributes='{"color": "blue"}')
    shop.product_intake(2, sku="p4", title=None)
    shop.product_intake(3)
    data_dir = shop.write()

    for now in (NOW, None):
        upsert_products(spark, data_dir, out_dir, now)
        columns = ("id", "sku", "weight_grams", "color", "created_at")
        assert read_stored_rows(spark, out_dir, PRODUCTS, *columns) == [
            (4, "p4", None, "blue", NOON),
            (5, "n3", None, None, NOW),
        ]
        assert refused(spark, out_dir, raw.PRODUCT_INTAKE) == [
            (2, "invalid", "title_required")
        ]


def test_order_and_its_lines_are_loaded_atomically(spark, shop, out_dir):
    shop.customer(1)
    shop.product(1)
    shop.product(2)
    shop.order(40)
    shop.line(40, 1)
    shop.order_intake(1, order_lines=[intake_line(1), intake_line(2, quantity=0)])
    shop.order_intake(2, order_lines=[intake_line(1), intake_line(3)])
    shop.order_intake(
        3, status="NEW", order_lines=[intake_line(2, 3, "10", "50"), intake_line(1)]
    )
    data_dir = shop.write()

    load_orders_with_lines(spark, data_dir, out_dir, NOW)
    assert refused(spark, out_dir, raw.ORDER_INTAKE) == [
        (1, "invalid", "quantity_min"),
        (2, "orphan", None),
    ]
    load_orders_with_lines(spark, data_dir, out_dir)
    orders = read_stored_rows(
        spark, out_dir, ORDERS, "id", "status", "total_amount", "created_at"
    )
    lines = read_stored_rows(
        spark, out_dir, ORDER_ITEMS, "id", "order_id", "product_id", "line_total"
    )
    assert orders == [(40, "paid", 0, NOON), (41, "new", 25, NOW)]
    assert lines == [(1, 40, 1, 10), (2, 41, 1, 10), (3, 41, 2, 15)]


def test_messages_are_deduplicated_within_and_across_loads(spark, shop, out_dir):
    shop.order(1)
    shop.message(10, source_ip="10.0.0.1")
    shop.message(10, source_ip="10.0.0.1")
    shop.message(11, order_id=2)
    load_order_events(spark, shop.write(), out_dir)

    shop.message(5, source_ip="nowhere")
    assert collect_sorted_rows(load_order_events(spark, shop.write(), out_dir)) == [
        (5, "loaded", 2, None),
        (10, "loaded", 1, "0a000001"),
        (11, "orphan", None, None),
    ]
    events = read_stored_rows(spark, out_dir, ORDER_EVENTS, "id", "source_ip")
    assert events == [(1, bytes([10, 0, 0, 1])), (2, None)]
    assert refused(spark, out_dir, raw.EVENT_FEED) == [(11, "orphan", None)]


@pytest.mark.parametrize("is_sent_again", [False, True])
def test_orphan_event_is_loaded_once_after_its_order_arrives(
    spark, tmp_path, out_dir, is_sent_again
):
    today = ShopBuilder(tmp_path / "today")
    tomorrow = ShopBuilder(tmp_path / "tomorrow")
    today.message(7, order_id=1)
    today.message(8, order_id=2)
    load_order_events(spark, today.write(), out_dir)
    tomorrow.order(1)
    if is_sent_again:
        tomorrow.message(7, order_id=1)
    assert collect_sorted_rows(load_order_events(spark, tomorrow.write(), out_dir)) == [
        (7, "loaded", 1, None)
    ]
    load_order_events(spark, tomorrow.write(), out_dir)
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS, "id", "order_id") == [(1, 1)]
    assert refused(spark, out_dir, raw.EVENT_FEED) == [(8, "orphan", None)]


def test_email_deduplication_handles_greek_final_sigma(spark, shop):
    shop.customer(1, email="οδοσ@x.test")
    shop.customer_intake(1, email="ΟΔΟΣ@x.test")
    assert collect_sorted_rows(
        load_customers(spark, shop.write()).select("outcome")
    ) == [("duplicate",)]


@pytest.mark.parametrize(
    "job", [users.load_user_files, users.import_user_files, stream_user_files]
)
def test_raises_error_listing_files_spark_would_skip(spark, tmp_path, job):
    (tmp_path / "_dir").mkdir()
    for filename in ("fine.csv", "_x.csv", ".x.csv", "_dir/x.csv", "x.10:30.csv"):
        (tmp_path / filename).write_text("a,Oslo\n")
    with pytest.raises(JobError, match=r": \.x.csv, _dir/x.csv, _x.csv, x.10:30.csv$"):
        job(spark, str(tmp_path))


def test_every_csv_line_is_loaded_or_quarantined(spark, tmp_path, out_dir):
    input_dir = tmp_path / "files 100%"
    (input_dir / "city=deep").mkdir(parents=True)
    (input_dir / "a.csv").write_bytes(
        'a,Тверь\r\nb,\\N\r\n\r\n"c,d",e\nf,\ng\n\\N,x\n'.encode()
    )
    (input_dir / "city=deep" / "b.txt").write_text(f"h,{'x' * 161}\ni,NULL\ni,NULL")

    assert collect_sorted_rows(
        users.load_user_files(spark, str(input_dir), out_dir)
    ) == [
        ('"c', 'd"'),
        ("a", "Тверь"),
        ("b", None),
        ("f", ""),
        ("g", None),
        ("i", "NULL"),
        ("i", "NULL"),
    ]
    violated_rules = read_stored_rows(
        spark, out_dir, users.LOADED_USERS_QUARANTINE, "broken_rule"
    )
    assert violated_rules == [("city_length",), ("email_required",), ("line_blank",)]


def test_import_overwrites_only_tables_matching_input_filenames(
    spark, tmp_path, out_dir
):
    for day, filenames in enumerate(
        (["007.csv", "Club+1.csv"], ["007.csv", "007.late.txt"])
    ):
        input_dir = tmp_path / f"day{day}"
        input_dir.mkdir()
        for filename in filenames:
            (input_dir / filename).write_text(f"user{day},Oslo\n")
        users.import_user_files(spark, str(input_dir), out_dir)

    assert (
        collect_sorted_rows(users.read_imported_table(spark, out_dir, "007"))
        == [("user1", "Oslo")] * 2
    )
    assert collect_sorted_rows(users.read_imported_table(spark, out_dir, "Club+1")) == [
        ("user0", "Oslo")
    ]
    unchanged_part, overwritten_part = (
        Shop(spark, out_dir).release.tables[users.IMPORTED_USERS.name].parts
    )
    assert "part=r1-" in unchanged_part and "part=r2-" in overwritten_part


@pytest.mark.parametrize(
    ("audit", "table"),
    [
        (audits.audit_column_rules, audits.COLUMN_VIOLATIONS),
        (audits.audit_check_rules, audits.CHECK_VIOLATIONS),
    ],
)
def test_strict_audit_raises_after_writing_violations(
    spark, shop, out_dir, audit, table
):
    shop.customer_intake(1)
    assert audit(spark, shop.write(), out_dir, strict=True).isEmpty()
    shop.customer_intake(2, rating=300)
    with pytest.raises(AuditError):
        audit(spark, shop.write(), out_dir, strict=True)
    assert len(read_stored_rows(spark, out_dir, table)) == 1
