"""Test ad hoc queries, inserts, updates and deletes."""

import re
from pathlib import Path

import pytest

from cartwright.errors import IntegrityError, JobError
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, PRODUCTS
from cartwright.plans.adhoc.edits import (
    Edit,
    apply_edits,
    delete_rows,
    insert_rows,
    update_rows,
)
from cartwright.plans.adhoc.queries import describe_tables, run_query
from cartwright.plans.quality.statistics import profile_tables
from cartwright.sources.warehouse import Shop, Warehouse
from tests.support.comparison import collect_sorted_rows, read_stored_rows
from tests.support.shop_builder import NOON


@pytest.fixture
def exports(shop):
    for key in (1, 2):
        shop.customer(key)
        shop.product(key, price=10 * key)
        shop.line(1, key)
    shop.order(1)
    shop.event(1, source_ip=bytes([10, 0, 0, 1]))
    return shop.write()


def test_queries_can_read_exports_and_published_tables(spark, exports, out_dir):
    profile_tables(spark, exports, out_dir)
    query = """
        SELECT source_ip_text, (SELECT count(*) FROM table_statistics) AS profiled
        FROM shop_order_events WHERE event_type COLLATE UNICODE_CI_AI = 'PÁID'
    """
    assert collect_sorted_rows(run_query(spark, out_dir, query)) == [("10.0.0.1", 21)]
    columns = collect_sorted_rows(describe_tables(spark, out_dir))
    assert ("shop_order_items", 7, "line_total", "decimal(12,2)") in columns
    assert ("table_statistics", 1, "table_name", "string") in columns


def test_documented_queries_return_expected_rows(spark, shop):
    shop.customer(
        1, email="one@ÉXAMPLE.com", preferences='{"favorite_categories": ["food"]}'
    )
    shop.customer(2)
    shop.product(1, tags="fragile,new", attributes='{"features": ["quiet"]}')
    shop.product(2, attributes='{"features": 5}')
    shop.order(1, delivery_details='{"city": "Oslo", "courier": {"company": "Swift"}}')
    shop.order(2)
    shop.event(1, source_ip=bytes([10, 0, 0, 1]))
    data_dir = shop.write()

    guide = (Path(__file__).parent.parent / "docs" / "sql.md").read_text("utf-8")
    queries = re.findall(r"```sql(.*?)```", guide, re.DOTALL)
    assert [
        collect_sorted_rows(run_query(spark, data_dir, query)) for query in queries
    ] == [
        [(1,)],
        [("O-1", "Swift")],
        [(1, "food")],
        [("p1",)],
        [("p1",)],
        [("paid", "10.0.0.1")],
    ]


def test_insert_assigns_ids_applies_defaults_and_normalizes_values(
    spark, exports, out_dir
):
    query = """
        VALUES ('x', 'Mug', NULL, 'HOME', 6.9, '{"color": 7}')
        AS given (sku, title, description, category, price, attributes)
    """
    insert_rows(spark, exports, PRODUCTS.name, query, out_dir, NOON)
    columns = ("id", "category", "tags", "stock_quantity", "color", "created_at")
    assert read_stored_rows(spark, out_dir, PRODUCTS, *columns)[-1] == (
        3,
        "home",
        "",
        0,
        "7",
        NOON,
    )


def test_conditional_insert_reads_previously_published_edits(spark, exports, out_dir):
    query = """
        SELECT id AS order_id, 'seen' AS event_type, '::1' AS source_ip, '{}' AS payload
        FROM shop_orders
        WHERE id NOT IN (SELECT order_id FROM shop_order_events WHERE event_type = 'seen')
    """
    for expected_count in (1, 0):
        assert (
            insert_rows(spark, exports, ORDER_EVENTS.name, query, out_dir).count()
            == expected_count
        )
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS, "id", "source_ip")[1:] == [
        (2, bytes(15) + b"\1")
    ]


def test_update_returns_only_changed_rows(spark, exports, out_dir):
    assignments = {"quantity": "product_id"}
    changed_df = update_rows(
        spark, exports, ORDER_ITEMS.name, assignments, "order_id = 1", out_dir
    )
    assert collect_sorted_rows(changed_df.select("id")) == [(2,)]
    assert read_stored_rows(spark, out_dir, ORDER_ITEMS, "id", "line_total") == [
        (1, 10),
        (2, 20),
    ]


@pytest.mark.parametrize(
    ("table", "values", "rule"),
    [
        (PRODUCTS, {"price": "price - 15"}, r"price_min \(1\)"),
        (PRODUCTS, {"title": "null"}, r"title_required \(2\)"),
        (CUSTOMERS, {"email": "if(id = 1, 'C2@shop.test', email)"}, "email_unique"),
        (ORDER_ITEMS, {"product_id": "1"}, "order_id_product_id_unique"),
        (ORDER_ITEMS, {"order_id": "9"}, "order_id_parent"),
    ],
)
def test_update_violating_constraint_publishes_nothing(
    spark, exports, out_dir, table, values, rule
):
    with pytest.raises(IntegrityError, match=rule):
        update_rows(spark, exports, table.name, values, out_dir=out_dir)
    assert not Shop(spark, out_dir).published_tables()


@pytest.mark.parametrize("column", ["id", "color", "nothing"])
def test_update_rejects_id_derived_and_unknown_columns(spark, exports, column):
    with pytest.raises(JobError, match=f"no settable column {column}"):
        update_rows(spark, exports, PRODUCTS.name, {column: "1"})


def test_delete_follows_cascade_and_restrict_rules(spark, exports, out_dir):
    def delete_first_row(table_name):
        return collect_sorted_rows(
            delete_rows(spark, exports, table_name, "id = 1", out_dir)
        )

    assert delete_first_row("shop_customers") == [(1, 1, False)]
    assert delete_first_row("shop_orders") == [(1, 0, True)]
    assert (
        read_stored_rows(spark, out_dir, ORDER_ITEMS)
        == read_stored_rows(spark, out_dir, ORDER_EVENTS)
        == []
    )
    assert delete_first_row("shop_customers") == [(1, 0, True)]
    with pytest.raises(JobError, match="none of the shop's tables"):
        delete_first_row("event_feed")


def test_predicates_ignore_case_and_accents_but_not_whitespace(spark, exports, out_dir):
    predicate = "email IN ('Ć1@SHOP.test', 'c2@shop.test ')"
    changed_df = update_rows(
        spark, exports, CUSTOMERS.name, {"rating": "1"}, predicate, out_dir
    )
    assert collect_sorted_rows(changed_df.select("id", "email")) == [
        (1, "c1@shop.test")
    ]
    assert (
        delete_rows(spark, exports, ORDER_EVENTS.name, "event_type = 'PÁID'").count()
        == 1
    )


def test_edits_apply_sequentially_and_publish_atomically(spark, exports, out_dir):
    name_edit = Edit(
        CUSTOMERS, {"full_name": "'Zoë'"}, column="email", one_of=["C1@shop.test"]
    )
    rating_edit = Edit(CUSTOMERS, {"rating": "5"}, where="full_name = 'ZOE'")
    with pytest.raises(IntegrityError, match="price_min"):
        apply_edits(
            Warehouse(spark, exports, out_dir),
            [name_edit, Edit(PRODUCTS, {"price": "-1"})],
        )
    assert not Shop(spark, out_dir).published_tables()

    report_df = apply_edits(
        Warehouse(spark, exports, out_dir), [name_edit, rating_edit, Edit(ORDER_EVENTS)]
    )
    assert collect_sorted_rows(report_df) == [
        (1, 1, "c1@shop.test", True),
        (2, 1, None, False),
        (3, 1, None, True),
    ]
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "full_name") == [
        ("Buyer c2",),
        ("Zoë",),
    ]
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS) == []
