"""Tests for table contents after updates, deletes, key changes and the daily close."""

import pytest

from cartwright.errors import JobError
from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from cartwright.plans.catalog.search_index import POSTINGS
from cartwright.plans.maintenance import cascades, updates
from cartwright.plans.maintenance.day_close import close_shop_day
from cartwright.plans.maintenance.retries import purge_retried_events
from cartwright.plans.reports.revenue import (
    REVENUE_REPORT,
    ReportParams,
    compute_order_metrics,
)
from cartwright.sources.warehouse import Shop
from tests.support.comparison import (
    collect_dicts,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.support.shop_builder import basket, intake_line


def read_rows_by_id(spark, data_dir, table):
    return {row["id"]: row for row in collect_dicts(Shop(spark, data_dir).read(table))}


@pytest.mark.parametrize(
    ("job", "table", "column", "reported"),
    [
        (
            updates.deduct_stock,
            PRODUCTS,
            "stock_quantity",
            ["product_id", "stock_after"],
        ),
        (
            updates.rollup_order_totals,
            ORDERS,
            "total_amount",
            ["order_id", "new_total"],
        ),
        (
            updates.accrue_loyalty,
            CUSTOMERS,
            "loyalty_points",
            ["customer_id", "points_after"],
        ),
    ],
)
def test_update_writes_only_reported_changes(
    spark, awkward_dir, out_dir, job, table, column, reported
):
    expected = read_rows_by_id(spark, awkward_dir, table)
    for row_id, value in collect_sorted_rows(
        job(spark, awkward_dir, out_dir).select(*reported)
    ):
        if value < 2**32:
            expected[row_id][column] = value
    assert (
        read_rows_by_id(spark, out_dir, table)
        == expected
        != read_rows_by_id(spark, awkward_dir, table)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(updates.deduct_stock, PRODUCTS), (updates.accrue_loyalty, CUSTOMERS)],
)
def test_retried_balance_update_is_applied_once(
    spark, awkward_dir, out_dir, crashing, job, table
):
    baseline_dir = f"{out_dir}-undisturbed"
    job(spark, awkward_dir, baseline_dir)
    for committed in (False, True):
        with crashing(committed=committed):
            job(spark, awkward_dir, out_dir)
    job(spark, awkward_dir, out_dir)
    assert read_stored_rows(spark, out_dir, table) == read_stored_rows(
        spark, baseline_dir, table
    )


def test_deduct_stock_applies_once_per_order_status(spark, shop, out_dir):
    shop.product(1, stock_quantity=10)
    for order_id, status in enumerate(("new", "packed"), start=1):
        shop.order(order_id, status=status)
        shop.line(order_id, 1, quantity=order_id)
    data_dir = shop.write()
    for status in ("new", "PACKED", "New"):
        updates.deduct_stock(spark, data_dir, out_dir, status)
    assert read_stored_rows(spark, out_dir, PRODUCTS, "stock_quantity") == [(7,)]
    with pytest.raises(JobError, match="none of the order statuses"):
        updates.deduct_stock(spark, data_dir, out_dir, "lost")


def test_deduct_stock_writes_reconciliation_counts(spark, awkward_dir, out_dir):
    updates.deduct_stock(spark, awkward_dir, out_dir)
    columns = ("products_demanded", "products_changed", "products_unknown")
    assert read_stored_rows(spark, out_dir, updates.STOCK_RECONCILIATION, *columns) == [
        (4, 1, 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        updates.rollup_order_totals,
        cascades.purge_cancelled_orders,
        purge_retried_events,
    ],
)
def test_second_run_reports_no_changes(spark, awkward_dir, out_dir, job):
    assert not job(spark, awkward_dir, out_dir).isEmpty()
    assert job(spark, awkward_dir, out_dir).isEmpty()


@pytest.mark.parametrize(
    "job", [cascades.purge_cancelled_orders, cascades.delete_unreferenced_parents]
)
def test_delete_removes_only_reported_rows(spark, awkward_dir, out_dir, job):
    expected = {
        table.name: read_rows_by_id(spark, awkward_dir, table) for table in SHOP_TABLES
    }
    reported_rows = collect_dicts(job(spark, awkward_dir, out_dir))
    deleted_rows = [row for row in reported_rows if row.get("deleted", True)]
    for row in deleted_rows:
        del expected[row["table_name"]][row["id"]]
    assert len({row["table_name"] for row in deleted_rows}) > 1
    assert {
        table.name: read_rows_by_id(spark, out_dir, table) for table in SHOP_TABLES
    } == expected


def test_purge_retried_events_removes_only_exact_duplicates(spark, shop, out_dir):
    for overrides in (
        {},
        {},
        {"event_type": "PAID"},
        {"source_ip": b"1234"},
        {"payload": "{ }"},
        {},
    ):
        shop.event(1, **overrides)
    assert collect_sorted_rows(purge_retried_events(spark, shop.write(), out_dir)) == [
        (1, 1, "paid", 2)
    ]
    assert read_stored_rows(spark, out_dir, ORDER_EVENTS, "id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_renumbering_cascades_new_keys_to_all_tables(spark, awkward_dir, out_dir):
    cascades.renumber_keys_cascade(spark, awkward_dir, out_dir)
    id_maps = {
        table: dict(read_stored_rows(spark, out_dir, map_table))
        for table, map_table in cascades.ID_MAPS.items()
    }
    for table in SHOP_TABLES:
        rows = read_rows_by_id(spark, awkward_dir, table)
        if table in id_maps:
            assert id_maps[table] == {
                old_id: new_id for new_id, old_id in enumerate(sorted(rows), start=1)
            }
        for row in rows.values():
            row["id"] = id_maps[table][row["id"]] if table in id_maps else row["id"]
            for foreign_key in table.foreign_keys:
                row[foreign_key.column] = id_maps[foreign_key.parent].get(
                    row[foreign_key.column]
                )
        assert read_rows_by_id(spark, out_dir, table) == {
            row["id"]: row for row in rows.values()
        }


def test_daily_close_loads_parents_first_and_resumes_after_crashes(
    spark, shop, out_dir, crashing
):
    shop.customer_intake(1)
    shop.customer_intake(2, email=None)
    shop.product_intake(1, title="Desk lamp", price="250", stock_quantity=1)
    shop.order_intake(1, order_lines=[intake_line(1, 2, "200")])
    shop.message(1)
    shop.request(1, basket((1, 1)))
    shop.request(2, basket((1, 1)))
    data_dir = shop.write()

    with crashing(nth=2, committed=True):
        close_shop_day(spark, data_dir, out_dir)
    with crashing(nth=3):
        close_shop_day(spark, data_dir, out_dir)
    assert collect_sorted_rows(close_shop_day(spark, data_dir, out_dir)) == [
        (1, "load_customers", "invalid", 1),
        (1, "load_customers", "loaded", 1),
        (2, "load_products", "loaded", 1),
        (3, "load_orders", "loaded", 1),
        (4, "load_events", "loaded", 1),
        (5, "place_orders", "placed", 1),
        (5, "place_orders", "rejected", 1),
        (6, "search_index", "written", 2),
        (7, "statistics", "written", 21),
        (8, "sorted_copies", "written", 4),
        (9, "revenue_report", "written", 1),
    ]
    assert read_stored_rows(spark, out_dir, ORDERS, "id", "total_amount") == [
        (1, 400),
        (2, 250),
    ]
    for child_table in (ORDER_ITEMS, ORDER_EVENTS):
        assert read_stored_rows(spark, out_dir, child_table, "id", "order_id") == [
            (1, 1),
            (2, 2),
        ]
    assert read_stored_rows(
        spark, out_dir, REVENUE_REPORT, "revenue", "top_product"
    ) == [(400, "Desk lamp")]
    assert Shop(spark, out_dir).is_current(POSTINGS)
    report_input_files = " ".join(
        compute_order_metrics(Shop(spark, out_dir), ReportParams()).inputFiles()
    )
    assert (
        "/orders_payment_paid/" in report_input_files
        and "/events_type_order/" in report_input_files
    )

    release = Shop(spark, out_dir).release
    close_shop_day(spark, data_dir, out_dir)
    assert Shop(spark, out_dir).release == release

    shop.customer_intake(3)
    with crashing(committed=True):
        close_shop_day(spark, shop.write(), out_dir)
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "id") == [(1,), (2,)]
