"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartwright.jobs import discover_jobs
from cartwright.model import layouts
from cartwright.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.operators import frames
from cartwright.operators.frames import spread
from cartwright.operators.keys import build_key_range_filter
from cartwright.plans.catalog.search_index import build_product_postings
from cartwright.plans.quality.statistics import compute_exact_statistics
from cartwright.plans.reports.revenue import (
    REPORT_PERIOD,
    ReportParams,
    compute_order_metrics,
)
from cartwright.plans.selections import (
    read_events_by_type,
    paid_orders,
    paid_sales,
    period_sales,
)
from cartwright.sources.warehouse import Shop
from tests.support.comparison import assert_same_rows, read_stored_rows

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture(scope="module")
def arranged_dir(spark, tiny_dir, tmp_path_factory):
    """Return the path of a warehouse with sorted table copies and a search index."""
    warehouse_dir = str(tmp_path_factory.mktemp("arranged"))
    layout_jobs = ("write_clustered_tables", "write_lookup_tables", "write_paid_sales")
    for name in (*layout_jobs, "build_search_index"):
        JOBS[name](spark, tiny_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("orders_ready_to_pack", r"PushedFilters: .*EqualTo\(status,paid\)"),
        ("products_in_categories", r"PushedFilters: .*In\(category"),
        ("catalog_page_after_cursor", r"PushedFilters: .*GreaterThan\(price,2490.00\)"),
        ("catalog_page_after_cursor", "TakeOrderedAndProject"),
        ("latest_orders_by_status", r"row_number\(\), 10, Partial"),
        (
            "customers_on_domain",
            "ReadSchema: struct<id:bigint,email:string,full_name:string>",
        ),
        (
            "products_in_categories",
            r"ReadSchema: struct<id:bigint,sku:\w+,title:\w+,category:\w+>",
        ),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, tiny_dir, plan_of, name, expected
):
    assert re.search(expected, plan_of(JOBS[name](spark, tiny_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "favorite_categories",
        "normalize_product_labels",
        "orders_to_city",
        "product_attribute_sheet",
        "products_with_feature",
        "search_substring",
    ],
)
def test_row_wise_jobs_use_no_shuffles_or_python_udfs(spark, tiny_dir, plan_of, name):
    assert not re.search("Exchange|Python|Pandas", plan_of(JOBS[name](spark, tiny_dir)))


@pytest.mark.parametrize(
    "name", ["orders_to_city", "products_with_feature", "reconcile_payments"]
)
def test_json_is_parsed_once(spark, tiny_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, tiny_dir)).count("parseJson") == 1


def test_filters_are_pushed_down_to_sorted_copies_and_search_index(
    spark, arranged_dir, plan_of
):
    shop = Shop(spark, arranged_dir)
    orders_df = paid_orders(shop)
    period_plan = plan_of(orders_df.where(REPORT_PERIOD.contains(orders_df["paid_at"])))
    assert re.search(r"PartitionFilters: .*payment_status#\d+ = paid", period_plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(paid_at", period_plan)
    assert "EqualTo(event_type_key,paid)" in plan_of(
        read_events_by_type(shop, ["PAID"])
    )
    assert "Join" not in plan_of(paid_sales(shop))
    single_status_df = JOBS["latest_orders_by_status"](
        spark, arranged_dir, statuses=["PAID"]
    )
    assert re.search(
        r"PartitionFilters: .*status#\d+ = paid", plan_of(single_status_df)
    )
    assert "In(term" in plan_of(JOBS["run_saved_searches"](spark, arranged_dir))


def test_report_pushes_order_id_range_to_line_and_event_scans(spark, shop, plan_of):
    for order_id in (3, 5, 8, 13):
        shop.order(order_id, payment_status="paid" if order_id in (5, 8) else "waiting")
    plan = plan_of(compute_order_metrics(Shop(spark, shop.write()), ReportParams()))
    assert (
        plan.count("GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)") == 2
    )


def test_report_filters_lines_before_catalog_join_and_avoids_sort_aggregate(
    spark, shop, plan_of
):
    for order_id in range(1, 10):
        shop.order(order_id, payment_status="paid" if order_id in (1, 9) else "waiting")
        shop.line(order_id, 1)
    warehouse = Shop(spark, shop.write())
    assert period_sales(warehouse, REPORT_PERIOD).count() == 2
    plan_tree = plan_of(compute_order_metrics(warehouse, ReportParams())).split("\n\n")[
        0
    ]
    assert (
        plan_tree.index("HashAggregate")
        < plan_tree.index("LeftOuter")
        < plan_tree.index("LeftSemi")
    )
    assert "SortAggregate" not in plan_tree


def test_lookups_read_the_matching_layout(spark, tiny_dir, arranged_dir, plan_of):
    assert "EqualTo(color_key,teal)" in plan_of(
        JOBS["products_in_color"](spark, arranged_dir)
    )
    for layout in layouts.REFERENCE_LAYOUTS:
        key = layout.columns[0]
        lookup_args = (
            layout.source.name,
            key,
            read_stored_rows(spark, tiny_dir, layout.source, key)[0],
        )
        result_df = JOBS["look_up_rows"](spark, arranged_dir, *lookup_args)
        assert (
            f"EqualTo({key}," in plan_of(result_df)
            and layout.name in result_df.inputFiles()[0]
        )
        assert_same_rows(result_df, JOBS["look_up_rows"](spark, tiny_dir, *lookup_args))


def test_spread_does_not_coalesce_small_partitions(spark):
    partition_ids_df = (
        spread(spark.range(100), "id").select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_recommendations_do_not_broadcast_unbounded_tables(
    spark, tiny_dir, plan_of, monkeypatch
):
    plans = []

    def capture_plans(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args):
            plans.append(plan_of(get_df(self)))
            return action(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    for name in ("parquet", "save"):
        capture_plans(DataFrameWriter, name, lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "first", lambda df: df)
    JOBS["recommend_products"](spark, tiny_dir)
    join_keys = re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(.*)\]", "".join(plans)
    )
    # Only the cluster seed products and the list of large clusters may be broadcast.
    assert [re.sub(r"#\w+", "", key) for key in join_keys] in (
        ["product_id"],
        ["product_id", "group"],
    )


def fixed_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle on order_id that AQE cannot coalesce."""
    return list(
        map(int, re.findall(r"\(order_id#.*, (\d+)\), REPARTITION_BY_NUM", plan))
    )


def test_sales_partition_count_scales_with_line_count(
    spark, tiny_dir, plan_of, monkeypatch
):
    shop = Shop(spark, tiny_dir)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50)
    num_partitions = shop.read(ORDER_ITEMS).count() // 50 + 1
    assert fixed_shuffle_partition_counts(plan_of(paid_sales(shop))) == [
        num_partitions,
        num_partitions,
    ]


def test_monthly_revenue_aggregates_orders_without_extra_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(JOBS["category_revenue_by_month"](spark, tiny_dir))
    assert len(fixed_shuffle_partition_counts(plan)) == 2
    assert not re.search(r"hashpartitioning\(month_start#.*order_id#", plan)


def test_monthly_revenue_avoids_sorts_and_scales_buyer_partitions_with_line_count(
    spark, shop, plan_of, many_partitions, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    for i in range(1, 41):
        shop.order(i * 1_000, i % 3, payment_status="paid")
        shop.line(i * 1_000, 1)
    report_df = JOBS["category_revenue_by_month"](spark, shop.write())
    plan = plan_of(report_df)
    buyer_shuffles = re.findall(
        r"hashpartitioning\(.*customer_id#.*, (\d+)\), (\w+)", plan
    )
    assert buyer_shuffles == [("21", "REPARTITION_BY_NUM")] * 2 and "Sort" not in plan
    assert report_df.select("orders_count", "buyers_count").collect() == [(40, 3)] * 2


def test_exact_statistics_do_not_expand_rows_per_column(spark, shop, plan_of):
    for order_id in range(1, 7):
        shop.order(order_id, order_id % 2)
    statistics_df = compute_exact_statistics(Shop(spark, shop.write()))
    assert "Expand" not in plan_of(statistics_df)
    assert ("shop_orders", "customer_id", 6, 0, 2) in statistics_df.collect()


def test_postings_partition_count_scales_with_text_length(
    spark, shop, plan_of, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    shop.product(1, description="oak " * 300)
    plan = plan_of(build_product_postings(Shop(spark, shop.write()).read(PRODUCTS)))
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert int(num_partitions) > 30


def test_batch_key_range_is_pushed_down_to_history_scan(spark, tiny_dir, plan_of):
    history_df = (
        Shop(spark, tiny_dir)
        .read(ORDERS)
        .where(build_key_range_filter(spark.range(5, 9), "id"))
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in plan_of(history_df)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_filter",
        "customer_revenue_report",
        "orders_ready_to_pack",
        "reconcile_payments",
    ],
)
def test_sorted_copies_do_not_change_results(spark, tiny_dir, arranged_dir, name):
    assert_same_rows(JOBS[name](spark, arranged_dir), JOBS[name](spark, tiny_dir))


def test_sorted_copies_match_source_tables(spark, tiny_dir, arranged_dir):
    for layout in vars(layouts).values():
        if isinstance(layout, layouts.Layout):
            copied_rows = read_stored_rows(
                spark, arranged_dir, layout.table, *layout.source.columns
            )
            assert copied_rows == read_stored_rows(spark, tiny_dir, layout.source)
