"""Test that approximate reports match exact results within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

from cartwright.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.plans.quality.statistics import profile_tables_approx
from cartwright.plans.reports.sales import (
    QUANTILES,
    distinct_buyers_approx,
    order_value_quantiles,
)
from cartwright.sql_definitions import load_definitions
from tests.support.comparison import collect_sorted_rows, run_sql
from tests.support.shop_builder import read_export


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approximate_statistics_are_within_tolerance(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_sql(load_definitions()["profile_tables"], data_dir)
    )
    for actual, expected in zip(
        collect_sorted_rows(profile_tables_approx(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:-1] == expected[:-1]
        assert is_close(actual[-1], expected[-1])


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    totals = defaultdict(list)
    for order in read_export(data_dir, ORDERS):
        month = order["created_at"].date().replace(day=1)
        totals[month, order["payment_status"]].append(order["total_amount"])

    rows = collect_sorted_rows(order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(amounts)) for key, amounts in totals.items()
    )
    for month, status, count, *values in rows:
        sorted_totals = sorted(totals[month, status])
        for quantile, value in zip(QUANTILES.values(), values):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in sorted_totals[max(min_rank, 1) - 1 : max_rank]


def test_distinct_buyer_estimates_are_within_tolerance_for_one_and_four_week_windows(
    spark, data_dir
):
    categories = {row["id"]: row["category"] for row in read_export(data_dir, PRODUCTS)}
    paid_orders = {
        row["id"]: row
        for row in read_export(data_dir, ORDERS)
        if row["payment_status"] == "paid" and row["paid_at"]
    }
    buyers = defaultdict(list)
    for line in read_export(data_dir, ORDER_ITEMS):
        if (order := paid_orders.get(line["order_id"])) and line[
            "product_id"
        ] in categories:
            week_start = order["paid_at"].date() - timedelta(order["paid_at"].weekday())
            buyers[categories[line["product_id"]], week_start].append(
                order["customer_id"]
            )

    rows = collect_sorted_rows(distinct_buyers_approx(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(customer_ids)) for key, customer_ids in buyers.items()
    )
    for category, week_start, _, one_week_estimate, four_week_estimate in rows:
        weekly_buyers = [
            set(buyers[category, week_start - timedelta(weeks=lag)]) for lag in range(4)
        ]
        assert is_close(one_week_estimate, len(weekly_buyers[0]))
        assert is_close(four_week_estimate, len(set.union(*weekly_buyers)))
