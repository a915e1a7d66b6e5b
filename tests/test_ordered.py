"""Tests for row numbers, running aggregates, medians and pagination against plain Python."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwright.operators import keys, paging, running
from cartwright.operators.ordered import top_n_per_key, with_row_number
from tests.support.comparison import create_int_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[10**6, 25], ids=["windows", "hot_keys"])
def window_limit(request, monkeypatch):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", request.param)


def generate_skewed_rows(null_share=0.0):
    """Return ``(key, step, value)`` rows in random order, skewed towards two hot keys."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([7, 7, 8, rng.randrange(40)]),
            step,
            None if rng.random() < null_share else rng.randint(-50, 50),
        )
        for step in range(600)
    ]
    return rng.sample(rows, len(rows))


def with_preceding_values(rows):
    """Yield each row in sorted order with the preceding non-null values for its key."""
    preceding_by_key = defaultdict(list)
    for key, step, value in sorted(rows):
        yield (key, step, value), list(preceding_by_key[key])
        if value is not None:
            preceding_by_key[key].append(value)


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = generate_skewed_rows()
    input_df = create_int_df(spark, rows, "key", "step", "value")
    numbered_df = with_row_number(input_df, ["key", "step"], start=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), start=2**40)
    ]


def test_with_row_number_handles_empty_input(spark):
    assert (
        collect_sorted_rows(with_row_number(create_int_df(spark, [], "key"), ["key"]))
        == []
    )


def test_top_n_per_key_keeps_first_n_rows(spark):
    rows = [(1, 5), (1, 3), (1, 4), (2, 9)]
    top_n_df = top_n_per_key(
        create_int_df(spark, rows, "key", "step"), ["key"], ["step"], 2
    )
    assert collect_sorted_rows(top_n_df) == [(1, 3, 1), (1, 4, 2), (2, 9, 1)]


@pytest.mark.usefixtures("window_limit")
def test_running_sum_covers_preceding_rows_per_key(spark):
    rows = generate_skewed_rows(null_share=0.3)
    input_df = create_int_df(spark, rows, "key", "step", "value")
    summed_df = running.with_running_aggregates(
        input_df, ["key"], ["step"], sum=running.sum_before(F.col("value"))
    )
    assert collect_sorted_rows(summed_df) == [
        (*row, sum(values)) for row, values in with_preceding_values(rows)
    ]


@pytest.mark.usefixtures("window_limit")
def test_last_before_forward_fills_long_null_gaps(spark):
    rows = generate_skewed_rows(null_share=0.98)
    input_df = create_int_df(spark, rows, "key", "step", "value")
    last_agg = running.last_before(F.col("value"))
    filled_df = running.with_running_aggregates(
        input_df, ["key"], ["step"], last=last_agg
    )
    expected = [
        (*row, values[-1] if values else None)
        for row, values in with_preceding_values(rows)
    ]
    assert collect_sorted_rows(filled_df) == expected


def test_global_running_max_covers_all_preceding_rows(spark):
    rows = [
        (0, step, value and value + step)
        for _, step, value in generate_skewed_rows(null_share=0.3)
    ]
    input_df = create_int_df(spark, rows, "key", "step", "value")
    max_agg = running.max_before(F.col("value"))
    expected = [
        (*row, max(values, default=None)) for row, values in with_preceding_values(rows)
    ]
    assert (
        collect_sorted_rows(
            running.with_global_running_aggregates(input_df, ["step"], highest=max_agg)
        )
        == expected
    )


@pytest.mark.usefixtures("window_limit")
def test_strings_are_concatenated_in_order_per_key(spark):
    rows = generate_skewed_rows()
    strings_by_key = defaultdict(list)
    for key, _, value in sorted(rows):
        strings_by_key[key].append(str(value))
    input_df = create_int_df(spark, rows, "key", "step", "value").selectExpr(
        "key", "step", "string(value)"
    )
    concatenated_df = running.concat_texts_per_key(
        input_df, ["key"], ["step"], "value", separator=";"
    )
    assert collect_sorted_rows(concatenated_df) == [
        (key, ";".join(strings), len(strings))
        for key, strings in strings_by_key.items()
    ]


@pytest.mark.usefixtures("window_limit")
def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [5],
        [2, 1],
        [0] * 90 + [1] * 90,
        [-(2**62), 0, 2**62, 2**62 + 1, 2**62 + 2],
        [10**15 + offset for offset in range(100)],
        [rng.randint(-(10**9), 10**8) for _ in range(301)],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    medians_df = running.lower_median(
        create_int_df(spark, rows, "key", "value"), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == list(
        enumerate(map(statistics.median_low, groups))
    )


def test_cursor_pagination_returns_all_rows_with_ties(spark):
    rows = [(key % 3, key) for key in range(20)]
    input_df = create_int_df(spark, rows, "price", "id")
    fetched_rows = []
    while page := collect_sorted_rows(
        paging.paginate_by_cursor(
            input_df, input_df.columns, fetched_rows[-1] if fetched_rows else (), 6
        )
    ):
        fetched_rows += [row[:2] for row in page]
    assert fetched_rows == sorted(rows)


@pytest.mark.parametrize("max_top_rows", [1_000, 5], ids=["shallow", "deep"])
def test_offset_pagination_returns_same_page_with_either_strategy(
    spark, monkeypatch, max_top_rows
):
    monkeypatch.setattr(paging, "MAX_TOP_ROWS", max_top_rows)
    page_df = paging.paginate_by_offset(spark.range(50), ["id"], offset=48, size=5)
    assert collect_sorted_rows(page_df) == [(48, 1), (49, 2)]


@pytest.mark.parametrize("count", [0, 3, 4, 30])
def test_filter_by_values_keeps_all_matches_for_any_value_count(
    spark, monkeypatch, count
):
    monkeypatch.setattr(keys, "MAX_LISTED_VALUES", 3)
    assert collect_sorted_rows(
        keys.filter_by_values(spark.range(99), spark.range(count))
    ) == [(value,) for value in range(count)]
