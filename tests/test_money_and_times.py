"""Tests for exact money arithmetic and for date functions that ignore the session time zone."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from cartwright.functions import times
from cartwright.functions.money import loyalty_points
from cartwright.model.shop import ORDER_ITEMS
from tests.support.comparison import evaluate, read_stored_rows

CENT = Decimal("0.01")


def test_line_totals_are_exact_to_the_cent(spark, shop):
    rng = random.Random(1)
    shop.line(1, 0, 1, "0.25", "50")
    for product_id in range(1, 2_000):
        price = rng.randrange(10**7) * CENT
        discount_percent = rng.randrange(10_001) * CENT
        shop.line(1, product_id, rng.randint(1, 65_535), price, discount_percent)

    columns = ("quantity", "unit_price", "discount_percent", "line_total")
    lines = read_stored_rows(spark, shop.write(), ORDER_ITEMS, *columns)
    assert lines[0][-1] == Decimal("0.13")
    for quantity, price, discount_percent, total in lines:
        assert total == (quantity * price * (1 - discount_percent / 100)).quantize(
            CENT, ROUND_HALF_UP
        )


def test_loyalty_awards_one_point_per_full_hundred_spent(spark):
    totals = [Decimal(text) for text in ("0.00", "99.99", "100.00", "9999999999.99")]
    assert evaluate(spark, loyalty_points, totals) == [0, 0, 1, 99_999_999]


def test_date_functions_use_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        datetime(2026, 5, 31, 23, 59, 59, 999_999, timezone.utc),
        datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, times.utc_date, timestamps) == [
        date(2026, 5, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.utc_month, timestamps) == [
        date(2026, 5, 1),
        date(1969, 12, 1),
    ]
    expected_hours = [datetime(2026, 5, 31, 23), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, times.utc_hour, timestamps) == expected_hours
    assert evaluate(spark, times.Period.month(2026, 5).contains, timestamps) == [
        True,
        False,
    ]


def test_december_period_ends_in_next_year():
    assert times.Period.month(2025, 12) == times.Period(
        datetime(2025, 12, 1), datetime(2026, 1, 1)
    )


def test_parsers_return_null_for_invalid_or_malformed_dates_and_times(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00:00",
    ]
    assert evaluate(spark, times.parse_date, date_strings) == [
        date(2024, 2, 29),
        *[None] * 4,
    ]
    time_strings = ["00:00:00", "23:59:59", "24:00:00", "9:00:00", "09:00"]
    assert evaluate(spark, times.second_of_day, time_strings) == [
        0,
        86_399,
        None,
        None,
        None,
    ]
