"""Test duplicate price resolution and the unique price constraint against row-by-row logic."""

import random
from decimal import Decimal

import pytest

from cartwright.errors import IntegrityError
from cartwright.functions.money import CENT
from cartwright.model.shop import PRODUCTS
from cartwright.plans.adhoc.edits import update_rows
from cartwright.plans.catalog.prices import (
    REPEATED_PRICES,
    enforce_unique_price,
    separate_equal_prices,
)
from cartwright.plans.ingest.products import load_products
from cartwright.sources.warehouse import Shop
from tests.support.comparison import collect_sorted_rows, read_stored_rows


@pytest.mark.usefixtures("many_partitions")
def test_colliding_prices_are_raised_one_cent_above_previous_price(
    spark, shop, out_dir
):
    rng = random.Random(1)
    prices = {
        product_id: rng.choice([500, 0, rng.randrange(2_000)]) * CENT
        for product_id in range(400)
    }
    expected, previous_price = {}, Decimal(-1)
    for product_id in sorted(prices, key=prices.get):
        shop.product(product_id, price=prices[product_id])
        expected[product_id] = previous_price = max(
            prices[product_id], previous_price + CENT
        )
    data_dir = shop.write()

    separate_equal_prices(spark, data_dir, out_dir)
    assert dict(read_stored_rows(spark, out_dir, PRODUCTS, "id", "price")) == expected
    assert separate_equal_prices(spark, data_dir, out_dir).isEmpty()


def test_price_overflow_fails_the_run(spark, shop, out_dir):
    for product_id, price in enumerate(("1", "1", "99999999.99", "99999999.99")):
        shop.product(product_id, price=price)
    with pytest.raises(IntegrityError, match="1 products"):
        separate_equal_prices(spark, shop.write(), out_dir)
    assert not Shop(spark, out_dir).published_tables()


def test_new_products_match_row_by_row_validation_and_unique_constraint_persists(
    spark, shop, out_dir
):
    shop.product(1, price=3)
    shop.product(2, price=3)
    rng, skus, prices, expected = (
        random.Random(2),
        {"p1", "p2"},
        {3, Decimal("3.01")},
        [],
    )
    for row_id in range(150):
        sku, price = f"p{rng.randrange(60)}", rng.randrange(280, 320) * CENT
        shop.product_intake(
            row_id, sku=rng.choice([sku, sku.upper()]), price=str(price).rstrip("0.")
        )
        if sku in skus or price in prices:
            expected.append(
                (
                    row_id,
                    "duplicate_sku" if sku in skus else "duplicate_price",
                    None,
                    None,
                )
            )
        else:
            skus, prices = skus | {sku}, prices | {price}
            expected.append((row_id, "loaded", len(skus), price))
    shop.product_intake(150, price="1,5")
    outcomes = collect_sorted_rows(enforce_unique_price(spark, shop.write(), out_dir))
    assert outcomes == [*expected, (150, "invalid", None, None)]

    shop.product_intake(151, price="3.01")
    enforce_unique_price(spark, shop.write(), out_dir)
    assert collect_sorted_rows(load_products(spark, out_dir, out_dir))[-1][:2] == (
        151,
        "duplicate_price",
    )
    with pytest.raises(IntegrityError, match="price would repeat"):
        update_rows(spark, out_dir, PRODUCTS.name, {"price": "3"}, "id = 2", out_dir)
    assert read_stored_rows(spark, out_dir, PRODUCTS, "price") == [
        (price,) for price in sorted(prices)
    ]


def test_price_overflow_leaves_all_duplicates_unchanged_and_reports_them(
    spark, shop, out_dir
):
    for product_id, price in enumerate(("1", "1", "99999999.99", "99999999.99")):
        shop.product(product_id, price=price)
    shop.product_intake(1, price="1.01")
    outcomes = collect_sorted_rows(enforce_unique_price(spark, shop.write(), out_dir))
    assert outcomes == [(1, "loaded", 4, Decimal("1.01"))]
    assert read_stored_rows(spark, out_dir, REPEATED_PRICES) == [
        (1, 2),
        (Decimal("99999999.99"), 2),
    ]
    assert not Shop(spark, out_dir).enforces_unique(PRODUCTS, "price")
