"""Test distributed stock allocation against a sequential reference implementation."""

import random

import pytest

from cartwright.operators import running
from cartwright.operators.allocation import refused_requests
from tests.support.comparison import create_int_df, collect_sorted_rows


def reference_refused_requests(baskets, stock):
    remaining, refused = dict(stock), []
    for request, basket in sorted(baskets.items()):
        if all(quantity <= remaining[product] for product, quantity in basket.items()):
            remaining |= {
                product: remaining[product] - quantity
                for product, quantity in basket.items()
            }
        else:
            refused.append(request)
    return refused


def spark_refused_requests(spark, baskets, stock, **options):
    claims = [
        (request, product, quantity, stock[product])
        for request, basket in baskets.items()
        for product, quantity in basket.items()
    ]
    claims_df = create_int_df(
        spark, claims, "request_id", "product_id", "quantity", "stock"
    )
    return [
        request
        for (request,) in collect_sorted_rows(refused_requests(claims_df, **options))
    ]


def build_contended_shop():
    """Return baskets and stock for requests competing for scarce products, mainly product 0."""
    rng = random.Random(1)
    stock = {0: 250} | {product: rng.randrange(40) for product in range(1, 40)}
    baskets = {
        request: {
            product: rng.randint(1, 4) for product in (0, *rng.sample(range(1, 40), 2))
        }
        for request in rng.sample(range(10**12), 400)
    }
    return baskets, stock


@pytest.mark.parametrize("replay_limit", [1, 100])
def test_refused_request_does_not_consume_stock(spark, replay_limit):
    baskets = {1: {1: 4, 2: 2}, 2: {1: 5}, 3: {1: 1}}
    assert spark_refused_requests(
        spark, baskets, {1: 5, 2: 1}, replay_limit=replay_limit
    ) == [1, 3]


@pytest.mark.parametrize("replay_limit", [10**6, 150])
def test_contended_allocation_matches_sequential_reference(
    spark, monkeypatch, replay_limit
):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 200)
    baskets, stock = build_contended_shop()
    expected = reference_refused_requests(baskets, stock)
    assert 50 < len(expected) < 350
    assert (
        spark_refused_requests(spark, baskets, stock, replay_limit=replay_limit)
        == expected
    )


def test_parallel_passes_resolve_independent_groups_without_replay(spark):
    rng, baskets, stock = random.Random(2), {}, {}
    for start_id in range(0, 30_000, 100):
        products = range(start_id, start_id + 4)
        stock |= {product: rng.randrange(9) for product in products}
        for request in range(start_id, start_id + 8):
            sampled_products = rng.sample(products, rng.randint(1, 3))
            baskets[request] = {
                product: rng.randint(1, 4) for product in sampled_products
            }
    expected = reference_refused_requests(baskets, stock)
    assert spark_refused_requests(spark, baskets, stock, replay_limit=1) == expected


@pytest.mark.parametrize("replay_limit", [40, 10])
def test_resolves_chain_of_dependent_requests(spark, replay_limit):
    baskets = {request: {request: 1, request + 1: 1} for request in range(60)}
    stock = dict.fromkeys(range(61), 1)
    refused = spark_refused_requests(spark, baskets, stock, replay_limit=replay_limit)
    assert refused == list(range(1, 60, 2))


def test_no_refusals_for_empty_input_or_exact_stock(spark):
    assert spark_refused_requests(spark, {}, {}) == []
    assert spark_refused_requests(spark, {1: {1: 2}, 2: {1: 3}}, {1: 5}) == []
