"""Test co-occurrence, itemsets, connected components and clustering against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from cartwright.operators.coclustering import cluster_buyers
from cartwright.operators.components import connected_components
from cartwright.operators.cooccurrence import find_top_partners
from cartwright.operators.itemsets import find_frequent_itemsets
from tests.support.comparison import create_int_df, collect_sorted_rows


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    duplicates = rows[::3]
    return create_int_df(spark, rows + duplicates, "basket", "item")


def random_baskets(sizes, items):
    rng = random.Random(1)
    return [rng.sample(range(items), size) for size in sizes]


@pytest.mark.parametrize(
    ("max_direct_basket", "min_together"), [(1_000, 2), (20, 2), (3, 1)]
)
def test_top_partners_are_exact_for_any_basket_size(
    spark, monkeypatch, max_direct_basket, min_together
):
    monkeypatch.setattr("cartwright.operators.cooccurrence.BLOCK_CLASSES", 50)
    baskets = random_baskets(
        [1, 2, 3] * 60 + [22] * 70 + [5, 9, 20, 30, 60, 150, 200, 220], items=220
    )
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(220):
        ranked = sorted(
            range(220), key=lambda partner: (-pair_counts[item, partner], partner)
        )
        top = [
            other for other in ranked[:3] if pair_counts[item, other] >= min_together
        ]
        expected += [
            (item, other, pair_counts[item, other], rank)
            for rank, other in enumerate(top, 1)
        ]

    result_df = find_top_partners(
        create_basket_items_df(spark, baskets), 3, min_together, max_direct_basket
    )
    assert collect_sorted_rows(
        result_df.select("item", "partner", "together", "pos")
    ) == sorted(expected)


def test_full_catalog_baskets_are_not_exploded_into_pairs(spark):
    num_items = 200_000
    full_baskets_df = spark.range(2 * num_items).select(
        F.col("id") % 2 + 10, F.floor(F.col("id") / 2)
    )
    basket_items_df = create_basket_items_df(spark, [[500, 900]]).union(full_baskets_df)
    result_df = find_top_partners(basket_items_df, count=2, min_together=2)
    assert result_df.count() == 2 * num_items
    partners_df = result_df.filter("item = 500").select("pos", "partner", "together")
    assert collect_sorted_rows(partners_df) == [(1, 900, 3), (2, 0, 2)]


@pytest.mark.parametrize(
    ("min_baskets", "needed", "max_direct_basket"),
    [(1, 6, 256), (9, 9, 256), (1, 6, 2)],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, min_baskets, needed, max_direct_basket
):
    baskets = random_baskets([1, 2, 3, 5, 7] * 24 + [12] * 2, items=12)
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (list(items), n, n / len(baskets)) for items, n in counts.items() if n >= needed
    ]
    assert {len(items) for items, _, _ in expected} >= {2, 3}

    basket_items_df = create_basket_items_df(spark, baskets)
    result_df = find_frequent_itemsets(
        basket_items_df, min_baskets, Fraction(1, 24), 4, max_direct_basket
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_many_varied_large_baskets_count_toward_itemset_support(spark):
    baskets = random_baskets([4] * 1_500 + [6, 7, 8] * 23, items=9)
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3)
        for subset in combinations(sorted(items), size)
    )
    min_count = sorted(counts.values())[-18]
    assert min_count > 2 * 69
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= min_count
    )
    result_df = find_frequent_itemsets(
        create_basket_items_df(spark, baskets), min_count, Fraction(0), 3, 4
    )
    assert collect_sorted_rows(result_df.drop("support")) == expected


def test_full_catalog_baskets_are_not_exploded_into_itemsets(spark):
    num_items = 50_000
    full_baskets_df = spark.range(2 * num_items).selectExpr("-1 - id % 2", "id DIV 2")
    single_item_baskets_df = spark.range(3 * num_items).selectExpr(
        "10 + id", "id DIV 3"
    )
    basket_items_df = create_basket_items_df(spark, [[5, 70, 900]] * 3 + [[5, 6]] * 2)
    result_df = find_frequent_itemsets(
        basket_items_df.union(full_baskets_df).union(single_item_baskets_df),
        5,
        Fraction(0),
        4,
    )
    expected = [([5, 70], 5), ([5, 70, 900], 5), ([5, 900], 5), ([70, 900], 5)]
    assert collect_sorted_rows(result_df.drop("support")) == expected


@pytest.mark.parametrize(
    "edges",
    [
        list(pairwise(random.Random(1).sample(range(300), 300))),
        [(999, leaf) for leaf in range(200)],
        [tuple(pair) for pair in random_baskets([2] * 150, items=300)] + [(400, 400)],
        [],
    ],
    ids=["shuffled_path", "star", "random", "none"],
)
def test_components_are_labeled_by_min_node_id(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert collect_sorted_rows(
        connected_components(create_int_df(spark, edges, "one", "other"))
    ) == sorted(expected)


def test_buyer_clusters_are_recovered_despite_item_common_to_all_buyers(spark):
    rng = random.Random(1)
    item_offsets = {buyer: 100 * (buyer % 3 + 1) for buyer in range(90)}
    purchases = {
        (buyer, item)
        for buyer, offset in item_offsets.items()
        for item in (
            0,
            *(offset + min(rng.randrange(12), rng.randrange(12)) for _ in range(8)),
        )
    }
    purchases_df = create_int_df(spark, sorted(purchases), "buyer", "item")
    assignments = collect_sorted_rows(cluster_buyers(purchases_df, groups=8, passes=3))
    assert len(assignments) == len(item_offsets)
    cluster_offset_pairs = {
        (cluster, item_offsets[buyer]) for buyer, cluster in assignments
    }
    assert len(cluster_offset_pairs) == len({cluster for _, cluster in assignments})
