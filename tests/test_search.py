"""Test that the full-text index stays in sync with the catalog and is ignored when stale."""

import math

import pytest

from cartwright.plans.catalog.search import run_saved_searches, search_ranked
from cartwright.plans.catalog.search_index import (
    INDEX_SIZE,
    POSTINGS,
    TERMS,
    build_search_index,
    refresh_search_index,
)
from cartwright.plans.ingest.products import load_products
from tests.support.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    read_stored_rows,
)


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, out_dir, tmp_path):
    refresh_search_index(spark, data_dir, out_dir)
    rebuilt_dir = str(tmp_path / "rebuilt")
    build_search_index(spark, out_dir, rebuilt_dir)
    assert refresh_search_index(spark, data_dir, out_dir).isEmpty()
    for table in (POSTINGS, TERMS, INDEX_SIZE):
        assert read_stored_rows(spark, out_dir, table) == read_stored_rows(
            spark, rebuilt_dir, table
        )


@pytest.mark.parametrize("search", [search_ranked, run_saved_searches])
def test_search_results_match_with_and_without_index(spark, tiny_dir, out_dir, search):
    build_search_index(spark, tiny_dir, out_dir)
    assert_same_rows(search(spark, out_dir), search(spark, tiny_dir))


def test_refresh_writes_only_changed_postings(spark, shop, out_dir):
    shop.product(1, title="Steel kettle")
    shop.product(2, title="Steel lamp")
    shop.product_intake(1, sku="P2", title="Steel torch")
    refresh_search_index(spark, shop.write(), out_dir)
    assert spark.read.parquet(f"{out_dir}/{POSTINGS.name}").count() == 4 + 2
    assert read_stored_rows(spark, out_dir, TERMS) == [
        ("kettle", 1),
        ("steel", 2),
        ("torch", 1),
    ]
    assert collect_sorted_rows(search_ranked(spark, out_dir, "torch").select("id")) == [
        (2,)
    ]


def test_stale_index_is_not_used(spark, shop, out_dir):
    shop.product(1)
    shop.product_intake(1, title="Kettle")
    data_dir = shop.write()
    build_search_index(spark, data_dir, out_dir)
    load_products(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        search_ranked(spark, out_dir, "kettle").select("id")
    ) == [(2,)]


def test_term_in_every_product_scores_too_low_to_break_ties(spark, shop):
    shop.product(1, title="Lamp")
    shop.product(2, title="Lamp", description="A LÁMP")
    weight = math.log10(1.0001) ** 2
    result_df = search_ranked(spark, shop.write(), "the lamp lamp").select(
        "pos", "id", "score"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, pytest.approx(weight)),
        (2, 2, pytest.approx(2 * weight)),
    ]
