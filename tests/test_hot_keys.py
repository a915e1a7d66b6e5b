"""Test skew handling: no task receives all rows of a hot key covering a third of a table.

The jobs run in a separate process, in a session configured to simulate large inputs: automatic
broadcast joins are disabled and partitions are split at a few kilobytes. The number of shuffle
records read by each task is then parsed from the Spark event log.
"""

import json
import random
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import timedelta
from multiprocessing import get_context
from pathlib import Path

import pytest

from cartwright.jobs import discover_jobs
from cartwright.operators import allocation, running
from cartwright.operators.cooccurrence import find_top_partners
from cartwright.session import build_session, run_concurrently
from tests.support.jvm import FAST_STARTUP_JVM_OPTIONS
from tests.support.shop_builder import NOON, ShopBuilder, basket

ROWS = 18_000
HOT_ROWS = ROWS // 3

CHAINS, CHAIN_LENGTH = 200, 60
LARGE_BASKETS, BASKET_SIZE = 20, 1_500

JOB_NAMES = (
    "accrue_loyalty",
    "allocate_stock",
    "audit_foreign_keys",
    "audit_unique_keys",
    "catalog_page_index",
    "category_revenue_by_month",
    "change_keys_cascade",
    "customer_cohort_retention",
    "customer_order_history",
    "customer_revenue_report",
    "delivery_hour_load",
    "enforce_unique_price",
    "event_traffic_by_network",
    "export_order_documents",
    "frequent_product_sets",
    "linked_customer_groups",
    "load_customers",
    "load_order_events",
    "match_imported_users",
    "order_event_transitions",
    "orders_with_customer",
    "orders_with_events",
    "place_orders",
    "products_bought_together",
    "profile_lookup_keys",
    "purge_cancelled_orders",
    "rebuild_shop_tables",
    "renumber_keys_cascade",
    "separate_equal_prices",
    "stream_order_state",
    "stream_paid_to_shipped",
    "top_product_per_customer",
    "upsert_products",
    "write_lookup_tables",
)

DELIVERY_FIELDS = {
    "delivery_date": NOON.date(),
    "delivery_time_from": "09:00:00",
    "delivery_time_to": "11:00:00",
}
ORDER_VARIANTS = (
    {"status": "cancelled"},
    DELIVERY_FIELDS,
    {"status": "new", "payment_status": "waiting"},
    DELIVERY_FIELDS,
    DELIVERY_FIELDS,
)

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.files.openCostInBytes": "1k",
}


def build_skewed_shop(data_dir: Path) -> str:
    """Write tables where one value of each key and grouping column covers a third of the rows.

    The most requested product has stock for only half of its requests.
    """
    shop = ShopBuilder(data_dir)
    rng = random.Random(1)
    for key in range(1, ROWS + 1):
        skewed_key = 1 if key % 3 == 0 else key
        created_at = NOON + timedelta(seconds=rng.randrange(10**6))
        event_type = rng.choice(("created", "paid", "shipped"))
        shop.customer(key, phone=str(skewed_key))
        shop.customer_intake(key, email=f"new{skewed_key}@shop.test")
        stock = {"stock_quantity": HOT_ROWS // 2}
        shop.product(key, title=f"Mechanical m{key}", price=1_000 + skewed_key, **stock)
        shop.product_intake(key, sku=f"p{skewed_key}" if key % 3 < 2 else f"n{key}")
        shop.order(
            key,
            skewed_key,
            created_at=created_at,
            **ORDER_VARIANTS[key % len(ORDER_VARIANTS)],
        )
        shop.order_intake(key, skewed_key, order_number=f"N-{skewed_key}")
        shop.line(skewed_key, 1 if key % 3 == 1 else key)
        shop.event(
            skewed_key,
            event_type,
            created_at=created_at,
            source_ip=skewed_key.to_bytes(4),
        )
        shop.request(key, basket((skewed_key, 1)), skewed_key)
        if key % 3 == 1:
            shop.message(0)
        else:
            shop.message(key, skewed_key, event_type, created_at=created_at)
    shop.csv_file(
        "users.csv", *(f"c{n if n % 3 else 1}@shop.test,Oslo" for n in range(ROWS))
    )
    shop.search(1, "mechanical")
    return shop.write(row_group_size=ROWS // 16)


def serve_chains(spark, _):
    """Allocate stock for independent chains where adjacent requests compete for a single unit."""
    requests_df = spark.range(CHAINS * CHAIN_LENGTH).selectExpr(
        "id", f"id + id DIV {CHAIN_LENGTH} AS p"
    )
    claims_df = requests_df.selectExpr("id", "explode(array(p, p + 1))", "1L", "1L")
    refused_df = allocation.refused_requests(claims_df.toDF(*allocation.CLAIM_COLUMNS))
    assert sorted(refused_df.collect()) == [
        (request_id,) for request_id in range(1, CHAINS * CHAIN_LENGTH, 2)
    ]
    return refused_df


def pair_large_baskets(spark, _):
    """Find the top co-occurring items in large baskets.

    Each basket holds a different half of the items, so few items have the same set of baskets.
    """
    sampled_df = spark.range(2 * BASKET_SIZE * LARGE_BASKETS).filter("xxhash64(id) > 0")
    basket_items_df = sampled_df.selectExpr(
        f"id % {LARGE_BASKETS} AS basket", f"id DIV {LARGE_BASKETS} AS item"
    )
    return find_top_partners(basket_items_df, count=5, min_together=2)


def run_jobs(data_dir: str, scratch: Path) -> None:
    (scratch / "events").mkdir()
    session_conf = {
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(scratch / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    spark = build_session("local[8]", LARGE_SCALE_SETTINGS | session_conf)
    running.MAX_WINDOW_ROWS = allocation.REPLAY_LIMIT = HOT_ROWS // 10
    jobs = discover_jobs() | {"chains": serve_chains, "baskets": pair_large_baskets}

    def run_job(name):
        spark.sparkContext.setLocalProperty("job_name", name)
        jobs[name](spark, data_dir).write.format("noop").mode("overwrite").save()

    run_concurrently(spark, run_job, ["chains", "baskets", *JOB_NAMES])
    spark.stop()


@pytest.fixture(scope="module")
def rows_read_by_tasks(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("hot_keys")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_jobs, build_skewed_shop(scratch / "exports"), scratch).result()

    (event_log,) = (scratch / "events").glob("local-*")
    job_by_stage, rows_read = {}, defaultdict(list)
    with event_log.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "job_name"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                row_count = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                rows_read[job_by_stage[event["Stage ID"]]].append(row_count)
    return rows_read


@pytest.mark.parametrize("name", JOB_NAMES)
def test_hot_key_is_split_or_aggregated_before_shuffle(rows_read_by_tasks, name):
    assert 0 < max(rows_read_by_tasks[name]) < HOT_ROWS / 2


def test_independent_request_chains_are_processed_in_parallel(rows_read_by_tasks):
    assert max(rows_read_by_tasks["chains"]) < 2 * CHAINS * CHAIN_LENGTH / 8


def test_item_pairs_from_large_baskets_are_not_shuffled(rows_read_by_tasks):
    assert sum(rows_read_by_tasks["baskets"]) < LARGE_BASKETS * BASKET_SIZE**2 / 100
