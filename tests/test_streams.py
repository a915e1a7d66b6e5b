"""Test that streams produce the same tables regardless of input order, batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwright.model.raw import EVENT_FEED, ORDER_REQUESTS, PRODUCT_INTAKE, RAW_TABLES
from cartwright.model.shop import CUSTOMERS, SHOP_TABLES
from cartwright.plans.ingest.events import judge_messages
from cartwright.plans.ingest.orders import load_orders_with_lines
from cartwright.plans.ingest.users import IMPORTED_USERS, IMPORTED_USERS_QUARANTINE
from cartwright.plans.ordering.placement import RECEIPTS, REJECTED_REQUESTS
from cartwright.sources.warehouse import Warehouse
from cartwright.sql_definitions import load_definitions
from cartwright.streaming import events
from cartwright.streaming.orders import LATE_REQUESTS, stream_order_requests
from cartwright.streaming.prices import stream_price_updates
from cartwright.streaming.runner import Pace
from cartwright.streaming.shipments import stream_paid_to_shipped
from cartwright.streaming.users import stream_user_files
from tests.support.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_stored_rows,
)
from tests.support.serial_shop import SequentialShopModel
from tests.support.shop_builder import arrow_schema, basket, read_export

ONE_FILE_PER_BATCH = Pace(max_files=1)


class StreamSourceFolder:
    """A shop data directory in which one raw table is a file source, fed one file at a time."""

    def __init__(self, folder, data_dir, table):
        self.data_dir, self.table = str(folder), table
        self.path = folder / table.export_name
        self.path.mkdir(parents=True)
        for static_table in {*SHOP_TABLES, *RAW_TABLES} - {table}:
            (folder / static_table.export_name).symlink_to(
                Path(data_dir, static_table.export_name)
            )

    def deliver(self, rows):
        file_index = len(list(self.path.iterdir()))
        arrow_table = pa.Table.from_pylist(rows, arrow_schema(self.table))
        pq.write_table(arrow_table, self.path / f"{file_index}.parquet")


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (events.stream_ingest_events, EVENT_FEED),
        (events.stream_hourly_event_counts, EVENT_FEED),
        (events.stream_order_state, EVENT_FEED),
        (events.stream_customer_revenue, EVENT_FEED),
        (stream_paid_to_shipped, EVENT_FEED),
        (stream_price_updates, PRODUCT_INTAKE),
    ],
)
def test_stream_matches_sql_definition_despite_reordering_duplicates_and_crashes(
    spark, sample_dir, tmp_path, out_dir, crashing, stream, table
):
    rows = read_export(sample_dir, table)
    random.Random(1).shuffle(rows)
    source = StreamSourceFolder(tmp_path / "inbox", sample_dir, table)

    source.deliver(rows[0::3])
    with crashing(committed=True):
        stream(spark, source.data_dir, out_dir, ONE_FILE_PER_BATCH)
    source.deliver(rows[1::3])
    with crashing(committed=False):
        stream(spark, source.data_dir, out_dir, ONE_FILE_PER_BATCH)
    source.deliver(rows[2::3] + rows[::7])

    result_df = stream(spark, source.data_dir, out_dir, ONE_FILE_PER_BATCH)
    assert_same_rows(
        result_df, run_sql(load_definitions()[stream.__name__], sample_dir)
    )


def test_each_message_is_logged_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, out_dir
):
    messages = read_export(awkward_dir, EVENT_FEED)
    source = StreamSourceFolder(tmp_path / "inbox", awkward_dir, EVENT_FEED)
    source.deliver(messages)
    source.deliver(messages)
    events.stream_ingest_events(spark, source.data_dir, out_dir, ONE_FILE_PER_BATCH)

    logged, quarantined = (
        read_stored_rows(spark, out_dir, table, "message_id")
        for table in (events.FEED_LOG, events.FEED_LOG_QUARANTINE)
    )
    assert logged and quarantined
    assert sorted(logged + quarantined) == sorted(
        {(message["message_id"],) for message in messages}
    )


def test_running_stream_picks_up_orders_published_upstream(
    spark, shop, tmp_path, out_dir, monkeypatch
):
    shop.customer(1)
    shop.order_intake(1, order_lines=[])
    for message_id in (1, 2):
        shop.message(message_id, order_id=1)
    source = StreamSourceFolder(tmp_path / "inbox", shop.write(), EVENT_FEED)
    upstream_dir = str(tmp_path / "source")
    for message in read_export(shop.folder, EVENT_FEED):
        source.deliver([message])
    Warehouse(spark, source.data_dir, upstream_dir).publish()

    def load_orders_then_validate(messages, orders):
        load_orders_with_lines(spark, upstream_dir, upstream_dir)
        return judge_messages(messages, orders)

    monkeypatch.setattr(events, "judge_messages", load_orders_then_validate)
    assert (
        events.stream_ingest_events(
            spark, upstream_dir, out_dir, ONE_FILE_PER_BATCH
        ).count()
        == 1
    )
    assert read_stored_rows(spark, out_dir, events.FEED_LOG_QUARANTINE, "outcome") == [
        ("orphan",)
    ]


def test_pending_requests_are_processed_by_id_regardless_of_file_order(
    spark, shop, tmp_path, out_dir
):
    shop.customer(1)
    shop.product(1, stock_quantity=1)
    for request_id in (2, 1):
        shop.request(request_id, basket((1, 1)))
    source = StreamSourceFolder(tmp_path / "inbox", shop.write(), ORDER_REQUESTS)
    for request in read_export(shop.folder, ORDER_REQUESTS):
        source.deliver([request])
    stream_order_requests(spark, source.data_dir, str(source.path), out_dir)
    assert read_stored_rows(spark, out_dir, RECEIPTS, "request_id") == [(1,)]


def test_late_arriving_request_is_reported(spark, shop, tmp_path, out_dir):
    for request_id in (1, 3, 1, 2, 4):
        shop.request(request_id, "[]")
    source = StreamSourceFolder(tmp_path / "inbox", shop.write(), ORDER_REQUESTS)
    requests = read_export(shop.folder, ORDER_REQUESTS)
    for batch in (requests[:2], requests[2:]):
        source.deliver(batch)
        stream_order_requests(spark, source.data_dir, str(source.path), out_dir)
    assert read_stored_rows(spark, out_dir, LATE_REQUESTS) == [(2, 3)]


def test_streamed_requests_match_sequential_model(
    spark, sample_dir, tmp_path, out_dir, crashing
):
    requests = sorted(
        read_export(sample_dir, ORDER_REQUESTS), key=lambda row: row["request_id"]
    )
    batch_size = len(requests) // 3
    source = StreamSourceFolder(tmp_path / "inbox", sample_dir, ORDER_REQUESTS)

    def run_stream():
        return stream_order_requests(
            spark, sample_dir, str(source.path), out_dir, ONE_FILE_PER_BATCH
        )

    source.deliver(requests[:batch_size])
    with crashing(committed=True):
        run_stream()
    source.deliver(requests[batch_size : 2 * batch_size])
    with crashing(committed=False):
        run_stream()
    source.deliver(requests[2 * batch_size :] + requests[:50])

    model = SequentialShopModel(sample_dir)
    assert collect_sorted_rows(run_stream()) == model.sales_and_stock()
    assert (
        dict(read_stored_rows(spark, out_dir, CUSTOMERS, "id", "loyalty_points"))
        == model.points
    )
    placed = read_stored_rows(spark, out_dir, RECEIPTS, "request_id")
    rejected = read_stored_rows(spark, out_dir, REJECTED_REQUESTS, "request_id")
    assert placed == [(outcome.request["request_id"],) for outcome in model.placed]
    assert sorted(placed + rejected) == sorted(
        {(row["request_id"],) for row in requests}
    )


def test_orphan_line_matching_new_order_id_is_excluded_from_sales(
    spark, shop, tmp_path
):
    shop.customer(1)
    shop.product(1)
    shop.line(1, 1, quantity=50)
    shop.request(1, basket((1, 2)))
    data_dir = shop.write()
    source = StreamSourceFolder(tmp_path / "inbox", data_dir, ORDER_REQUESTS)
    source.deliver(read_export(data_dir, ORDER_REQUESTS))
    assert collect_sorted_rows(
        stream_order_requests(spark, data_dir, str(source.path))
    ) == [(1, 1, 2, 98)]


def test_each_csv_file_is_loaded_exactly_once(spark, tmp_path, out_dir, crashing):
    input_dir = tmp_path / "watched"
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "club.csv").write_text("a,Oslo\n\n")
    with crashing(committed=True):
        stream_user_files(spark, str(input_dir), out_dir)
    (input_dir / "later" / "club.csv").write_text("a,Oslo\n")
    (input_dir / "fair.csv").write_text("b,\\N\n")

    counts = collect_sorted_rows(
        stream_user_files(spark, str(input_dir), out_dir, ONE_FILE_PER_BATCH)
    )
    assert counts == [("club", "Oslo", 2), ("fair", None, 1)]
    assert read_stored_rows(
        spark, out_dir, IMPORTED_USERS_QUARANTINE, "broken_rule"
    ) == [("line_blank",)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, out_dir):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_user_files, spark, str(input_dir), out_dir, Pace("1 second")
        )
        try:
            for count in (1, 2):
                (tmp_path / "draft").write_text("a,Oslo\n")
                (tmp_path / "draft").rename(input_dir / f"club.{count}.csv")
                deadline = time.monotonic() + 60
                while len(read_stored_rows(spark, out_dir, IMPORTED_USERS)) < count:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_sorted_rows(future.result()) == [("club", "Oslo", 2)]
