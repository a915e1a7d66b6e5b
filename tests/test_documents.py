"""Test that exports round-trip the stored data and conditional JSON writes are idempotent."""

import json
from ipaddress import ip_address
from pathlib import Path

import pyarrow.parquet as pq

from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS
from cartwright.plans.documents import census, exports, upkeep
from cartwright.sources.warehouse import Shop
from tests.support.comparison import collect_sorted_rows, read_stored_rows
from tests.support.shop_builder import NOON, read_export


def test_event_log_export_round_trips(spark, data_dir):
    events = sorted(read_export(data_dir, ORDER_EVENTS), key=lambda event: event["id"])
    exported = collect_sorted_rows(exports.export_event_log(spark, data_dir))
    for event, (event_id, event_type, address, payload) in zip(
        events, exported, strict=True
    ):
        assert (event_id, event_type) == (event["id"], event["event_type"])
        if len(event["source_ip"] or b"") in (4, 16):
            assert ip_address(address).packed == event["source_ip"]
        else:
            assert address is None
        document = json.loads(event["payload"])
        assert json.loads(payload) == document
        assert payload.count("\n") == json.dumps(document, indent=2).count("\n")


def test_event_log_export_is_sorted_by_id_across_files(
    spark, sample_dir, out_dir, many_partitions
):
    exports.export_event_log(spark, sample_dir, out_dir)
    files = sorted(Path(out_dir, exports.EVENT_LOG_EXPORT.name).rglob("*.parquet"))
    ids = [
        event_id
        for file in files
        for event_id in pq.ParquetFile(file).read(["id"])["id"].to_pylist()
    ]
    assert len(files) > 1
    assert ids == sorted(ids)


def test_order_documents_are_written_as_json_lines(spark, shop, out_dir):
    shop.customer(1, full_name="Two\nLines")
    shop.order(1)
    shop.order(2, customer_id=9)
    documents = collect_sorted_rows(
        exports.export_order_documents(spark, shop.write(), out_dir)
    )
    files = Path(out_dir, exports.ORDER_DOCUMENTS.name).rglob("*.txt")
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    assert sorted(lines) == [document for _, document in documents]


def test_mark_orders_checked_marks_selected_orders_once(spark, shop, out_dir):
    shop.order(1)
    shop.order(2)
    data_dir = shop.write()
    for order_numbers, expected_count in (
        (["o-2"], 1),
        (["o-2"], 0),
        (None, 1),
        (None, 0),
    ):
        assert (
            upkeep.mark_orders_checked(
                spark, data_dir, out_dir, order_numbers, NOON
            ).count()
            == expected_count
        )
    source_ip = bytes([10, 10, 0, 5])
    events = read_stored_rows(
        spark, out_dir, ORDER_EVENTS, "id", "order_id", "source_ip", "created_at"
    )
    assert events == [(1, 2, source_ip, NOON), (2, 1, source_ip, NOON)]


def test_add_favorite_category_updates_only_selected_customers_once(
    spark, shop, out_dir
):
    preferences = '{"favorite_categories": ["home"], "limits": {"max": 1.50}}'
    shop.customer(1, preferences=preferences)
    shop.customer(2, preferences=preferences)
    data_dir = shop.write()
    for _ in range(2):
        upkeep.add_favorite_category(
            spark, data_dir, out_dir, "food", emails=["C2@shop.test"]
        )
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "id", "preferences") == [
        (1, preferences),
        (2, '{"favorite_categories":["home","food"],"limits":{"max":1.5}}'),
    ]


def test_json_maintenance_is_idempotent_after_crash(
    spark, awkward_dir, out_dir, crashing
):
    baseline_counts = dict(
        collect_sorted_rows(upkeep.run_json_maintenance(spark, awkward_dir))
    )
    with crashing(nth=2):
        upkeep.run_json_maintenance(spark, awkward_dir, out_dir)
    rerun_counts = dict(
        collect_sorted_rows(upkeep.run_json_maintenance(spark, awkward_dir, out_dir))
    )

    assert rerun_counts == baseline_counts | {"events_added": 0, "customers_updated": 0}
    published = Shop(spark, out_dir).published_tables()
    for name in rerun_counts.keys() - {"events_added", "customers_updated"}:
        assert (
            len(read_stored_rows(spark, out_dir, published[name]))
            == rerun_counts[name]
            > 0
        )


def test_json_profiling_skips_malformed_documents(spark, shop):
    shop.event(1, payload='{"a": 1}')
    # Synthetic example of a truncated payload.
    shop.event(1, payload='{"a": ')
    field_counts = collect_sorted_rows(census.json_member_census(spark, shop.write()))
    assert field_counts == [(ORDER_EVENTS.name, "$.a", "NUMBER", 1, 1)]


def test_json_profiling_handles_arbitrary_keys_and_deep_nesting(spark, shop):
    shop.event(1, payload='{"\\ud83d": 1, "n1": "x", "n1": [-2.5e3, "\\"3", true]}')
    shop.customer(1, preferences='{"a": ' * 1_200 + "null" + "}" * 1_200)
    field_counts = [
        row[1:]
        for row in collect_sorted_rows(census.json_member_census(spark, shop.write()))
    ]
    assert field_counts[1_199:] == [
        ("$" + ".a" * 1_200, "NULL", 1, 1),
        ("$.\\ud83d", "NUMBER", 1, 1),
        ("$.n1", "ARRAY", 1, 1),
        *(
            ("$.n1[*]", json_type, 1, 1)
            for json_type in ("BOOLEAN", "NUMBER", "STRING")
        ),
    ]
