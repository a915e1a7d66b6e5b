"""Tests for atomic table publishing and snapshot isolation for readers."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartwright.errors import JobError
from cartwright.model.shop import CUSTOMERS, PRODUCTS, SHOP_TABLES
from cartwright.model.table import Table, fields
from cartwright.operators.adjustments import increment_column
from cartwright.plans.ingest.rebuild import rebuild_shop_tables
from cartwright.plans.maintenance.storage import (
    compact_tables,
    export_shop_tables,
    list_unused_parts,
)
from cartwright.session import apply_job_settings
from cartwright.sources import warehouse as warehouse_module
from cartwright.sources.changes import append, delete, merge, replace, update
from cartwright.sources.scratch import materialize, scratch_scope, get_scratch_root
from cartwright.sources.warehouse import Shop, Warehouse
from tests.support.comparison import (
    create_int_df,
    collect_sorted_rows,
    read_stored_rows,
)

LEFT = Table("left_side", fields(id="bigint", value="bigint"), key=("id",))
RIGHT = Table("right_side", LEFT.fields, key=("id",))
SUMMARY = Table("summary", LEFT.fields, built_from=(LEFT, PRODUCTS))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_int_df(spark, rows, "id", "value")


@pytest.fixture
def warehouse(spark, awkward_dir, out_dir):
    return Warehouse(spark, awkward_dir, out_dir)


def test_appends_and_merges_survive_update_compaction(
    spark, warehouse, out_dir, pairs, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_UPDATE_PARTS", 2)
    expected = {}
    for step in range(1, 6):
        warehouse.publish([append(LEFT, pairs((step, 0)))])
        warehouse.publish([merge(LEFT, pairs((step // 2, step), (-1, step)))])
        expected |= {step: 0, step // 2: step, -1: step}
        assert read_stored_rows(spark, out_dir, LEFT) == sorted(expected.items())


def test_small_merges_do_not_rewrite_base_parts(spark, warehouse, out_dir, pairs):
    warehouse.store(LEFT, pairs(*((key, 0) for key in range(30))))
    base_parts = warehouse.release.tables[LEFT.name].parts
    for key in range(20):
        warehouse.publish([merge(LEFT, pairs((key, 1)))])
        published = warehouse.release.tables[LEFT.name]
        assert published.parts == base_parts and len(published.updates) <= 8
    assert read_stored_rows(spark, out_dir, LEFT) == [
        (key, int(key < 20)) for key in range(30)
    ]


def test_update_writes_full_table_once_then_only_changed_rows(
    spark, shop, out_dir, pairs
):
    for key in (1, 2, 3):
        shop.customer(key)
    warehouse = Warehouse(spark, shop.write(), out_dir)
    for _ in range(2):
        updated_df = increment_column(
            warehouse.read(CUSTOMERS), "loyalty_points", pairs((2, 5), (2, 1))
        )
        warehouse.publish([update(CUSTOMERS, updated_df)])
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "id", "loyalty_points") == [
        (1, 0),
        (2, 12),
        (3, 0),
    ]
    assert spark.read.parquet(f"{out_dir}/{CUSTOMERS.name}").count() == 3 + 1


@pytest.mark.parametrize("max_updated_rows", [100, 1])
def test_change_sequence_matches_dict_reference_model(
    spark, warehouse, out_dir, pairs, monkeypatch, max_updated_rows
):
    monkeypatch.setattr(warehouse_module, "MAX_UPDATE_PARTS", 3)
    monkeypatch.setattr(warehouse_module, "MAX_UPDATED_ROWS", max_updated_rows)
    rng, expected = random.Random(1), {}
    for step, operation in enumerate(
        ["append", "delete", "append", "merge", "update"] * 2
    ):
        key_a, key_b = rng.sample(range(5), 2)
        if operation == "append":
            new_rows = {key: step for key in range(5) if key not in expected}
            change, expected = (
                append(LEFT, pairs(*new_rows.items())),
                expected | new_rows,
            )
        elif operation == "delete":
            change = delete(
                LEFT, warehouse.read(LEFT), F.col("id").isin(key_a, key_b, None)
            )
            expected = {
                key: value
                for key, value in expected.items()
                if key not in (key_a, key_b)
            }
        elif operation == "merge":
            change = merge(
                LEFT, pairs((key_a, step), (key_b, -1)), remove_if=F.col("value") < 0
            )
            expected = {
                key: value for key, value in expected.items() if key != key_b
            } | {key_a: step}
        else:
            change = update(
                LEFT,
                increment_column(warehouse.read(LEFT), "value", pairs((key_a, 50))),
            )
            expected = {
                key: value + 50 * (key == key_a) for key, value in expected.items()
            }
        warehouse.publish([change])
        assert read_stored_rows(spark, out_dir, LEFT) == sorted(expected.items())


def test_failed_write_publishes_no_tables(spark, warehouse, out_dir, pairs):
    warehouse.publish([replace(LEFT, pairs((1, 1)))])
    failing_df = spark.range(1).withColumn(
        "value", F.raise_error(F.lit("simulated failure"))
    )
    with pytest.raises(Exception, match="simulated failure"):
        warehouse.publish([replace(LEFT, pairs((2, 2))), replace(RIGHT, failing_df)])
    assert (
        read_stored_rows(spark, out_dir, LEFT),
        read_stored_rows(spark, out_dir, RIGHT),
    ) == ([(1, 1)], [])


def test_reader_has_snapshot_isolation(spark, warehouse, out_dir, pairs):
    warehouse.store(LEFT, pairs((1, 1)))
    reader = Shop(spark, out_dir)
    warehouse.store(LEFT, pairs((2, 2)))
    assert collect_sorted_rows(reader.read(LEFT)) == [(1, 1)]


def test_second_concurrent_writer_fails_to_commit(
    spark, warehouse, awkward_dir, out_dir, pairs
):
    Warehouse(spark, awkward_dir, out_dir).store(LEFT, pairs((1, 1)))
    with pytest.raises(FileExistsError):
        warehouse.store(LEFT, pairs((2, 2)))
    assert read_stored_rows(spark, out_dir, LEFT) == [(1, 1)]


def test_publish_rejects_multiple_changes_to_same_table(warehouse, pairs):
    with pytest.raises(ValueError, match="only once"):
        warehouse.publish([append(LEFT, pairs()), merge(LEFT, pairs())])


def test_unpublished_tables_fall_back_to_source(
    spark, warehouse, awkward_dir, out_dir, pairs
):
    warehouse.store(LEFT, pairs((1, 1)))
    Warehouse(spark, out_dir, out_dir).store(RIGHT, pairs((2, 2)))
    branch = Warehouse(spark, out_dir)
    branch.publish([append(LEFT, pairs((3, 3)))])

    assert read_stored_rows(spark, branch.path, CUSTOMERS) == read_stored_rows(
        spark, awkward_dir, CUSTOMERS
    )
    assert read_stored_rows(spark, branch.path, LEFT) == [(1, 1), (3, 3)]
    assert read_stored_rows(spark, out_dir, LEFT) == [(1, 1)]


def test_rejects_circular_warehouse_sources(spark, warehouse, out_dir, pairs):
    warehouse.store(LEFT, pairs())
    branch = Warehouse(spark, out_dir)
    branch.store(RIGHT, pairs())
    with pytest.raises(JobError, match="cannot become its source"):
        Warehouse(spark, branch.path, out_dir)


def test_staged_changes_are_visible_only_to_their_writer(
    spark, warehouse, out_dir, pairs
):
    warehouse.stage([replace(LEFT, pairs((1, 1)))])
    warehouse.stage([append(LEFT, pairs((2, 2)))])
    assert (warehouse.read(LEFT).count(), read_stored_rows(spark, out_dir, LEFT)) == (
        2,
        [],
    )
    warehouse.publish()
    assert read_stored_rows(spark, out_dir, LEFT) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("sound", [0, 1, 2])
def test_single_write_populates_table_and_quarantine(
    spark, warehouse, out_dir, pairs, sound
):
    rows = [(1, 10), (2, 20)]
    quarantine = LEFT.quarantine("broken_rule")
    flagged_df = pairs(*rows).withColumn(
        "broken_rule", F.when(F.col("id") > sound, "too_high")
    )
    warehouse.publish([replace(LEFT, flagged_df, quarantine)])
    warehouse.publish([append(LEFT, pairs((3, 30)))])
    assert read_stored_rows(spark, out_dir, LEFT) == [*rows[:sound], (3, 30)]
    assert read_stored_rows(spark, out_dir, quarantine) == [
        (*row, "too_high") for row in rows[sound:]
    ]


def test_write_only_job_preserves_existing_source(
    spark, warehouse, awkward_dir, out_dir, pairs
):
    warehouse.store(LEFT, pairs())
    Warehouse(spark, out_dir=out_dir).store(RIGHT, pairs())
    assert read_stored_rows(spark, out_dir, CUSTOMERS) == read_stored_rows(
        spark, awkward_dir, CUSTOMERS
    )


def test_derived_table_is_current_until_upstream_table_changes(
    spark, warehouse, out_dir, pairs
):
    assert not warehouse.is_current(SUMMARY)
    warehouse.publish([replace(SUMMARY, pairs()), replace(LEFT, pairs())])
    branch = Warehouse(spark, out_dir)
    for target in (branch, warehouse):
        assert target.is_current(SUMMARY)
        target.store(LEFT, pairs((1, 1)))
        assert not target.is_current(SUMMARY)


def test_new_export_dir_invalidates_derived_table(spark, warehouse, empty_dir, pairs):
    warehouse.store(SUMMARY, pairs())
    assert warehouse.is_current(SUMMARY)
    assert not Warehouse(spark, empty_dir, warehouse.path).is_current(SUMMARY)


def test_overwritten_export_invalidates_derived_table(spark, shop, out_dir, pairs):
    Warehouse(spark, shop.write(), out_dir).store(SUMMARY, pairs())
    assert Shop(spark, out_dir).is_current(SUMMARY)
    shop.product(1)
    shop.write()
    assert not Shop(spark, out_dir).is_current(SUMMARY)


def test_source_warehouse_change_invalidates_derived_table(
    spark, warehouse, out_dir, pairs
):
    warehouse.store(LEFT, pairs())
    branch = Warehouse(spark, out_dir)
    branch.store(SUMMARY, pairs())
    warehouse.store(LEFT, pairs((1, 1)))
    branch.follow_source()
    assert not branch.is_current(SUMMARY)
    assert collect_sorted_rows(branch.read(LEFT)) == [(1, 1)]


def test_compaction_preserves_rows_and_skips_unfragmented_tables(
    spark, warehouse, out_dir, pairs
):
    warehouse.publish([append(LEFT, pairs((1, 1))), append(RIGHT, pairs((9, 9)))])
    warehouse.publish([append(LEFT, pairs((2, 2)))])
    warehouse.publish([merge(LEFT, pairs((1, 5))), replace(SUMMARY, pairs())])

    assert collect_sorted_rows(compact_tables(spark, out_dir, max_parts=2)) == [
        (LEFT.name, 3)
    ]
    assert read_stored_rows(spark, out_dir, LEFT) == [(1, 5), (2, 2)]
    assert len(Shop(spark, out_dir).read(LEFT).inputFiles()) == 1
    assert Shop(spark, out_dir).is_current(SUMMARY)


def test_compaction_sorts_rows_by_key(spark, warehouse, out_dir, pairs):
    unsorted_df = pairs((3, 0), (1, 0), (2, 0))
    warehouse.publish([replace(LEFT, unsorted_df), replace(SUMMARY, unsorted_df)])
    assert collect_sorted_rows(compact_tables(spark, out_dir, max_parts=0)) == [
        (LEFT.name, 1)
    ]
    assert [row.id for row in Shop(spark, out_dir).read(LEFT).collect()] == [1, 2, 3]


def test_export_matches_published_tables_and_orphaned_parts_are_listed(
    spark, awkward_dir, out_dir, tmp_path, crashing
):
    with crashing():
        rebuild_shop_tables(spark, awkward_dir, out_dir)
    orphaned_parts = [
        (part.parent.name, f"file:{part}") for part in Path(out_dir).glob("*/part=*")
    ]
    rebuild_shop_tables(spark, awkward_dir, out_dir)
    assert (
        collect_sorted_rows(list_unused_parts(spark, out_dir))
        == sorted(orphaned_parts)
        != []
    )

    export_dir = str(tmp_path / "exports")
    counts = dict(collect_sorted_rows(export_shop_tables(spark, out_dir, export_dir)))
    for table in SHOP_TABLES:
        published = read_stored_rows(spark, out_dir, table)
        assert (read_stored_rows(spark, export_dir, table), counts[table.name]) == (
            published,
            len(published),
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(get_scratch_root(spark)).iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
    assert set(Path(get_scratch_root(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_job_settings_do_not_override_explicit_session_config(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    apply_job_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
