"""Update selected customer, product and order ids, and cascade the changes to child rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import JobError
from cartwright.model.shop import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    get_child_tables,
    get_shop_table,
)
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_all
from cartwright.operators.keys import with_match_flag
from cartwright.plans.adhoc.queries import execute_query
from cartwright.plans.selections import active_ledgers
from cartwright.session import run_concurrently
from cartwright.sources.changes import TableChange, PlannedStep, merge, replace
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

CHANGED_KEYS = Table(
    "changed_keys",
    fields(
        table_name="string",
        column_name="string",
        row_id="bigint",
        old_value="bigint",
        new_value="bigint",
    ),
)
REFUSED_KEY_CHANGES = Table(
    "refused_key_changes",
    fields(table_name="string", old_id="bigint", new_id="bigint", reason="string"),
    sparse=True,
)


def change_keys(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    query: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the ``old_id`` to ``new_id`` mapping from a Spark SQL query across all tables.

    A new id must not be in use as a primary or foreign key. Rejected changes are written to
    ``refused_key_changes`` and do not block the others. Returns every changed value.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    requests = {get_shop_table(table_name): execute_query(warehouse, query)}
    return warehouse.carry_out(plan_key_changes(warehouse, requests))


def change_keys_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    offset: int = 9_000_000,
    run_id: str = "first",
) -> DataFrame:
    """Add an offset to the ids of inactive customers, digital products and cancelled orders.

    Changes are validated and reported as in ``change_keys``. The job is idempotent per ``run_id``:
    a rerun changes nothing and returns ``changed_keys`` as written by the most recent key change.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    checkpoint_key = f"change_keys_cascade:{run_id}"
    conditions = {
        CUSTOMERS: ~F.col("is_active"),
        PRODUCTS: F.col("category") == "digital",
        ORDERS: F.col("status") == "cancelled",
    }
    if checkpoint_key not in warehouse.release.marks:
        id_columns = F.col("id").alias("old_id"), F.try_add("id", F.lit(offset)).alias(
            "new_id"
        )
        requests = {
            table: warehouse.read(table).filter(conditions[table]).select(*id_columns)
            for table in conditions
        }
        warehouse.publish(
            plan_key_changes(warehouse, requests).changes, {checkpoint_key: 1}
        )
    return warehouse.read(CHANGED_KEYS)


def plan_key_changes(shop: Shop, requests: Mapping[Table, DataFrame]) -> PlannedStep:
    """Plan key updates from ``old_id``/``new_id`` pairs per table; the result is the change log."""
    if leaf_tables := [table.name for table in requests if not get_child_tables(table)]:
        raise JobError(
            f"Only the ids of parent tables can be changed, not of {leaf_tables[0]}"
        )
    validated_dfs = run_concurrently(
        shop.spark,
        lambda table: _validate_key_changes(shop, table, requests[table]),
        requests,
    )
    accepted = {
        table: df.filter(F.isnull("reason")).select("old_id", "new_id")
        for table, df in zip(requests, validated_dfs)
    }
    tables = [
        table
        for table in (*SHOP_TABLES, *active_ledgers(shop))
        if _get_id_maps(table, accepted)
    ]
    affected_dfs = run_concurrently(
        shop.spark, lambda table: _get_affected_rows(shop, table, accepted), tables
    )
    change_log = union_all(
        _build_change_log(table, df, column)
        for table, df in zip(tables, affected_dfs)
        if table in SHOP_TABLES
        for column in _get_id_maps(table, accepted)
    )
    rejected = union_all(validated_dfs).filter(F.isnotnull("reason"))
    audit_changes = [
        replace(CHANGED_KEYS, change_log),
        replace(REFUSED_KEY_CHANGES, rejected),
    ]
    return PlannedStep(
        change_log, [*map(_plan_rekey, tables, affected_dfs), *audit_changes]
    )


def _validate_key_changes(shop: Shop, table: Table, requests: DataFrame) -> DataFrame:
    """Deduplicate the requests and add the first applicable rejection ``reason``, null if valid."""
    id_columns = (
        F.col(name).try_cast("bigint").alias(name) for name in ("old_id", "new_id")
    )
    flagged = requests = materialize(requests.select(*id_columns).distinct())
    existing_ids = shop.read(table).select("id")
    referenced_ids = union_all(
        shop.read(child).select(F.col(fk.column).alias("id"))
        for child, fk in get_child_tables(table)
    )

    def find_duplicates(column: str) -> DataFrame:
        return (
            requests.groupBy(column).count().filter(F.col("count") > 1).select(column)
        )

    for flag, column, values in (
        ("is_stored", "old_id", existing_ids),
        ("asks_twice", "old_id", find_duplicates("old_id")),
        ("is_in_use", "new_id", existing_ids),
        ("is_named", "new_id", referenced_ids.distinct()),
        ("has_rival", "new_id", find_duplicates("new_id")),
    ):
        flagged = with_match_flag(flagged, flag, column, values)
    reason = (
        F.when(~F.col("is_stored"), "not_stored")
        .when(F.isnull("new_id"), "id_out_of_range")
        .when(F.col("is_in_use"), "id_in_use")
        .when(F.col("is_named"), "id_named_by_orphan")
        .when(F.col("asks_twice") | F.col("has_rival"), "ambiguous")
    )
    return materialize(
        flagged.withColumns({"table_name": F.lit(table.name), "reason": reason})
    )


def _get_id_maps(
    table: Table, accepted: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Return the old-to-new id map for each of the table's key columns that may change."""
    source_tables = {"id": table} | {fk.column: fk.parent for fk in table.foreign_keys}
    return {
        column: accepted[source]
        for column, source in source_tables.items()
        if source in accepted
    }


def _get_affected_rows(
    shop: Shop, table: Table, accepted: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the affected rows with their original values, and the new key values in ``after``."""
    df, id_maps = shop.read(table), _get_id_maps(table, accepted)
    # Skip empty maps: Spark would only drop the join after its shuffle, leaving a skewed key unsplit.
    non_empty_maps = {
        column: id_map for column, id_map in id_maps.items() if not id_map.isEmpty()
    }
    matched_dfs = (
        df.join(non_empty_maps[name].toDF(name, "new_id"), name, "left_semi")
        for name in non_empty_maps
    )
    df = union_all([df.limit(0), *matched_dfs]).dropDuplicates(list(table.key))
    df = materialize(df.select(*table.field_names, F.struct(*id_maps).alias("after")))
    for column, id_map in non_empty_maps.items():
        after = F.col("after").withField(column, F.coalesce("new_id", column))
        joined = df.join(id_map.toDF(column, "new_id"), column, "left")
        df = materialize(joined.select(*table.field_names, after.alias("after")))
    return df


def _build_change_log(table: Table, moved: DataFrame, column: str) -> DataFrame:
    new_value = F.col("after")[column]
    changed = moved.filter(F.col(column) != new_value)
    log_entries = changed.select(
        F.lit(table.name), F.lit(column), "id", column, new_value
    )
    return log_entries.toDF(*CHANGED_KEYS.columns)


def _plan_rekey(table: Table, moved: DataFrame) -> TableChange:
    """Plan a merge that upserts the updated rows and deletes old rows whose primary key changed."""
    new_values = {
        name: F.col("after")[name] for name in moved.schema["after"].dataType.names
    }
    new_key = F.array(*(new_values.get(name, F.col(name)) for name in table.key))
    deletes = moved.filter(new_key != F.array(*table.key)).withColumn(
        "is_old", F.lit(True)
    )
    upserts = moved.withColumns(new_values | {"is_old": F.lit(False)})
    return merge(table, upserts.unionByName(deletes), remove_if=F.col("is_old"))
