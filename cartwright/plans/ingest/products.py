"""Load and upsert raw product batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.labels import split_comma_list
from cartwright.functions.money import PRICE_TYPE
from cartwright.functions.text import fold
from cartwright.functions.times import resolve_batch_time
from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import PRODUCTS
from cartwright.operators.allocation import refused_requests
from cartwright.operators.keys import with_match_flag, with_new_ids
from cartwright.plans.ingest.admission import (
    deduplicate_and_assign_ids,
    null_unless_loaded,
    is_loaded,
    with_validation_outcome,
    quarantine,
)
from cartwright.sources.changes import PlannedStep, append, merge
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse


def load_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append the valid ``product_intake`` rows whose SKU is not already in use.

    Returns each row's outcome, with the new id and the typed values for loaded rows. Rejected rows
    are quarantined. Duplicate prices are allowed until ``enforce_unique_price`` has run. Reloading
    a batch adds no products.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(plan_product_load(warehouse, resolve_batch_time(now)))


def plan_product_load(
    shop: Shop, now: datetime, unique_price: bool = False
) -> PlannedStep:
    """Build the report and table changes for ``load_products``."""
    if unique_price or shop.enforces_unique(PRODUCTS, "price"):
        resolved = _deduplicate_by_sku_and_price(
            _validate_batch(shop), shop.read(PRODUCTS)
        )
    else:
        resolved = deduplicate_and_assign_ids(
            _validate_batch(shop), PRODUCT_INTAKE, PRODUCTS, shop.read(PRODUCTS)
        )
    products = PRODUCTS.with_derived(
        PRODUCTS.with_defaults(_normalize_batch(resolved), now)
    )
    report_columns = null_unless_loaded(
        sku=F.col("sku"),
        category=F.col("category"),
        tags=split_comma_list(F.col("tags")),
        price=F.col("price"),
        color=F.col("color"),
    )
    return PlannedStep(
        products.select("row_id", "outcome", "id", *report_columns),
        [
            append(PRODUCTS, products.filter(is_loaded())),
            quarantine(PRODUCT_INTAKE, resolved.filter(~is_loaded())),
        ],
    )


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert ``product_intake`` into the catalogue by SKU, using the latest valid row per SKU.

    An existing product keeps its id, stored SKU spelling and creation time. Returns the full
    catalogue after the upsert, with each product marked ``inserted``, ``updated`` or ``kept``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    existing = warehouse.read(PRODUCTS)
    validated = materialize(_validate_batch(warehouse))
    is_valid = F.col("outcome").isNull()

    sku_key = fold(F.col("sku")).alias("sku_key")
    latest_row_ids = (
        validated.filter(is_valid).groupBy(sku_key).agg(F.max("row_id").alias("row_id"))
    )
    existing_keys = existing.select(sku_key, "id", "sku", "created_at")
    upsert_keys = materialize(
        latest_row_ids.join(existing_keys, "sku_key", "left").drop("sku_key")
    )
    update_keys = upsert_keys.filter(F.col("id").isNotNull())
    insert_keys = with_new_ids(
        upsert_keys.filter(F.col("id").isNull()).select("row_id"), ["row_id"], existing
    )

    normalized = _normalize_batch(validated)
    updated = normalized.drop("sku").join(update_keys, "row_id")
    inserted = PRODUCTS.with_defaults(
        normalized.join(insert_keys, "row_id"), resolve_batch_time(now)
    )
    warehouse.publish(
        [
            merge(PRODUCTS, updated.unionByName(inserted)),
            quarantine(PRODUCT_INTAKE, validated.filter(~is_valid)),
        ]
    )

    outcomes = update_keys.select("id", F.lit("updated").alias("outcome")).unionByName(
        insert_keys.select("id", F.lit("inserted").alias("outcome"))
    )
    return (
        warehouse.read(PRODUCTS)
        .select("id", "sku", "title", "category", "price", "stock_quantity")
        .join(outcomes, "id", "left")
        .fillna({"outcome": "kept"})
    )


def _deduplicate_by_sku_and_price(
    validated: DataFrame, existing: DataFrame
) -> DataFrame:
    """Resolve pending outcomes as if inserting row by row, so a rejected row reserves no key.

    Modelled as an allocation: each row requests a SKU and a price, and each unused value has a
    stock of one.
    """
    key_columns = {
        "sku_key": F.concat(F.lit("sku "), fold(F.col("sku"))),
        "price_key": F.concat(
            F.lit("price "), F.col("price").try_cast(PRICE_TYPE).cast("string")
        ),
    }
    validated = materialize(validated)
    valid_rows = (
        validated.filter(F.isnull("outcome"))
        .withColumns(key_columns)
        .select("row_id", *key_columns)
    )
    # Materialize first, because Spark only splits a skewed key in a join of two plain inputs.
    skus, prices = (
        materialize(existing.select(key_columns[name].alias(name)).distinct())
        for name in key_columns
    )
    valid_rows = materialize(
        with_match_flag(valid_rows, "sku_is_stored", "sku_key", skus)
    )
    candidates = materialize(
        valid_rows.filter("NOT sku_is_stored").join(prices, "price_key", "left_anti")
    )
    requests = candidates.selectExpr(
        "row_id AS request_id",
        "explode(array(sku_key, price_key)) AS product_id",
        "1L AS quantity",
        "1L AS stock",
    )
    deduplicated = candidates.join(
        refused_requests(requests).toDF("row_id"), "row_id", "left_anti"
    )
    loaded = with_new_ids(deduplicated, ["row_id"], existing)

    loaded_skus = loaded.select("sku_key", "id", F.col("row_id").alias("holder"))
    is_loaded_row = F.col("holder") == F.col("row_id")
    is_duplicate_sku = F.col("sku_is_stored") | (F.col("holder") < F.col("row_id"))
    dedup_outcome = F.when(is_loaded_row, "loaded").when(
        is_duplicate_sku, "duplicate_sku"
    )
    outcomes = valid_rows.join(loaded_skus, "sku_key", "left").select(
        "row_id",
        F.when(is_loaded_row, F.col("id")).alias("id"),
        dedup_outcome.otherwise("duplicate_price").alias("verdict"),
    )
    resolved = validated.join(materialize(outcomes), "row_id", "left")
    return resolved.withColumn("outcome", F.coalesce("outcome", "verdict"))


def _validate_batch(shop: Shop) -> DataFrame:
    return with_validation_outcome(
        shop.read(PRODUCT_INTAKE), PRODUCT_INTAKE.first_violation()
    )


def _normalize_batch(batch: DataFrame) -> DataFrame:
    return PRODUCTS.with_stored_spelling(batch).withColumn(
        "price", F.col("price").try_cast(PRICE_TYPE)
    )
