"""Make product prices unique, so that price alone can serve as a unique key and a cursor."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.errors import IntegrityError
from cartwright.functions.money import CENT, PRICE_TYPE
from cartwright.functions.text import fold
from cartwright.functions.times import resolve_batch_time
from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.adjustments import update_column
from cartwright.operators.ordered import with_row_number
from cartwright.operators.running import max_before, with_global_running_aggregates
from cartwright.plans.catalog.browse import PRICE_ASC_ORDER
from cartwright.plans.ingest.products import plan_product_load
from cartwright.sources.changes import TableChange, replace, update
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse, unique_key_marker

REPEATED_PRICES = Table(
    "repeated_prices", fields(price=PRICE_TYPE, products_count="bigint"), sparse=True
)
"""Duplicate prices that prevented the unique constraint from being enabled."""

_PRICE_OFFER = Table("price_offer", (PRODUCT_INTAKE["price"],))


def separate_equal_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise prices by the fewest cents needed to make them unique, and return the price changes.

    The sort order by price and id is preserved, so one increase may cascade to the next product.
    Order lines keep their original sale price. If a price would overflow its column type, the
    job fails without changing anything.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    products = warehouse.read(PRODUCTS)
    price_changes = materialize(_raise_prices_to_unique(products))
    if overflow_count := price_changes.filter(F.isnull("new_price")).count():
        raise IntegrityError(
            f"{overflow_count} products would get a price beyond {PRICE_TYPE}"
        )
    new_prices = price_changes.select("product_id", "new_price")
    warehouse.publish([update(PRODUCTS, update_column(products, "price", new_prices))])
    return price_changes


def enforce_unique_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Make existing prices unique, then load only the new products with an unused sku and price.

    Returns each ``product_intake`` row's outcome. Later loads reject duplicate prices, and any other
    write that would create one fails. If making the existing prices unique would overflow the column,
    none are changed, ``repeated_prices`` lists the duplicates, and the constraint stays disabled.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    products = warehouse.read(PRODUCTS)
    new_prices = materialize(
        _raise_prices_to_unique(products).select("product_id", "new_price")
    )
    if new_prices.filter(F.isnull("new_price")).isEmpty():
        warehouse.stage(
            [update(PRODUCTS, update_column(products, "price", new_prices))]
        )
    outcomes, changes = plan_product_load(
        warehouse, resolve_batch_time(now), unique_price=True
    )
    warehouse.stage(changes)

    price_counts = (
        warehouse.read(PRODUCTS)
        .groupBy("price")
        .agg(F.count("*").alias("products_count"))
    )
    warehouse.stage(
        [replace(REPEATED_PRICES, price_counts.filter(F.col("products_count") > 1))]
    )
    is_unique = warehouse.read(REPEATED_PRICES).isEmpty()
    warehouse.publish(
        marks={unique_key_marker(PRODUCTS, "price"): 1} if is_unique else None
    )
    return outcomes.select("row_id", "outcome", "id", "price")


def plan_price_updates(shop: Shop) -> TableChange:
    """Plan an update of each product to the latest valid ``product_intake`` price for its sku."""
    products = shop.read(PRODUCTS)
    sku_key = fold(F.col("sku")).alias("sku_key")
    valid_intake = shop.read(PRODUCT_INTAKE).filter(
        _PRICE_OFFER.first_violation().isNull()
    )
    latest_prices = valid_intake.groupBy(sku_key).agg(
        F.max_by(F.col("price").try_cast(PRICE_TYPE), "row_id")
    )
    new_prices = (
        products.select("id", sku_key).join(latest_prices, "sku_key").drop("sku_key")
    )
    return update(PRODUCTS, update_column(products, "price", new_prices))


def _raise_prices_to_unique(products: DataFrame) -> DataFrame:
    """Return the old and new price of each product that needs an increase to make prices unique.

    A product n positions after another must cost at least n cents more. After subtracting one cent
    per position from every price, the tightest lower bound is a running maximum.
    """
    price_offset = F.col("pos") * F.lit(CENT)
    numbered_df = with_row_number(products.select(*PRICE_ASC_ORDER), PRICE_ASC_ORDER)
    running_max_df = with_global_running_aggregates(
        numbered_df, ["pos"], base=max_before(F.col("price") - price_offset)
    )
    min_allowed_price = F.col("base") + price_offset
    return running_max_df.filter(F.col("price") < min_allowed_price).select(
        F.col("id").alias("product_id"),
        F.col("price").alias("old_price"),
        min_allowed_price.try_cast(PRICE_TYPE).alias("new_price"),
    )
