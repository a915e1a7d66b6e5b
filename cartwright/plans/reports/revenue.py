"""The customer revenue report, its rewritten variant, and related reports.

*Period orders* are orders paid within the report period. Their lines in the selected categories
are *selected lines*, which are *qualifying* if the order has an accepted event in the log. Both
variants rank customers by qualifying revenue, but they are not equivalent:

====================  ==================================  ==================================
Metric                Original variant                    Rewritten variant
====================  ==================================  ==================================
Threshold mean        over all lines of period orders     over qualifying lines
Top product           among selected lines                among qualifying lines
Accepted events       once each, for all period orders    once per qualifying line
====================  ==================================  ==================================

Line and event scans are pruned to the ID range of the period orders, and only those orders' lines
are joined to products. The data is aggregated by order, then by customer, with the metrics of both
variants in one row. No join fans out, so distinct counts are not needed.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.labels import has_label
from cartwright.functions.money import TOTAL_TYPE, total
from cartwright.functions.times import Period, utc_month
from cartwright.model.shop import ACCEPTED_EVENT_TYPES, CUSTOMERS
from cartwright.model.table import Table, fields
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.keys import build_key_range_filter
from cartwright.operators.ordered import top_n, top_n_per_key
from cartwright.plans.selections import (
    read_events_by_type,
    paid_orders,
    paid_sales,
    period_sales,
    select_product_columns,
    product_id_from_rank,
    top_line_rank,
)
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop

REPORT_PERIOD = Period.month(2026, 5)


@dataclass(frozen=True)
class ReportParams:
    """Filters, customer thresholds and row limit for the revenue report."""

    period: Period = REPORT_PERIOD
    categories: tuple[str, ...] = ("electronics", "digital")
    event_types: tuple[str, ...] = ACCEPTED_EVENT_TYPES
    min_rating: int = 3
    ratio: Decimal = Decimal("0.7")
    limit: int = 10


REVENUE_REPORT = Table(
    "customer_revenue_report",
    fields(
        pos="int",
        customer_id="bigint",
        full_name="string",
        email="string",
        orders_count="bigint",
        items_count="bigint",
        revenue=TOTAL_TYPE,
        last_paid_at="timestamp",
        top_product="string",
        accepted_events_count="bigint",
    ),
)


class _ReportVariant(NamedTuple):
    """Names of the per-customer metric columns used by a report variant."""

    threshold_base: str
    top_line: str
    events: str


_ORIGINAL_VARIANT = _ReportVariant("period_spend", "top_wanted_line", "events_original")
_REWRITTEN_VARIANT = _ReportVariant(
    "revenue", "top_qualifying_line", "events_rewritten"
)


def customer_revenue_report(
    spark: SparkSession, data_dir: str, terms: ReportParams = ReportParams()
) -> DataFrame:
    """Return the top active, well-rated customers by confirmed revenue in the selected categories.

    Revenue comes from orders paid in the period that have an event of an accepted type. A
    customer's revenue must be at least ``ratio`` times the average buyer's spend in the period
    across all categories. Ties are broken by latest payment, then by lowest customer ID.
    """
    return revenue_report(Shop(spark, data_dir), terms)


def customer_revenue_report_rewritten(
    spark: SparkSession, data_dir: str, terms: ReportParams = ReportParams()
) -> DataFrame:
    """Build the report using only qualifying lines for threshold, top product and event count."""
    return revenue_report(Shop(spark, data_dir), terms, _REWRITTEN_VARIANT)


def compare_revenue_reports(
    spark: SparkSession, data_dir: str, terms: ReportParams = ReportParams()
) -> DataFrame:
    """Compare both variants' threshold results and event counts for each candidate customer."""
    shop = Shop(spark, data_dir)
    metrics = _compute_customer_metrics(shop, terms)
    return _candidate_customers(shop, metrics, terms).select(
        "customer_id",
        "revenue",
        _meets_revenue_threshold(metrics, _ORIGINAL_VARIANT, terms).alias(
            "in_original"
        ),
        _meets_revenue_threshold(metrics, _REWRITTEN_VARIANT, terms).alias(
            "in_rewritten"
        ),
        _ORIGINAL_VARIANT.events,
        _REWRITTEN_VARIANT.events,
    )


def monthly_revenue_leaders(
    spark: SparkSession, data_dir: str, terms: ReportParams = ReportParams()
) -> DataFrame:
    """Return each month's top customers with their previous month's rank, even outside the top N.

    ``terms.period`` and ``terms.ratio`` are ignored. To avoid ranking every customer, a leader's
    previous rank is computed by counting that month's customers with an equal or higher sort key.
    """
    shop = Shop(spark, data_dir)
    confirmed_ids = (
        read_events_by_type(shop, terms.event_types).select("order_id").distinct()
    )
    sales = selected_category_sales(shop, terms).join(
        confirmed_ids, "order_id", "left_semi"
    )
    sort_key = F.struct(
        "revenue", "last_paid_at", F.bitwise_not("customer_id").alias("precedence")
    )
    monthly_revenue = materialize(
        monthly_customer_revenue(sales)
        .join(_eligible_customers(shop, terms), "customer_id", "left_semi")
        .withColumn("standing", sort_key)
    )
    leaders = top_n_per_key(
        monthly_revenue, ["month_start"], [F.desc("standing")], terms.limit
    )

    # Both broadcast DataFrames have at most `limit` rows per calendar month.
    keys = ["month_start", "customer_id"]
    previous_keys = leaders.select(F.add_months("month_start", -1), "customer_id").toDF(
        *keys
    )
    previous_standings = monthly_revenue.join(F.broadcast(previous_keys), keys).select(
        *keys, F.col("standing").alias("own_standing")
    )
    previous_ranks = (
        monthly_revenue.select("month_start", "standing")
        .join(F.broadcast(previous_standings), "month_start")
        .groupBy(F.add_months("month_start", 1).alias("month_start"), "customer_id")
        .agg(
            F.count_if(F.col("standing") >= F.col("own_standing")).alias("previous_pos")
        )
    )
    return leaders.join(previous_ranks, keys, "left").select(
        *keys, F.col("pos").cast("bigint"), "orders_count", "revenue", "previous_pos"
    )


def revenue_report(
    shop: Shop, terms: ReportParams, variant: _ReportVariant = _ORIGINAL_VARIANT
) -> DataFrame:
    """Build the revenue report for the given variant."""
    metrics = _compute_customer_metrics(shop, terms)
    qualified = _candidate_customers(shop, metrics, terms).filter(
        _meets_revenue_threshold(metrics, variant, terms)
    )
    sort_order = [F.desc("revenue"), F.desc("last_paid_at"), "customer_id"]
    top_customers = top_n(qualified, sort_order, terms.limit).withColumns(
        {
            "product_id": product_id_from_rank(F.col(variant.top_line)),
            "accepted_events_count": F.col(variant.events),
        }
    )
    # Join product titles last, so the lookup covers at most `limit` rows.
    titles = select_product_columns(shop, "title").withColumnRenamed(
        "title", "top_product"
    )
    report = titles.join(F.broadcast(top_customers), "product_id")
    return REVENUE_REPORT.conform(report).orderBy("pos").limit(terms.limit)


def selected_category_sales(shop: Shop, terms: ReportParams) -> DataFrame:
    """Sum ``units`` and ``amount`` per paid order, over sales in the selected categories."""
    return (
        paid_sales(shop)
        .filter(has_label("category", *terms.categories) & F.col("paid_at").isNotNull())
        .groupBy("order_id", "customer_id", "paid_at")
        .agg(F.sum("units").alias("units"), total("revenue").alias("amount"))
    )


def monthly_customer_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``selected_category_sales`` by payment month and customer."""
    return sales.groupBy(
        utc_month(F.col("paid_at")).alias("month_start"), "customer_id"
    ).agg(
        F.count("*").alias("orders_count"),
        F.sum("units").alias("items_count"),
        total("amount").alias("revenue"),
        F.max("paid_at").alias("last_paid_at"),
    )


def compute_order_metrics(shop: Shop, terms: ReportParams) -> DataFrame:
    """Compute metrics per period order. A metric is null if no lines or events contribute to it.

    Orders, sales and events are unioned and aggregated instead of joined. This takes one shuffle,
    and partial aggregation reduces even the largest order to one row per task before it.
    """

    def when_selected(value: Column) -> Column:
        return F.when(has_label("category", *terms.categories), value)

    orders = paid_orders(shop, terms.period)
    events = read_events_by_type(shop, terms.event_types).select(
        "order_id", F.lit(1).alias("events")
    )
    return (
        union_with_missing_columns(orders, period_sales(shop, terms.period), events)
        .filter(build_key_range_filter(orders, "order_id"))
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("paid_at").alias("paid_at"),
            F.sum("revenue").alias("spend"),
            F.sum(when_selected(F.col("lines_count"))).alias("wanted_lines"),
            F.sum(when_selected(F.col("units"))).alias("units"),
            F.sum(when_selected(F.col("revenue"))).alias("amount"),
            F.max(when_selected(top_line_rank())).alias("top_line"),
            F.sum("events").alias("events_count"),
        )
        .filter(F.col("paid_at").isNotNull())
    )


def _compute_customer_metrics(shop: Shop, terms: ReportParams) -> DataFrame:
    """Compute metrics per buyer in the period, including those missing from the customers table.

    The result is materialized because the threshold subquery also reads it.
    """

    def when_qualifying(name: str) -> Column:
        return F.when(
            (F.col("wanted_lines") > 0) & (F.col("events_count") > 0), F.col(name)
        )

    return materialize(
        compute_order_metrics(shop, terms)
        .groupBy("customer_id")
        .agg(
            F.count(when_qualifying("order_id")).alias("orders_count"),
            F.sum(when_qualifying("units")).alias("items_count"),
            F.sum(when_qualifying("amount")).cast(TOTAL_TYPE).alias("revenue"),
            F.max(when_qualifying("paid_at")).alias("last_paid_at"),
            F.sum("spend").cast(TOTAL_TYPE).alias(_ORIGINAL_VARIANT.threshold_base),
            F.max("top_line").alias(_ORIGINAL_VARIANT.top_line),
            F.sum("events_count").alias(_ORIGINAL_VARIANT.events),
            F.max(when_qualifying("top_line")).alias(_REWRITTEN_VARIANT.top_line),
            F.sum(F.col("events_count") * F.col("wanted_lines")).alias(
                _REWRITTEN_VARIANT.events
            ),
        )
    )


def _eligible_customers(shop: Shop, terms: ReportParams) -> DataFrame:
    is_eligible = F.col("is_active") & (F.col("rating") >= terms.min_rating)
    customers = shop.read(CUSTOMERS).filter(is_eligible)
    return customers.select(F.col("id").alias("customer_id"), "full_name", "email")


def _candidate_customers(
    shop: Shop, metrics: DataFrame, terms: ReportParams
) -> DataFrame:
    buyers = metrics.filter(F.col("orders_count") > 0)
    return buyers.join(_eligible_customers(shop, terms), "customer_id")


def _meets_revenue_threshold(
    metrics: DataFrame, variant: _ReportVariant, terms: ReportParams
) -> Column:
    """Check ``revenue >= ratio * mean``, cross-multiplied to avoid rounding from division."""
    totals = metrics.agg(
        F.struct(
            F.count(variant.threshold_base).cast("decimal(15,0)").alias("buyers"),
            F.sum(variant.threshold_base).cast("decimal(26,2)").alias("amount"),
        )
    ).scalar()
    return F.col("revenue") * totals["buyers"] >= totals["amount"] * F.lit(
        Decimal(str(terms.ratio))
    )
