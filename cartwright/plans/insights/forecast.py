"""Forecast daily demand per category from a linear trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cartwright.model.shop import ORDERS
from cartwright.plans.selections import category_sales
from cartwright.sources.warehouse import Shop

HALF_LIFE_DAYS = 180
"""Half-life of the exponential decay used to weight historical observations."""


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 6, 1),
    days: int = 30,
) -> DataFrame:
    """Forecast daily order counts per category from the history before ``first_day``.

    The trend is a weighted least-squares fit, scaled by each weekday's historical ratio to it.
    Orders from ``first_day`` on are returned as ``actual_orders`` but excluded from the fit.
    """
    daily_demand = _aggregate_daily_demand(
        Shop(spark, data_dir), first_day, first_day + timedelta(days - 1)
    )
    day, demand = F.col("day"), F.col("actual_orders")
    # Window partitions hold one row per date, regardless of order volume.
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("category", F.weekday("demand_date"))

    covariance = _weighted_mean(day * demand, by_category) - _weighted_mean(
        day, by_category
    ) * _weighted_mean(demand, by_category)
    variance = (
        _weighted_mean(day * day, by_category) - _weighted_mean(day, by_category) ** 2
    )
    slope = F.when(variance > 1e-9, covariance / variance).otherwise(0.0)
    trend = F.greatest(
        _weighted_mean(demand, by_category)
        + slope * (day - _weighted_mean(day, by_category)),
        F.lit(0.0),
    )
    seasonality = F.try_divide(
        _weighted_mean(demand, by_weekday), _weighted_mean(F.col("trend"), by_weekday)
    )
    return (
        daily_demand.withColumn(
            "day", F.date_diff("demand_date", F.lit(first_day)).cast("double")
        )
        .withColumn("weight", F.when(day < 0, F.pow(2.0, day / HALF_LIFE_DAYS)))
        .withColumn("trend", trend)
        .withColumn(
            "forecast_orders", F.col("trend") * F.coalesce(seasonality, F.lit(1.0))
        )
        .filter(day >= 0)
        .select("category", "demand_date", "actual_orders", "forecast_orders")
    )


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    """Return the weighted mean of ``value`` over the window's historical rows."""
    return F.try_divide(
        F.sum(F.col("weight") * value).over(window), F.sum("weight").over(window)
    )


def _aggregate_daily_demand(shop: Shop, first_day: date, last_day: date) -> DataFrame:
    """Count non-cancelled orders per category and date, starting at the shop's first order.

    Missing dates are zero-filled. Categories with no orders before ``first_day`` are excluded.
    """
    demand_date = F.col("created_at").cast("date").alias("demand_date")
    orders = shop.read(ORDERS).select(
        F.col("id").alias("order_id"), "status", demand_date
    )
    valid_orders = orders.filter(
        (F.col("status") != "cancelled") & (F.col("demand_date") <= last_day)
    )
    first_order_date = orders.agg(F.min("demand_date")).scalar()
    return (
        category_sales(shop)
        .filter(F.isnotnull("category"))
        .join(valid_orders, "order_id")
        .groupBy("category", "demand_date")
        .agg(F.count("*").alias("orders"))
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("demand_date", "orders"))).alias(
                "by_date"
            )
        )
        .filter(F.array_min(F.map_keys("by_date")) < first_day)
        .withColumn("opening_day", first_order_date)
        .withColumn(
            "demand_date", F.explode(F.sequence("opening_day", F.lit(last_day)))
        )
        .withColumn(
            "actual_orders", F.zeroifnull(F.try_element_at("by_date", "demand_date"))
        )
        .select("category", "demand_date", "actual_orders")
    )
