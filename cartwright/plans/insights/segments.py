"""Segment customers by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import total
from cartwright.functions.times import utc_date
from cartwright.model.shop import CUSTOMERS
from cartwright.operators.integrity import filter_with_parent
from cartwright.plans.selections import paid_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop

_RFM_COLUMNS = ("recency_days", "orders_count", "spend")

Point = Sequence[float]


def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster paying customers with k-means on log-transformed, standardized RFM features.

    Recency is relative to the shop's latest payment. Segment 0 has the highest spend.
    """
    customers = materialize(_compute_rfm_features(Shop(spark, data_dir)))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    points = customers.withColumn("point", _standardize_features(customers))
    features = points.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(features)
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], segments
    )
    centroids.sort(key=lambda centroid: centroid[::-1], reverse=True)
    return points.withColumn(
        "segment", _find_nearest_centroid(centroids)["segment"]
    ).drop("point")


def _compute_rfm_features(shop: Shop) -> DataFrame:
    orders = paid_orders(shop).filter(F.col("paid_at").isNotNull())
    last_paid_date = utc_date(F.max("paid_at"))
    buyers = orders.groupBy("customer_id").agg(
        last_paid_date.alias("last_day"),
        F.count("*").alias("orders_count"),
        total("total_amount").alias("spend"),
    )
    recency = F.date_diff(orders.agg(last_paid_date).scalar(), "last_day")
    existing_buyers = filter_with_parent(buyers, "customer_id", shop.read(CUSTOMERS))
    return existing_buyers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Return the z-scores of the log-transformed RFM features; constant features become 0."""
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return F.array(*z_scores)


def _find_nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def build_candidate(segment: int, centroid: Point) -> Column:
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids)))
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Return centroids of non-empty clusters; k-means may return too few or leave some empty.

    The point farthest from its centroid is added as a new centroid until there are
    ``num_segments`` clusters or every point coincides with a centroid.
    """
    while True:
        assigned = points.withColumn("nearest", _find_nearest_centroid(centroids))
        farthest_point = F.max(F.struct("nearest.distance", "point"))
        farthest_by_segment = dict(
            assigned.groupBy("nearest.segment").agg(farthest_point).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, point = max(farthest_by_segment.values())
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(point)
