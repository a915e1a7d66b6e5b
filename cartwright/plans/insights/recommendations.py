"""Recommend products using cluster-based collaborative filtering.

Customers are clustered by purchase history, and products are ranked once per cluster. The cost
therefore scales with the number of purchases, whereas scoring with a matrix factorization model
scales with customers times products.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import timestamp_literal
from cartwright.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.operators.coclustering import cluster_buyers
from cartwright.operators.frames import prevent_broadcast, spread
from cartwright.operators.integrity import filter_with_parent
from cartwright.operators.ordered import top_n_per_key
from cartwright.operators.running import sum_before, with_running_aggregates
from cartwright.plans.insights.metrics import MetricResult, report_metric
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

RECOMMENDATIONS = Table(
    "product_recommendations",
    fields(customer_id="bigint", pos="int", product_id="bigint", score="double"),
)

CLUSTERING_ITERATIONS = 3

PRIOR_CUSTOMERS = 100
"""Pseudo-count of average customers added to every cluster to smooth the scores of small ones."""

_GLOBAL_GROUP_ID = 0
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_RANKS_PER_BLOCK = 1_000


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2026, 6, 1),
    count: int = 10,
    taste_groups: int = 64,
) -> DataFrame:
    """Recommend to each buyer the top ``count`` products they have not purchased.

    A product's score is the number of customers in the buyer's cluster who purchased it, smoothed
    with a prior based on its purchase rate across all customers.

    Orders from ``learn_before`` on are held out and used only to report the hit rate: among
    customers who bought a new product, the fraction who bought at least one recommendation.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    purchases = materialize(_get_first_purchases(warehouse))
    is_training = F.col("first_bought_at") < timestamp_literal(
        learn_before, "timestamp_ntz"
    )
    train_purchases = purchases.filter(is_training).select(*_CUSTOMER_PRODUCT_KEY)

    clusters = cluster_buyers(train_purchases, taste_groups, CLUSTERING_ITERATIONS)
    customers = materialize(
        train_purchases.groupBy("customer_id")
        .agg((F.count("*") + count).alias("ranks_needed"))
        .join(prevent_broadcast(clusters), "customer_id", "left")
    )
    candidates = _generate_candidates(
        customers, materialize(_rank_products_by_group(train_purchases, customers))
    )
    unpurchased = candidates.join(
        prevent_broadcast(train_purchases), _CUSTOMER_PRODUCT_KEY, "left_anti"
    )
    top_products = top_n_per_key(
        unpurchased, ["customer_id"], [F.desc("score"), "product_id"], count
    )

    recommendations = warehouse.store(RECOMMENDATIONS, top_products)
    holdout_purchases = purchases.filter(~is_training).join(
        prevent_broadcast(customers), "customer_id"
    )
    hit_rate = _compute_hit_rate(recommendations, holdout_purchases)
    report_metric(warehouse, "recommend_products", "hit_rate", hit_rate)
    return recommendations


def _get_first_purchases(shop: Shop) -> DataFrame:
    """Return the first purchase time per existing customer and product, ignoring cancellations."""
    non_cancelled = shop.read(ORDERS).filter(F.col("status") != "cancelled")
    orders = filter_with_parent(
        non_cancelled, "customer_id", prevent_broadcast(shop.read(CUSTOMERS))
    )
    return (
        filter_with_parent(
            shop.read(ORDER_ITEMS), "product_id", prevent_broadcast(shop.read(PRODUCTS))
        )
        .join(prevent_broadcast(orders.withColumnRenamed("id", "order_id")), "order_id")
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.min("created_at").alias("first_bought_at"))
    )


def _rank_products_by_group(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the products purchased in each cluster, with a ``score`` and zero-based ``rank``.

    ``_GLOBAL_GROUP_ID`` ranks all purchased products by the prior alone, which is a product's
    score in any cluster that has not purchased it.
    """
    customer_count = customers.agg(F.count("*")).scalar()
    purchases_with_group = purchases.join(prevent_broadcast(customers), "customer_id")
    buyer_counts = materialize(
        purchases_with_group.groupBy("group", "product_id").count()
    )
    prior = PRIOR_CUSTOMERS * F.sum("count") / customer_count
    priors = buyer_counts.groupBy("product_id").agg(prior.alias("score"))
    scores = materialize(
        buyer_counts.dropna()
        .join(prevent_broadcast(priors), "product_id")
        .select("group", "product_id", (F.col("count") + F.col("score")).alias("score"))
        .unionByName(priors.withColumn("group", F.lit(_GLOBAL_GROUP_ID)))
    )
    score_order = [F.desc("score"), "product_id"]
    return with_running_aggregates(
        scores, ["group"], score_order, rank=sum_before(F.lit(1))
    )


def _generate_candidates(customers: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top unpurchased products.

    The cluster and global rankings are both read to a depth of ``ranks_needed``, so enough
    candidates remain after the customer's purchases are filtered out.
    """
    customer_groups = customers.withColumn(
        "group", F.explode(F.array("group", F.lit(_GLOBAL_GROUP_ID)))
    ).dropna()

    # A reseller may have bought most of the catalogue, so repartition ranks in blocks to avoid skew.
    first_rank = F.col("first_rank")
    last_rank = F.col("ranks_needed") - 1
    block_starts = F.sequence(F.lit(0), last_rank, F.lit(_RANKS_PER_BLOCK))
    ranks = F.sequence(
        first_rank, F.least(first_rank + (_RANKS_PER_BLOCK - 1), last_rank)
    )
    return (
        spread(
            customer_groups.withColumn("first_rank", F.explode(block_starts)),
            "customer_id",
            "first_rank",
        )
        .select("customer_id", "group", F.explode(ranks).alias("rank"))
        .join(prevent_broadcast(rankings), ["group", "rank"])
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"))
    )


def _compute_hit_rate(
    recommendations: DataFrame, holdout_purchases: DataFrame
) -> MetricResult:
    is_hit = F.col("pos").isNotNull().cast("int")
    joined = holdout_purchases.join(
        prevent_broadcast(recommendations), _CUSTOMER_PRODUCT_KEY, "left"
    )
    hits = joined.groupBy("customer_id").agg(F.max(is_hit))
    return MetricResult(
        *hits.toDF("customer_id", "hit").agg(F.avg("hit"), F.count("*")).first()
    )
