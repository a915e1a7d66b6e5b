"""Predict an order's cancellation probability at the time it is placed."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import timestamp_literal, utc_date
from cartwright.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from cartwright.model.table import Table, fields
from cartwright.plans.insights.metrics import MetricResult, report_metric
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Shop, Warehouse

CANCELLATION_RISKS = Table(
    "cancellation_risks",
    fields(order_id="bigint", cancelled="boolean", cancel_probability="double"),
)


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2026, 5, 1),
) -> DataFrame:
    """Train a logistic regression on orders placed before ``learn_before`` and score the rest.

    Returns the predicted probability with the true label, and reports the area under the ROC curve.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    examples = materialize(_build_order_features(warehouse))
    is_training = F.col("created_at") < timestamp_literal(learn_before, "timestamp_ntz")
    predictions = warehouse.store(
        CANCELLATION_RISKS,
        _predict_cancellations(
            examples.filter(~is_training), examples.filter(is_training)
        ),
    )
    report_metric(
        warehouse,
        "predict_order_cancellation",
        "area_under_roc",
        _compute_roc_auc(predictions),
    )
    return predictions


def _build_order_features(shop: Shop) -> DataFrame:
    """Build each order's label and the features known at order time: timing, size and customer."""
    basket_stats = (
        shop.read(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("lines_amount"))
    )
    customers = shop.read(CUSTOMERS).withColumnRenamed("id", "customer_id")
    account_age_days = F.date_diff(
        F.col("created_at").cast("date"), utc_date(F.col("registered_at"))
    )
    features = [
        F.col("rating"),
        F.col("rating").isNull(),
        F.log1p(F.greatest(account_age_days, F.lit(0))),
        F.log1p("total_amount"),
        F.log1p("lines_amount"),
        F.log1p("lines"),
        F.hour("created_at") < 6,
        F.weekday(F.col("created_at").cast("date")) >= 5,
    ]
    return (
        shop.read(ORDERS)
        .withColumnRenamed("id", "order_id")
        .join(customers, "customer_id", "left")
        .join(basket_stats, "order_id", "left")
        .select(
            "order_id",
            "created_at",
            (F.col("status") == "cancelled").alias("cancelled"),
            F.array(
                *(F.zeroifnull(feature.cast("double")) for feature in features)
            ).alias("features"),
        )
    )


def _predict_cancellations(orders: DataFrame, training: DataFrame) -> DataFrame:
    training = training.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
    )
    base_rate = training.agg(F.zeroifnull(F.avg("label"))).first()[0]
    if base_rate in (0, 1):
        return orders.withColumn("cancel_probability", F.lit(base_rate))
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return orders.withColumn(
        "cancel_probability", 1 / (1 + F.exp(-sum(terms, model.intercept)))
    )


def _compute_roc_auc(predictions: DataFrame) -> MetricResult:
    """Compute the ROC AUC, which is defined only if both classes are present."""
    order_count, cancelled_count = predictions.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    if cancelled_count in (0, order_count):
        return MetricResult(None, order_count)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability")
    labelled = predictions.withColumn("label", F.col("cancelled").cast("double"))
    return MetricResult(evaluator.evaluate(labelled), order_count)
