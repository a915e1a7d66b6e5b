"""Suggest a category for incoming products using text classification."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.text import fold, words
from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import CATEGORIES, PRODUCTS
from cartwright.model.table import Table, fields
from cartwright.plans.insights.metrics import MetricResult, report_metric
from cartwright.sources.warehouse import Warehouse

FEATURE_BUCKETS = 2**16
"""Feature hashing keeps the model at this size regardless of the vocabulary size."""

TITLE_WEIGHT = 3

CATEGORY_SUGGESTIONS = Table(
    "category_suggestions",
    fields(row_id="bigint", predicted_category="string", confidence="double"),
)


def classify_product_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each ``product_intake`` row's category using naive Bayes on title and description.

    Accuracy is measured on the rows that have a new SKU and are labelled with a known category.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    products = warehouse.read(PRODUCTS)
    batch = warehouse.read(PRODUCT_INTAKE)
    categories = products.agg(F.sort_array(F.collect_set("category"))).first()[0]
    suggestions = warehouse.store(
        CATEGORY_SUGGESTIONS, _predict_categories(batch, products, categories)
    )

    sku_key = fold(F.col("sku")).alias("sku_key")
    held_out = (
        batch.select("row_id", sku_key, fold(F.col("category")).alias("stated"))
        .filter(F.col("stated").isin(categories))
        .join(products.select(sku_key), "sku_key", "left_anti")
        .join(suggestions, "row_id")
    )
    is_correct = F.col("predicted_category") == F.col("stated")
    accuracy = MetricResult(
        *held_out.agg(F.avg(is_correct.cast("int")), F.count("*")).first()
    )
    report_metric(warehouse, "classify_product_category", "accuracy", accuracy)
    return suggestions


def _predict_categories(
    batch: DataFrame, products: DataFrame, categories: list[str]
) -> DataFrame:
    if not categories:
        default_prediction = {
            "predicted_category": F.lit(CATEGORIES[0]),
            "confidence": F.lit(0.0),
        }
        return batch.withColumns(default_prediction)
    category_names = F.lit(categories)
    training = products.withColumn(
        "label", F.array_position(category_names, F.col("category")) - 1
    )
    predictions = (
        NaiveBayes().fit(_with_features(training)).transform(_with_features(batch))
    )
    return predictions.select(
        "row_id",
        category_names[F.col("prediction").cast("int")].alias("predicted_category"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed bag-of-words features.

    Tokens are deduplicated per field so that a long description cannot outweigh the title.
    """
    title_tokens, description_tokens = (
        F.array_distinct(words(fold(F.coalesce(name, F.lit("")))))
        for name in ("title", "description")
    )
    bag_of_words = F.concat(
        F.flatten(F.array_repeat(title_tokens, TITLE_WEIGHT)), description_tokens
    )
    hashing_tf = HashingTF(
        numFeatures=FEATURE_BUCKETS, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("words", bag_of_words))
