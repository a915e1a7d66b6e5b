"""Tests for the quadratic discriminant quality model, against its formula and held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm.quality import (
    MIN_VARIANCE,
    FEATURE_NAMES,
    extract_quality_features,
    fit_quality_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_labelled_df, random_text, words


def generate_examples(seed, num_pairs):
    """Yield synthetic examples, alternating clean text with one of three kinds of corrupted text."""
    rng = random.Random(seed)
    for _ in range(num_pairs):
        clean_words = words(rng, rng.randint(30, 300))
        corrupted_text = rng.choice(
            [
                "$$ ".join(clean_words),
                " ".join(clean_words).upper(),
                f"{clean_words[0]} " * 80,
            ]
        )
        yield from ((random_text(rng, rng.randint(30, 300)), 1), (corrupted_text, 0))


def test_extracts_features_from_short_text():
    features = dict(
        zip(
            FEATURE_NAMES, extract_quality_features("Go go 42!\nGo go 42!"), strict=True
        )
    )
    assert np.expm1(features["words"]) == pytest.approx(6)
    expected_ratios = {
        "digit": 4 / 19,
        "symbol": 2 / 19,
        "doubled_words": 2 / 6,
        "repeated_lines": 1 / 2,
    }
    assert {
        name: np.sin(features[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert not extract_quality_features(None).any()


def test_log_densities_match_numpy_reference(spark):
    rows = list(generate_examples(1, 40))
    model = fit_quality_model(
        create_labelled_df(spark, [*rows, ("ignored", None)]), 0.2, 0.3
    )
    features = np.array([extract_quality_features(text) for text, _ in rows])
    features_by_class = [features[1::2], features[::2]]
    pooled_cov = sum(np.cov(samples.T, bias=True) for samples in features_by_class) / 2
    for class_features, gaussian in zip(features_by_class, (model.poor, model.good)):
        blended_cov = 0.8 * np.cov(class_features.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.7 * blended_cov + 0.3 * np.diag(
            features.var(axis=0) + MIN_VARIANCE
        )
        centred = features - class_features.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = np.log(0.5) - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        assert gaussian.log_density(features) == pytest.approx(expected)


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    train_df = create_labelled_df(
        spark, [*generate_examples(2, 150), (None, 0), ("", 0), ("", 0)]
    )
    model = fit_quality_model(train_df.withColumn("place", F.lit("x")))
    edge_case_rows = [
        (text, None)
        for text in [*EDGE_CASE_TEXTS, random_text(random.Random(1), 100_000)]
    ]
    test_df = create_labelled_df(spark, [*generate_examples(3, 100), *edge_case_rows])
    scored_rows = test_df.select("label", model.score("text")).collect()
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert sum(label == (score >= 0.3) for label, score in scored_rows) >= 198


@pytest.mark.parametrize(("rows", "score"), [([], 1), ([("a", 1)], 1), ([("a", 0)], 0)])
def test_score_is_constant_when_a_class_is_missing(spark, rows, score):
    assert (
        fit_quality_model(create_labelled_df(spark, rows))
        .probabilities(["b", None])
        .tolist()
        == [score] * 2
    )


def test_conflicting_labels_give_equal_probabilities(spark):
    model = fit_quality_model(create_labelled_df(spark, [("same", 0), ("same", 1)]))
    assert model.probabilities(["same", "other words"]) == pytest.approx([0.5, 0.5])
