"""Tests for the toxicity classifier, using synthetic texts with made-up insults."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm import toxicity
from cartwright.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    count_ngrams,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_labelled_df, random_text, words

INSULTS = ("zwerch", "quyxel", "jochvy")


def generate_examples(seed, count, ending=""):
    rng = random.Random(seed)
    for i in range(count):
        is_toxic = i % 5 == 0
        tokens = words(rng, rng.randint(10, 200))
        tokens += [insult + ending for insult in rng.choices(INSULTS, k=2 * is_toxic)]
        rng.shuffle(tokens)
        yield " ".join(tokens), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_examples(1, 600), (None, 0), ("", 0), ("", 0), ("zwerch", None)]
    return fit_toxicity_model(
        create_labelled_df(spark, rows).withColumn("held", F.lit("x"))
    )


def test_classifies_held_out_texts_and_inflected_insults(spark, model):
    rows = [*generate_examples(2, 150), *generate_examples(3, 50, ending="s!")]
    scored = (
        create_labelled_df(spark, rows).select("label", model.score("text")).collect()
    )
    assert all(label == (score >= 0.5) for label, score in scored)


def test_detects_insult_at_end_of_long_text(model):
    long_text = random_text(random.Random(4), 200_000)
    assert (
        model.probability(long_text)
        < 0.5
        < model.probability(f"{long_text} ZWERCH quyxel")
    )


def test_edge_case_texts_score_as_clean(spark, model):
    edge_case_df = create_labelled_df(spark, [(text, 0) for text in EDGE_CASE_TEXTS])
    scores = edge_case_df.select(model.score("text")).collect()
    assert all(0 <= score < 0.5 for (score,) in scores)


@pytest.mark.parametrize("stretch", [1, 7, 50])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, stretch):
    text = random_text(random.Random(5), 200)
    expected = count_ngrams(text)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", stretch)
    assert np.array_equal(count_ngrams(text), expected)


def test_counts_character_ngrams_per_space_padded_word():
    tokens = ["Banana", "a", "bandanas", "banana"]
    expected_counts = Counter(
        padded[start : start + length]
        for padded in (f" {word.lower()} " for word in tokens)
        for length in toxicity.NGRAM_LENGTHS
        for start in range(len(padded) - length + 1)
    )
    _, counts = count_ngrams("\n".join(tokens))
    assert sorted(counts) == sorted(expected_counts.values())


def test_word_seen_in_clean_texts_is_toxic_only_at_high_frequency(spark):
    def generate_rows(seed):
        rng = random.Random(seed)
        for i in range(300):
            is_toxic = i % 5 == 0
            tokens = words(rng, rng.randint(100, 300)) + ["zwerch"] * (
                1 + 11 * is_toxic
            )
            yield " ".join(rng.sample(tokens, len(tokens))), int(is_toxic)

    frequency_model = fit_toxicity_model(create_labelled_df(spark, generate_rows(6)))
    assert all(
        label == (frequency_model.probability(text) >= 0.5)
        for text, label in generate_rows(7)
    )


def test_log_count_ratios_are_normalised_by_class_totals(spark):
    counts_df = spark.createDataFrame(
        [(60, 2), (20, 2), (20, 6)], "clean long, toxic long"
    )
    ratios = [
        row.ratio
        for row in toxicity.with_log_count_ratios(counts_df, smoothing=0).collect()
    ]
    assert np.exp(ratios) == pytest.approx([1 / 3, 1, 3])


def test_weights_fitted_on_small_sample_classify_correctly(spark):
    sampled_model = fit_toxicity_model(
        create_labelled_df(spark, generate_examples(1, 600)),
        ToxicityTrainingConfig(max_rows=100),
    )
    assert all(
        label == (sampled_model.probability(text) >= 0.5)
        for text, label in generate_examples(2, 100)
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0), ([("abc", 0)], 0), ([("abc", 1)], 1), ([("", 0), (None, 1)], 0.5)],
)
def test_degenerate_training_data_gives_constant_score(spark, rows, score):
    assert fit_toxicity_model(create_labelled_df(spark, rows)).probability(
        "any text"
    ) == pytest.approx(score)
