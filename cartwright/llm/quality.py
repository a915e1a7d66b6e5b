"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document features. Fitting needs only
per-class counts, sums and cross products, so it takes a single pass over the labelled rows.
"""

import operator
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.support.fitting import sigmoid
from cartwright.llm.support.sequences import to_code_points
from cartwright.llm.support.workers import map_batches, make_batch_udf

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "white_space",
    "sentence_mark",
    "symbol",
)
FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)

PUNCTUATION_CHARS = ".,;:?'’\"“”()-。、，"
SHORT_WORD_LENGTH = 3

MIN_VARIANCE = 1e-2
"""Added to each overall variance to limit the influence of near-constant training features."""

_MAX_TABLE_CODE_POINT = 0xFFFF


def extract_quality_features(text: str | None) -> np.ndarray:
    """Compute features of the full text in ``FEATURE_NAMES`` order; all 0 if it is null or empty.

    Sizes are log-transformed and ratios use the arcsine square root transform, which brings both
    closer to a normal distribution.
    """
    text = text or ""
    words = text.lower().split()
    lines = [line for line in text.split("\n") if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_classes = _build_character_class_table().take(
        to_code_points(text), mode="clip"
    )
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    bigram_count = max(len(words) - 1, 0)
    sizes = [len(words), word_lengths.sum() / word_count, len(words) / line_count]
    ratios = [
        *np.bincount(char_classes, minlength=len(CHARACTER_CLASSES))
        / max(len(text), 1),
        np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH) / word_count,
        (len(words) - len(set(words))) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        (bigram_count - len(set(zip(words, words[1:])))) / word_count,
        (len(lines) - len(set(lines))) / line_count,
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """Gaussian for one class. ``whitener`` caches the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian by Cholesky factorisation, using logdet(cov) = 2 * logdet(factor)."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.whitener.T
        return self.log_weight - 0.5 * (whitened**2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. A class is ``None`` if it had no training rows."""

    poor: Gaussian | None
    good: Gaussian | None

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Return P(good) per text: 1 if the poor class is missing, else 0 if the good one is."""
        if not (self.poor and self.good and texts):
            return np.full(len(texts), 0.0 if self.poor else 1.0)
        features = np.stack([extract_quality_features(text) for text in texts])
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, text: Column | str) -> Column:
        """Return P(good) for a text column, without truncation. Nulls are treated as empty."""
        score_udf = make_batch_udf(
            lambda texts: pa.array(self.probabilities(texts.to_pylist())), "double"
        )
        return score_udf(text)


def fit_quality_model(
    training_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the model on the ``text`` of all rows whose ``label`` is 1 (good) or 0 (poor).

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of overall variances by ``shrinkage``, which must be positive. Rows with a null or
    any other label are ignored, as are other columns. Duplicate rows are not removed.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(training_df)
    nonempty_moments = [m for m in moments if m[0, 0]]
    if not nonempty_moments:
        return QualityModel(None, None)
    total_count = moments[:, 0, 0].sum()
    pooled_cov = (
        sum(m[0, 0] * _covariance_from_moments(m) for m in nonempty_moments)
        / total_count
    )
    diagonal_cov = np.diag(
        _covariance_from_moments(moments.sum(axis=0)).diagonal() + MIN_VARIANCE
    )

    def fit_gaussian(class_moments: np.ndarray) -> Gaussian:
        blended_cov = (1 - pooling) * _covariance_from_moments(
            class_moments
        ) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        return Gaussian.of(
            class_moments[0, 1:] / class_moments[0, 0],
            covariance,
            class_moments[0, 0] / total_count,
        )

    return QualityModel(*(fit_gaussian(m) if m[0, 0] else None for m in moments))


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum ``outer(row, row)`` for each class, where ``row`` is ``[1, *features]``."""
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def compute_partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros(shape)
        for batch in batches:
            features = [
                extract_quality_features(text) for text in batch["text"].to_pylist()
            ]
            rows = np.column_stack([np.ones(len(features)), features])
            for label, class_sum in enumerate(sums):
                class_rows = rows[batch["label"].to_numpy() == label]
                class_sum += class_rows.T @ class_rows
        yield np.arange(sums.size), sums.ravel()

    valid_df = training_df.select("text", "label").filter(F.col("label").isin(0, 1))
    partial_sums_df = map_batches(
        valid_df, compute_partition_moments, "place long, value double"
    )
    moments = np.zeros(shape)
    for flat_index, value in partial_sums_df.groupBy("place").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def _covariance_from_moments(moments: np.ndarray) -> np.ndarray:
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


@cache
def _build_character_class_table() -> np.ndarray:
    """Map code points to character classes. Those beyond the table, mostly emoji, are symbols."""
    char_classes = (
        _classify_character(chr(code)) for code in range(_MAX_TABLE_CODE_POINT + 1)
    )
    return np.fromiter(map(CHARACTER_CLASSES.index, char_classes), np.uint8)


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "upper_case" if character.isupper() else "lower_case"
    if character.isdigit():
        return "digit"
    if character.isspace():
        return "white_space"
    return "sentence_mark" if character in PUNCTUATION_CHARS else "symbol"
