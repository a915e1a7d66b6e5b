"""A toxicity classifier: logistic regression over character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an n-gram count relative
to the expected count in a clean text of the same length. N-grams shared by insults and harmless
words therefore do not accumulate in long texts, while an insult contributes wherever it appears.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.support.fitting import minimise_lbfgs, sigmoid
from cartwright.llm.support.frames import bounded_sample
from cartwright.llm.support.sequences import to_code_points
from cartwright.llm.support.workers import map_batches, make_scalar_udf
from cartwright.sources.scratch import materialize

NGRAM_LENGTHS = (3, 4, 5, 6, 7)
HASH_BITS = 22

CHANCE_MARGIN = 16
"""Multiplier on the expected clean-text count, to allow for word burstiness."""

SHORT_TEXT_LENGTH = 300
"""Text length, in characters, at which an occurrence weighs twice as much as in a very long text."""

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**20

# Fixed-point scale: log counts are summed as integers so totals do not depend on partitioning.
_STEPS = 16


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the classifier.

    Log-count ratios are computed over all labelled rows, using log-scaled per-row counts.
    ``smoothing`` is the number of pseudo-documents containing every n-gram, split proportionally
    between the classes. An n-gram is selected if its absolute log ratio is at least ``min_ratio``;
    below that, scaling makes its contribution negligible. The top ``min_features`` n-grams are
    always selected, because small training sets yield only weak ratios.

    Weights are fitted on a sample of at most ``max_rows`` rows, reduced further if the expected
    number of non-zero feature values exceeds ``max_entries``. ``balance`` controls class weighting:
    0 weights all rows equally, and 1 weights both classes equally.
    """

    smoothing: float = 20.0
    min_ratio: float = 1.0
    min_features: int = 512
    penalty: float = 0.3
    balance: float = 0.5
    max_rows: int = 100_000
    max_entries: int = 4_000_000


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the full lower-cased text and their counts.

    N-grams do not cross word boundaries, but may include a word's leading and trailing space.
    """
    return _count_values(_iter_chunk_buckets(text))


@dataclass(frozen=True)
class NgramFeatures:
    """The hash buckets selected as features, with their naive Bayes log-count ratios.

    ``clean_rates`` holds each bucket's occurrences per character of clean text.
    """

    buckets: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sparse feature vector as indices and scaled values."""
        chunks = map(self._numbers.take, _iter_chunk_buckets(text))
        indices, counts = _count_values(chunk[chunk >= 0] for chunk in chunks)
        length = len(text or "")
        baseline = (
            length / (length + SHORT_TEXT_LENGTH)
            + CHANCE_MARGIN * length * self.clean_rates[indices]
        )
        return indices, (np.log2(1 + counts / baseline) * self.ratios[indices]).astype(
            np.float32
        )

    def __reduce__(self) -> tuple:
        return NgramFeatures, (self.buckets, self.ratios, self.clean_rates)

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_index = np.full(2**HASH_BITS, -1, np.int32)
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the scaled features."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probability(self, text: str | None) -> float:
        """Return the probability that the text is toxic. Null or empty text uses only the bias."""
        indices, values = self.features.of(text)
        return float(sigmoid(self.bias + self.weights[indices] @ values))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability for a text column, without truncating the texts."""
        return make_scalar_udf(self.probability, "double")(text)


def fit_toxicity_model(
    labelled_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train on ``text`` and ``label`` (1 = toxic, 0 = clean), using ``doc_id`` for sampling.

    Rows with a null or invalid label are ignored, as are other columns. Rows are not deduplicated.
    With no toxic rows every text scores 0, and with only toxic rows every text scores 1.
    """
    train_df = labelled_df.select("doc_id", "text", "label").filter(
        F.col("label").isin(0, 1)
    )
    row_count, toxic_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if toxic_count in (0, row_count):
        empty_features = NgramFeatures(np.empty(0, np.int64), np.empty(0), np.empty(0))
        return ToxicityModel(
            empty_features, np.empty(0), np.inf if toxic_count else -np.inf
        )

    features, entry_count = _select_features(train_df, config)
    sample_size = min(
        config.max_rows,
        int(np.ceil(config.max_entries / max(1.0, entry_count / row_count))),
    )
    featurize_udf = make_scalar_udf(
        features.of, "struct<held: array<int>, values: array<float>>"
    )
    sample_key = F.xxhash64("doc_id", "text").alias("draw")
    features_df = train_df.select(
        sample_key, "label", featurize_udf("text").alias("features")
    )
    sample = (
        bounded_sample(features_df, ["draw"], sample_size, row_count)
        .select("label", "features.*")
        .toArrow()
    )
    toxic_weight = ((row_count - toxic_count) / toxic_count) ** config.balance
    return _fit_weights(sample, features, toxic_weight, config.penalty)


def with_log_count_ratios(counts_df: DataFrame, smoothing: float) -> DataFrame:
    """Add ``ratio``, the log ratio of each row's smoothed ``toxic`` and ``clean`` frequencies."""
    totals = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    clean_total, toxic_total = (total or 1 for total in totals)
    smoothing_term = smoothing / (clean_total + toxic_total)
    toxic_freq = F.col("toxic") / toxic_total + smoothing_term
    clean_freq = F.col("clean") / clean_total + smoothing_term
    return counts_df.withColumn("ratio", F.log(toxic_freq / clean_freq))


def _iter_chunk_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Yield, for each chunk of the text, the hash buckets of the n-grams that start in it."""
    padded = f" {text or ''} ".lower()
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + max(NGRAM_LENGTHS)]
        code_points = np.maximum(to_code_points(chunk), ord(" "))
        hashes = code_points * _HASH_MULTIPLIER
        in_word = code_points != ord(" ")
        ngram_hashes = []
        is_valid_start = np.ones(len(code_points) - 1, bool)
        is_valid_start[_CHARACTERS_AT_ONCE:] = False
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(hashes.compress(is_valid_start))
            is_valid_start = is_valid_start[:-1] & in_word[length - 1 : -1]
        yield np.concatenate(ngram_hashes) >> (32 - HASH_BITS)


def _count_values(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values across one or more arrays and their total counts."""
    partial_counts = (np.unique(chunk, return_counts=True) for chunk in chunks)
    values, counts = next(partial_counts)
    for chunk_values, chunk_counts in partial_counts:
        values, inverse = np.unique(
            np.append(values, chunk_values), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return values, counts


def _select_features(
    train_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[NgramFeatures, float]:
    """Return the discriminative n-grams and an upper bound on non-zero entries across all rows."""
    totals_df = materialize(_aggregate_bucket_counts(train_df))
    clean_length = totals_df.filter(F.isnull("bucket")).first().occurrences or 1
    ratios_df = with_log_count_ratios(totals_df.dropna(), config.smoothing * _STEPS)
    meets_threshold = F.abs("ratio") >= config.min_ratio
    top_df = ratios_df.orderBy(F.abs("ratio").desc(), "bucket").limit(
        config.min_features
    )
    selected = (
        ratios_df.filter(meets_threshold)
        .union(top_df.filter(~meets_threshold))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, clean, toxic, occurrences, ratios = (
        column.to_numpy() for column in selected.columns
    )
    return (
        NgramFeatures(buckets, ratios, occurrences / clean_length),
        (clean + toxic).sum() / _STEPS,
    )


def _aggregate_bucket_counts(train_df: DataFrame) -> DataFrame:
    """Sum each non-empty bucket's log-scaled counts per class and its clean-text ``occurrences``.

    An extra row with a null bucket stores the total clean-text length in ``occurrences``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros((3, 2**HASH_BITS), np.uint32)
        clean_length = 0
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                buckets, counts = count_ngrams(text)
                sums[int(label)][buckets] += np.rint(
                    _STEPS * np.log2(1 + counts)
                ).astype(np.uint32)
                if not label:
                    sums[2][buckets] += counts.astype(np.uint32)
                    clean_length += len(text or "")
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield nonzero_buckets, *sums[:, nonzero_buckets]
        yield [None], [0], [0], [clean_length]

    schema = "bucket int, clean long, toxic long, occurrences long"
    counts_df = map_batches(train_df.drop("doc_id"), count_partition, schema)
    return (
        counts_df.groupBy("bucket")
        .sum("clean", "toxic", "occurrences")
        .toDF(*counts_df.columns)
    )


def _fit_weights(
    sample: pa.Table, features: NgramFeatures, toxic_weight: float, penalty: float
) -> ToxicityModel:
    indices = sample["held"].combine_chunks()
    labels = sample["label"].to_numpy()
    rows = pc.list_parent_indices(indices).to_numpy()
    columns = indices.flatten().to_numpy()
    values = pc.list_flatten(sample["values"]).to_numpy()
    row_weights = np.where(labels == 1, toxic_weight, 1.0)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = bias + np.bincount(rows, weights[columns] * values, len(labels))
        errors = row_weights * (sigmoid(margins) - labels)
        loss = row_weights @ (np.logaddexp(0, margins) - labels * margins)
        gradient = (
            np.bincount(columns, errors[rows] * values, len(weights))
            + penalty * weights
        )
        return loss + penalty * weights @ weights / 2, np.append(gradient, errors.sum())

    fitted_params = minimise_lbfgs(compute_loss_and_gradient, len(features.buckets) + 1)
    return ToxicityModel(features, fitted_params[:-1], float(fitted_params[-1]))
