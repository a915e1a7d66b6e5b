"""Configuration and word-hashing helpers for repeated passage detection."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_CODE_DTYPE = np.dtype("<u4")

Text = str | np.ndarray
"""Raw text, or its word hashes if they were precomputed for a whole batch."""


@dataclass(frozen=True)
class PassageConfig:
    """Match thresholds and seeding parameters for repeated passage detection.

    A passage must have at least ``min_words`` words and an identity (1 - word edits / words) of at
    least ``min_identity``. The first pass selects one seed from every ``window`` consecutive
    n-grams of ``seed_words`` words. ``max_gap`` limits, in words, both the gaps within a chain and
    how far an alignment can extend beyond its chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 16
    max_gap: int = 80

    def __post_init__(self) -> None:
        if self.windows_per_passage < 1:
            raise ValueError(
                "A passage must be long enough for a whole window of seeds"
            )

    @property
    def windows_per_passage(self) -> int:
        """Number of winnowing windows in a minimum-length passage."""
        return self.min_words - self.seed_words - self.window + 2

    @property
    def min_chain_span(self) -> int:
        """Minimum span of a chain's anchors. Shorter chains are deferred to the final pass."""
        return self.min_words // 5

    @property
    def max_gap_edits(self) -> int:
        """Maximum edits between two anchors, equal to a minimum-length passage's edit budget."""
        return round(self.min_words * (1 - self.min_identity))

    @cached_property
    def sure_words(self) -> int:
        """Longest n-gram length a passage must share with its source, wherever its edits fall."""
        return max(
            1,
            min(
                length // (max_edits + 1)
                for length, max_edits in self._most_edits().items()
            ),
        )

    @cached_property
    def sure_runs(self) -> int:
        """Guaranteed number of shared, possibly overlapping, n-grams of ``sure_words`` words."""
        edit_limits = self._most_edits().items()
        return max(
            1,
            min(
                length + 1 - self.sure_words * (max_edits + 1)
                for length, max_edits in edit_limits
            ),
        )

    @property
    def context_words(self) -> int:
        """Maximum distance a minimum-length passage can extend from a seed, in either text."""
        return self.min_words + self.max_gap_edits

    def _most_edits(self) -> dict[int, int]:
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return {
            length: int(length * (1 - self.min_identity) + 1e-9) for length in lengths
        }


def hash_words(text: Text) -> np.ndarray:
    """Return a 64-bit hash of each word. Precomputed hashes are returned unchanged."""
    if isinstance(text, np.ndarray):
        return text
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
