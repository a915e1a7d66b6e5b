"""Detection of license texts and notices in documents.

Winnowed fingerprints of each template's alphanumeric characters are stored in an inverted index.
Each matching fingerprint in a document votes for a template and an offset. Banded word alignment
runs only around offsets with enough votes. Case, punctuation and line breaks are ignored.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.license_templates import LicenseTemplate, build_standard_templates
from cartwright.llm.support.sequences import (
    to_code_points,
    hash_ngrams,
    find_true_runs,
    sliding_window_min,
    winnow,
)
from cartwright.llm.support.workers import make_scalar_udf

NGRAM_CHARS = 8
WINNOW_WINDOW = 4
MAX_BAND = 16

MATCH_SCORE = 2
EDIT_SCORE = -1

MIN_VOTE_RATIO = 0.5
"""A template is a candidate once ``min_coverage * MIN_VOTE_RATIO`` of its fingerprints match."""

_FILTER_BITS = 18
_MATCHES_SCHEMA = "array<struct<license: string, template: string, coverage: double, start: int, end: int>>"


class LicenseMatch(NamedTuple):
    """A match at character offsets ``[start, end)``, with the fraction of template words found."""

    license: str
    template: str
    coverage: float
    start: int
    end: int


def banded_alignment(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> list[tuple[int, int]]:
    """Return the index pairs of matching words in the best Smith-Waterman local alignment.

    Template word ``i`` is compared only with words within ``band`` of position ``i + diagonal``.
    """
    empty_cell = best = (0, None)
    prev_row: dict[int, tuple] = {}
    for i, template_word in enumerate(template):
        row: dict[int, tuple] = {}
        for j in range(
            max(i + diagonal - band, 0), min(i + diagonal + band + 1, len(words))
        ):
            score, path = prev_row.get(j - 1, empty_cell)
            if words[j] == template_word:
                score, path = score + MATCH_SCORE, (i, j, path)
            else:
                score += EDIT_SCORE
            for gap_score, gap_path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if gap_score + EDIT_SCORE > score:
                    score, path = gap_score + EDIT_SCORE, gap_path
            if score > 0:
                row[j] = (score, path)
                best = row[j] if score > best[0] else best
        prev_row = row
    pairs, path = [], best[1]
    while path:
        i, j, path = path
        pairs.append((i, j))
    return pairs[::-1]


class _NormalizedText:
    """Lowercased alphanumeric text that preserves the original word boundaries and offsets."""

    def __init__(self, text: str) -> None:
        self._folded = _build_case_fold_table().take(to_code_points(text), mode="clip")
        self.hashes = hash_ngrams(self._folded[self._folded > 0], NGRAM_CHARS)

    def split_words(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the words and their start and end character offsets."""
        space_delimited = (
            np.maximum(self._folded, ord(" ")).tobytes().decode("utf-32-le")
        )
        return space_delimited.split(), *find_true_runs(self._folded > 0)


class LicenseIndex:
    """Inverted index from fingerprints to the templates and word positions where they occur."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float = 0.6
    ) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._words = []
        self._key_words = []
        self._min_votes = []
        for template_id, template in enumerate(self._templates):
            normalized = _NormalizedText(template.text)
            words, starts, ends = normalized.split_words()
            positions = np.unique(winnow(normalized.hashes, WINNOW_WINDOW))
            if not len(positions):
                raise ValueError(
                    f"A template of {template.license} is too short to fingerprint"
                )
            for fingerprint, word_idx in zip(
                normalized.hashes[positions].tolist(),
                _char_to_word_indices(positions, starts, ends),
            ):
                self._postings.setdefault(fingerprint, []).append(
                    (template_id, word_idx)
                )
            self._words.append(words)
            self._key_words.append(
                set(_NormalizedText(template.key_words).split_words()[0])
            )
            self._min_votes.append(
                math.ceil(len(positions) * min_coverage * MIN_VOTE_RATIO)
            )
        self._may_be_posted = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_posted[
            [fingerprint % 2**_FILTER_BITS for fingerprint in self._postings]
        ] = True

    def scan(self, text: str | None) -> list[LicenseMatch]:
        """Return all matches in document order, keeping the best-scoring one where they overlap."""
        normalized = _NormalizedText(text or "")
        positions = self._posted_positions(normalized.hashes)
        if not positions:
            return []
        words, starts, ends = normalized.split_words()
        votes = defaultdict(list)
        for fingerprint, word_idx in zip(
            normalized.hashes[positions].tolist(),
            _char_to_word_indices(positions, starts, ends),
        ):
            for template_id, template_word_idx in self._postings[fingerprint]:
                votes[template_id].append(word_idx - template_word_idx)

        alignments = (
            alignment
            for template_id in votes
            for alignment in self._fits(template_id, sorted(votes[template_id]), words)
        )
        matches = []
        is_matched = np.zeros(len(words), bool)
        for _, template_id, coverage, first, last in sorted(alignments):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                license_id, name, *_ = self._templates[template_id]
                matches.append(
                    LicenseMatch(
                        license_id, name, coverage, int(starts[first]), int(ends[last])
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _posted_positions(self, hashes: np.ndarray) -> list[int]:
        """Return the positions of the text's winnowed fingerprints that are in the index."""
        minima = sliding_window_min(hashes, WINNOW_WINDOW)
        slots = (minima & np.uint64(2**_FILTER_BITS - 1)).view(np.int64)
        windows = np.flatnonzero(self._may_be_posted.take(slots))
        positions = np.unique(
            windows + hashes[windows[:, None] + np.arange(WINNOW_WINDOW)].argmin(axis=1)
        )
        fingerprints = hashes[positions].tolist()
        return [
            pos
            for pos, fingerprint in zip(positions.tolist(), fingerprints)
            if fingerprint in self._postings
        ]

    def _fits(
        self, template_id: int, diagonals: list[int], words: list[str]
    ) -> Iterator[tuple]:
        """Yield a template's alignments on diagonals with enough votes. Better ones sort first."""
        if len(diagonals) < self._min_votes[template_id]:
            return
        template = self._words[template_id]
        keywords = self._key_words[template_id]
        band = min(MAX_BAND, max(1, len(template) // 4))
        visited = set()
        for diagonal, _ in Counter(diagonals).most_common():
            low, high = diagonal - band, diagonal + band
            num_votes = bisect_right(diagonals, high) - bisect_left(diagonals, low)
            if diagonal in visited or num_votes < self._min_votes[template_id]:
                continue
            visited.update(range(low, high + 1))
            if not keywords.issubset(words[max(low, 0) : high + len(template)]):
                continue
            pairs = banded_alignment(template, words, diagonal, band)
            coverage = len(pairs) / len(template)
            matched_words = {template[i] for i, _ in pairs}
            if pairs and coverage >= self._min_coverage and keywords <= matched_words:
                first, last = pairs[0][1], pairs[-1][1]
                num_unmatched = len(template) + (last + 1 - first) - 2 * len(pairs)
                yield num_unmatched - MATCH_SCORE * len(
                    pairs
                ), template_id, coverage, first, last


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan ``text`` and add or replace the ``license_matches`` and distinct ``licenses`` columns.

    Each match holds the license, the template name, the fraction of template words found, and
    zero-based, end-exclusive character offsets. Null and empty texts yield empty arrays. Rows are
    processed independently, with no deduplication or shuffle.
    """
    index = LicenseIndex(
        build_standard_templates() if templates is None else templates, min_coverage
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    scan_udf = make_scalar_udf(
        lambda text: broadcast_index.value.scan(text), _MATCHES_SCHEMA
    )
    return documents.withColumn("license_matches", scan_udf("text")).withColumn(
        "licenses", F.sort_array(F.array_distinct("license_matches.license"))
    )


def _char_to_word_indices(
    positions: Sequence[int], starts: np.ndarray, ends: np.ndarray
) -> list[int]:
    """Map character positions, counted over alphanumeric characters only, to word indices."""
    return np.searchsorted(np.cumsum(ends - starts), positions, side="right").tolist()


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a Basic Multilingual Plane lookup table: lowercase for alphanumerics, otherwise 0."""
    characters = map(chr, range(2**16))
    return np.array(
        [ord(char.lower()[0]) * char.isalnum() for char in characters], np.uint32
    )
