"""Filter seed positions before expanding *excerpts* into individual contexts.

An excerpt stores the overlapping contexts of nearby positions in one document that share a seed and
preceding word. A phrase repeated many times is thus stored as one excerpt, not one context per word.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartwright.llm.context_pairs import BOUNDARY_MATCH_WORDS, find_first_occurrences
from cartwright.llm.passages import WORD_CODE_DTYPE, PassageConfig, find_run_starts
from cartwright.llm.support.sequences import (
    HASH_MULTIPLIER_32,
    find_duplicate_pairs,
    find_true_runs,
)
from cartwright.llm.support.word_cache import flatten_to_bytes

MATCHED_RUNS = 2**18
"""Above this many n-grams, matching is chunked to save memory. Only frequent seeds exceed it."""


def find_candidate_contexts(
    config: PassageConfig, excerpts: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the seed, document id, position, codes and uncovered-word mask of each candidate.

    A candidate is a position that may lie in a passage. Both input and output are sorted by seed,
    document and position. Source-only candidates have an all-false mask, and are dropped if an
    earlier one has the same context.
    """
    radius = config.context_words
    position_lists = excerpts["word"].combine_chunks()
    uncovered, bounds = flatten_to_bytes(
        excerpts["uncut"].combine_chunks().cast(pa.binary())
    )
    codes = flatten_to_bytes(excerpts["codes"].combine_chunks().cast(pa.binary()))[
        0
    ].view(WORD_CODE_DTYPE)
    positions = position_lists.flatten().to_numpy()
    counts = position_lists.value_lengths().to_numpy()
    offsets = positions + np.repeat(
        bounds[:-1] + radius - positions[counts.cumsum() - counts], counts
    )
    seeds, doc_ids = (excerpts[name].to_numpy() for name in ("seed", "doc_id"))
    starts, ends = _find_max_passage_bounds(
        config, seeds, doc_ids, codes, bounds, offsets
    )
    seeds = seeds.repeat(counts)
    doc_ids = doc_ids.repeat(counts)

    uncovered_starts, uncovered_ends = find_true_runs(uncovered.view(bool))
    has_uncovered = uncovered_starts.searchsorted(ends) > uncovered_ends.searchsorted(
        starts, "right"
    )
    is_target = (ends - starts >= config.min_words) & has_uncovered
    is_source = ends - starts >= config.min_words - config.max_gap_edits
    seed_starts = find_run_starts(seeds)
    seed_counts = np.diff(seed_starts, append=len(seeds))
    id_limits = np.iinfo(doc_ids.dtype)
    first_source = np.minimum.reduceat(
        np.where(is_source, doc_ids, id_limits.max), seed_starts
    )
    is_target &= doc_ids > first_source.repeat(seed_counts)
    last_target = np.maximum.reduceat(
        np.where(is_target, doc_ids, id_limits.min), seed_starts
    )
    sources = np.flatnonzero(is_source & (doc_ids < last_target.repeat(seed_counts)))

    codes, uncovered = (
        sliding_window_view(array, 2 * radius)
        for array in (codes, uncovered.view(bool))
    )
    is_candidate = is_target.copy()
    is_candidate[sources[find_first_occurrences(codes, offsets[sources] - radius)]] = (
        True
    )
    candidates = np.flatnonzero(is_candidate)
    candidates = candidates[
        np.lexsort([positions[candidates], doc_ids[candidates], seeds[candidates]])
    ]
    codes, uncovered = (
        codes[offsets[candidates] - radius],
        uncovered[offsets[candidates] - radius],
    )
    uncovered[~is_target[candidates]] = False
    return (
        seeds[candidates],
        doc_ids[candidates],
        positions[candidates],
        codes,
        uncovered,
    )


def _find_max_passage_bounds(
    config: PassageConfig,
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest possible start and latest possible end of a passage through each position.

    Each bound is either the position itself or an n-gram that also appears near the same seed in
    another document, where that seed has a different preceding word.
    """
    radius = config.context_words
    sizes = np.diff(bounds)
    prev_codes = codes[bounds[:-1] + radius - 1]
    counts = np.maximum(sizes - radius - BOUNDARY_MATCH_WORDS + 1, 0)
    excerpt_ids = np.arange(len(seeds), dtype=np.int32).repeat(counts)
    lengths = np.column_stack([counts, sizes - counts]).ravel()
    is_ngram_start = np.tile([True, False], len(seeds)).repeat(lengths)

    def find_shared_ranges(shift: int) -> tuple[np.ndarray, ...]:
        hashes = seeds.astype(WORD_CODE_DTYPE).repeat(counts)
        for i in range(shift, shift + BOUNDARY_MATCH_WORDS):
            hashes += codes[i:][is_ngram_start[: len(codes[i:])]]
            hashes *= HASH_MULTIPLIER_32
        if len(hashes) <= MATCHED_RUNS:
            has_match = _has_distinct_contexts(hashes, excerpt_ids, prev_codes, doc_ids)
        else:
            chunk_ids = hashes.astype(np.uint8) >> 4
            has_match = np.empty(len(hashes), bool)
            for rows in (
                np.flatnonzero(chunk_ids == chunk_id)
                for chunk_id in range(chunk_ids.max() + 1)
            ):
                has_match[rows] = _has_distinct_contexts(
                    hashes[rows], excerpt_ids[rows], prev_codes, doc_ids
                )
        is_shared = np.zeros(len(codes), bool)
        is_shared[is_ngram_start] = has_match
        return tuple(edges + shift for edges in find_true_runs(is_shared))

    starts, stops = find_shared_ranges(0)
    min_starts = np.append(starts, len(codes))[
        stops.searchsorted(offsets - radius, "right")
    ]
    starts, stops = find_shared_ranges(radius)
    max_ends = np.append(0, stops - 1 + BOUNDARY_MATCH_WORDS)
    max_ends = max_ends[
        starts.searchsorted(offsets + radius - BOUNDARY_MATCH_WORDS, "right")
    ]
    return min_starts.clip(offsets - radius, offsets), max_ends.clip(
        offsets, offsets + radius
    )


def _has_distinct_contexts(
    hashes: np.ndarray,
    excerpt_ids: np.ndarray,
    prev_codes: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Check whether each n-gram's excerpts span multiple preceding words and multiple documents."""
    rows, matched_rows = find_duplicate_pairs(hashes)
    left_ids, right_ids = (
        excerpt_ids.take(indices).astype(np.intp) for indices in (rows, matched_rows)
    )
    differs = np.zeros((2, len(hashes)), bool)
    for flags, values in zip(differs, (prev_codes, doc_ids)):
        flags[matched_rows[values.take(left_ids) != values.take(right_ids)]] = True
    differs_in_both = differs[0] & differs[1]
    differs_in_both[rows] = differs_in_both.take(matched_rows)
    return differs_in_both
