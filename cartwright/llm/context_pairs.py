"""Candidate pair generation for alignment, avoiding an all-pairs comparison on frequent seeds.

A *span* of a context crosses its seed, is long enough for a passage and has an uncut word (one not
yet covered by a passage). It can only match a source that contains both its endpoints and most of
its words, so sources are looked up by whichever of those is rarest. A pair is aligned if a second
shared run also starts within its contexts.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from cartwright.llm.passages import (
    WORD_CODE_DTYPE,
    PassageConfig,
    find_run_starts,
    hash_words,
)
from cartwright.llm.support.sequences import (
    HASH_MULTIPLIER_32,
    coalesce_batches,
    sliding_window_min,
)

BOUNDARY_MATCH_WORDS = 3
"""Number of words that must match at each end of a passage, to keep unrelated words out."""

FIRST_WAVE = 256
BATCH_GROWTH_FACTOR = 8
"""Number of a seed's occurrences in the first source batch, and the growth of later batches."""

RARITY_FACTOR = 4
"""A word is rare if the most common word in its context occurs in this many times more sources."""

CHUNK_ROWS = 2048
STEP_PAIRS = 65_536
"""Number of contexts, and of context pairs, processed per array operation."""

_LOW_32_BITS_MASK = 2**32 - 1
_MAX_TABLE_BITS = 21


def candidate_pairs(
    terms: PassageConfig,
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    codes: np.ndarray,
    uncut: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """Yield batches of target rows paired with earlier source rows that have the same seed.

    Rows must be sorted by seed and document. A seed's sources are tried in growing batches, earliest
    first. The caller updates ``uncut``, so words covered by one batch are skipped in the next.
    """

    def filter_pairs(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        targets = pairs >> 32
        sources = pairs & _LOW_32_BITS_MASK
        is_valid = (seeds[sources] == seeds[targets]) & (
            doc_ids[sources] < doc_ids[targets]
        )
        for target_rows, source_rows in zip(
            _iter_chunks(targets[is_valid]), _iter_chunks(sources[is_valid])
        ):
            mask = _may_align(
                terms,
                low_bytes[target_rows],
                low_bytes[source_rows],
                uncut[target_rows],
            )
            target_rows = target_rows[mask]
            source_rows = source_rows[mask]
            mask = _has_second_shared_run(terms, codes[target_rows], codes[source_rows])
            yield target_rows[mask], source_rows[mask]

    is_source = np.zeros(len(seeds), bool)
    low_bytes = codes.astype(np.uint8)
    is_source[find_first_occurrences(codes, np.arange(len(codes)))] = True
    ranks = np.arange(len(seeds)) - seeds.searchsorted(seeds)
    start, end = 0, FIRST_WAVE
    while len(active_targets := np.flatnonzero((ranks > start) & uncut.any(axis=1))):
        batch_sources = np.flatnonzero(is_source & (start <= ranks) & (ranks < end))
        if len(batch_sources) > len(active_targets):
            batch_sources = _filter_sources_near_uncut(
                seeds, codes, uncut, active_targets, batch_sources
            )
        if len(batch_sources):
            candidates = _lookup_candidate_pairs(
                terms,
                seeds,
                codes,
                uncut,
                active_targets,
                batch_sources,
                is_crowded=start > 0,
            )
            yield from coalesce_batches(
                (filtered for batch in candidates for filtered in filter_pairs(batch)),
                2 * CHUNK_ROWS,
            )
        start, end = end, BATCH_GROWTH_FACTOR * end


def find_first_occurrences(contexts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index into ``rows`` of the first occurrence of each distinct context."""
    weights = _hash_weights(contexts.shape[1])
    hashes = np.empty(len(rows), np.uint64)
    for row_chunk, hash_chunk in zip(_iter_chunks(rows), _iter_chunks(hashes)):
        hash_chunk[:] = contexts[row_chunk] @ weights
    return np.unique(hashes, return_index=True)[1]


@cache
def _hash_weights(count: int) -> np.ndarray:
    return hash_words(" ".join(map(str, range(count)))) | np.uint64(1)


def _filter_sources_near_uncut(
    seeds: np.ndarray,
    codes: np.ndarray,
    uncut: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
) -> np.ndarray:
    """Keep sources that may contain a target endpoint with an uncut word on its seed-facing side."""
    bits = min((256 * len(targets) * codes.shape[1]).bit_length(), _MAX_TABLE_BITS + 2)
    is_endpoint = np.zeros(2**bits, bool)

    def hash_to_slots(rows: np.ndarray) -> np.ndarray:
        return (
            _hash_seed_ngrams(seeds[rows], codes[rows].T.copy(), BOUNDARY_MATCH_WORDS)
            >> 32 - bits
        )

    for rows in _iter_chunks(targets):
        before, after = np.split(uncut[rows].T, 2)
        starts = np.logical_or.accumulate(before[::-1])[BOUNDARY_MATCH_WORDS - 1 :][
            ::-1
        ]
        ends = np.logical_or.accumulate(after)[BOUNDARY_MATCH_WORDS - 1 :]
        is_endpoint[hash_to_slots(rows)[np.vstack([starts, ends])]] = True
    return np.concatenate(
        [
            rows[is_endpoint.take(hash_to_slots(rows)).any(axis=0)]
            for rows in _iter_chunks(sources)
        ]
    )


def _lookup_candidate_pairs(
    terms: PassageConfig,
    seeds: np.ndarray,
    codes: np.ndarray,
    uncut: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    is_crowded: bool,
) -> Iterator[np.ndarray]:
    """Yield row pairs that differ in the word before the seed and share a queried signature.

    The *signatures* of a context are the hashes of its possible endpoints. With many sources
    (``is_crowded``) it pays to also key them by position, and to add single words. Signatures are
    counted in a hash table, whose collisions can cause false positives but no false negatives.

    A pair is packed with its target in the high 32 bits and its source in the low 32. Pairs are
    sorted, so a target sees its earliest source first, whichever other seeds share its bucket.
    """
    prev_words = codes[:, terms.context_words - 1]
    max_shift = terms.max_gap_edits
    bits = min((4 * len(sources) * codes.shape[1]).bit_length(), _MAX_TABLE_BITS)
    # Rank rows by the word before the seed, so rows that share it form a contiguous range of ranks.
    prev_word_order = np.argsort(prev_words)
    ranks = np.empty(len(prev_words), np.int64)
    ranks[prev_word_order] = np.arange(len(prev_words))
    group_bounds = np.append(
        find_run_starts(prev_words[prev_word_order]), len(prev_words)
    )
    group_ids = np.arange(len(group_bounds) - 1).repeat(np.diff(group_bounds))[ranks]
    # Each slot stores a tag for the preceding word that all its sources share: 0 if empty, 1 if mixed.
    group_tags = (group_ids + 2).astype(np.min_scalar_type(len(group_bounds)))
    slot_counts = np.zeros(2**bits, np.float32)
    slot_tags = np.zeros(2**bits, group_tags.dtype)
    is_queried = np.zeros(2**bits, bool)

    def iter_signatures(
        selected_rows: np.ndarray, *shifts: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in _iter_chunks(selected_rows):
            words = codes[rows].T.copy()
            signatures = _hash_seed_ngrams(seeds[rows], words, BOUNDARY_MATCH_WORDS)
            if is_crowded:
                bands = (
                    (np.arange(len(signatures))[:, None] + shift) // (2 * max_shift + 1)
                    for shift in shifts
                )
                endpoints = (
                    signatures + band.astype(WORD_CODE_DTYPE) * HASH_MULTIPLIER_32
                    for band in bands
                )
                signatures = np.vstack(
                    [*endpoints, _hash_seed_ngrams(seeds[rows], words, 1)]
                )
            yield rows, signatures, (signatures >> 32 - bits).astype(np.intp)

    def pack_keys(
        row_ids: np.ndarray, signatures: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        mask[1:] &= ~mask[:-1] | (signatures[1:] != signatures[:-1])
        indices = np.flatnonzero(mask)
        return signatures.take(indices).astype(np.int64) << 32 | row_ids.take(
            indices % len(row_ids)
        )

    for rows, _, slots in iter_signatures(sources, -max_shift, max_shift):
        tags, slots = np.tile(group_tags[rows], len(slots)), slots.ravel()
        old_tags = slot_tags.take(slots)
        slot_tags[slots] = tags
        slot_tags[
            slots[(slot_tags.take(slots) != tags) | (old_tags != tags) & (old_tags > 0)]
        ] = 1
        np.add.at(slot_counts, slots, np.float32(1))
    queries = []
    for rows, signatures, slots in iter_signatures(targets, 0):
        source_counts = slot_counts.take(slots) * (
            slot_tags.take(slots) != group_tags[rows]
        )
        select = _select_rarest_signatures if is_crowded else _select_rarer_endpoints
        queries.append(
            pack_keys(
                rows, signatures, select(terms, source_counts, uncut[rows].T.copy())
            )
        )
    if not len(queries := np.concatenate(queries)):
        return
    queries = _deduplicate_sorted(queries << 32 | queries >> 32 & _LOW_32_BITS_MASK)
    is_queried[queries.astype(WORD_CODE_DTYPE) >> 32 - bits] = True
    source_signatures = iter_signatures(sources, -max_shift, max_shift)
    postings = [
        pack_keys(ranks[rows], signatures, is_queried.take(slots))
        for rows, signatures, slots in source_signatures
    ]
    postings = _deduplicate_sorted(np.concatenate(postings))
    pending = queries[:0]
    for query_idx, posting_idx in _join_keys_excluding_ranges(
        queries << 32 | group_ids[queries >> 32], postings, group_bounds
    ):
        pairs = (
            queries[query_idx] >> 32 << 32
            | prev_word_order[postings[posting_idx] & _LOW_32_BITS_MASK]
        )
        pairs = _deduplicate_sorted(np.append(pending, pairs))
        complete, pending = np.split(pairs, [pairs.searchsorted(pairs[-1] >> 32 << 32)])
        yield complete
    yield pending


def _hash_seed_ngrams(seeds: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Hash the seed with each word n-gram: first those before the seed, then those from it onward.

    Here and below, axis 0 is the word position and axis 1 is the context.
    """
    sides = words.reshape(2, -1, len(seeds))
    count = max(sides.shape[1] - length + 1, 0)
    hashes = (
        seeds.astype(WORD_CODE_DTYPE)
        + np.arange(2, dtype=WORD_CODE_DTYPE)[:, None, None]
    ).repeat(count, axis=1)
    for offset in range(length):
        hashes += sides[:, offset : offset + count]
        hashes *= HASH_MULTIPLIER_32
    return hashes.reshape(2 * count, len(seeds))


def _select_rarer_endpoints(
    terms: PassageConfig, holders: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Select the endpoint of each span that has the lower source count in ``holders``."""
    starts, ends = _split_by_endpoint(terms, holders, np.finfo(holders.dtype).max)
    use_start = starts <= _max_over_endpoints(terms, ends, uncut)
    use_end = ends < _max_over_endpoints(terms, starts[::-1], uncut[::-1])[::-1]
    return _stack_by_signature(use_start, use_end) & (holders > 0)


def _select_rarest_signatures(
    terms: PassageConfig, holders: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Select the cheaper of two sets of signatures for each context.

    One is the rarer endpoint of every span. The other is the rare words, plus the rarer endpoint
    of each span that can match without any rare word.
    """
    endpoint_counts, word_counts = np.split(holders, [len(holders) - len(uncut)])
    selected = np.vstack(
        [_select_rarer_endpoints(terms, endpoint_counts, uncut), np.zeros_like(uncut)]
    )
    cost = (holders * selected).sum(axis=0)
    expensive = np.flatnonzero(cost > FIRST_WAVE)
    endpoint_counts, word_counts, uncut = (
        array.take(expensive, axis=1) for array in (endpoint_counts, word_counts, uncut)
    )

    is_common = RARITY_FACTOR * word_counts > word_counts.max(axis=0)
    starts, ends = _split_by_endpoint(terms, endpoint_counts > 0, True)
    needs_no_rare_word = _stack_by_signature(
        starts & _meets_min_identity(terms, is_common, ends, uncut),
        ends
        & _meets_min_identity(terms, is_common[::-1], starts[::-1], uncut[::-1])[::-1],
    )
    alternative = np.vstack(
        [
            _select_rarer_endpoints(terms, endpoint_counts * needs_no_rare_word, uncut),
            ~is_common,
        ]
    )
    is_cheaper = (holders[:, expensive] * alternative).sum(axis=0) < cost[expensive]
    selected[:, expensive[is_cheaper]] = alternative[:, is_cheaper]
    return selected & (holders > 0)


def _may_align(
    terms: PassageConfig, targets: np.ndarray, sources: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Check, per context pair, whether enough words of a span match at nearby positions."""
    max_shift = terms.max_gap_edits
    targets = targets.T.astype(np.uint8, "C")
    sources = np.pad(sources.T.astype(np.uint8, "C"), ((max_shift, max_shift), (0, 0)))
    is_match = np.zeros(targets.shape, bool)
    for offset in range(2 * max_shift + 1):
        is_match |= targets == sources[offset : offset + len(targets)]
    return _meets_min_identity(terms, is_match, True, uncut.T.copy()).any(axis=0)


def _has_second_shared_run(
    terms: PassageConfig, targets: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Check, per context pair, whether another shared run starts at a similar offset from the seed."""
    max_shift = terms.max_gap_edits
    size = targets.shape[1]
    found = np.zeros(len(targets), bool)
    targets = targets.T.copy()
    sources = sources.T.copy()
    for shift in range(-max_shift, max_shift + 1):
        start, end = max(-shift, 0), size - max(shift, 0)
        is_match = targets[start:end] == sources[start + shift : end + shift]
        is_run_start = (
            sliding_window_min(is_match[1:], BOUNDARY_MATCH_WORDS)
            & ~is_match[:-BOUNDARY_MATCH_WORDS]
        )
        if not shift:
            is_run_start[terms.context_words - 1 : terms.context_words] = False
        found |= is_run_start.any(axis=0)
    return found


def _meets_min_identity(
    terms: PassageConfig,
    is_match: np.ndarray,
    is_end: np.ndarray | bool,
    uncut: np.ndarray,
) -> np.ndarray:
    """Check, per start position, whether a span to an allowed end has enough matching words."""
    prefix_scores = np.full(
        (len(is_match) + 1, is_match.shape[1]), len(is_match) + 1, np.float32
    )
    for pos, score in enumerate(is_match - np.float32(terms.min_identity)):
        np.add(prefix_scores[pos], score, out=prefix_scores[pos + 1])
    radius = terms.context_words
    tolerance = 1e-6 * len(is_match) ** 2
    return (
        prefix_scores[: radius + 1]
        <= _max_over_endpoints(terms, prefix_scores[radius:] * is_end, uncut)
        + tolerance
    )


def _max_over_endpoints(
    terms: PassageConfig, end_values: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Return, per start position, the maximum value over the ends of its spans, or 0 if it has none."""
    radius = terms.context_words
    suffix_max = end_values.copy()
    for pos in reversed(range(radius)):
        np.maximum(suffix_max[pos], suffix_max[pos + 1], out=suffix_max[pos])
    starts = np.arange(radius + 1, dtype=np.min_scalar_type(radius))[:, None]
    # A span with no uncut word before the seed must extend past the first uncut word after it.
    has_uncut = starts < (uncut[:radius] * starts[1:]).max(axis=0)
    max_past_uncut = np.maximum(
        has_uncut * suffix_max[0], (suffix_max[1:] * uncut[radius:]).max(axis=0)
    )
    min_ends = np.maximum(np.arange(radius + 1) + terms.min_words - radius, 0)
    return np.minimum(suffix_max[min_ends], max_past_uncut)


def _split_by_endpoint(
    terms: PassageConfig, values: np.ndarray, seed_value: object
) -> np.ndarray:
    """Split per-signature values into arrays indexed by span start and by span end.

    An endpoint right at the seed needs no signature and gets ``seed_value``.
    """
    starts, ends = endpoints = np.zeros(
        (2, terms.context_words + 1, values.shape[1]), values.dtype
    )
    starts[:-BOUNDARY_MATCH_WORDS], ends[BOUNDARY_MATCH_WORDS:] = np.split(values, 2)
    starts[-1] = ends[0] = seed_value
    return endpoints


def _stack_by_signature(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.vstack([starts[:-BOUNDARY_MATCH_WORDS], ends[BOUNDARY_MATCH_WORDS:]])


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + CHUNK_ROWS]
        for start in range(0, len(values), CHUNK_ROWS)
    )


def _join_keys_excluding_ranges(
    queries: np.ndarray, keys: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join ``queries`` to the sorted ``keys`` on their high 32 bits, yielding index pairs.

    The low 32 bits of a query select a range in ``bounds``. Keys whose low 32 bits fall in that
    range are excluded.
    """
    # Searching in sorted order is much faster, as each search leaves the next one's path in the cache.
    queries, inverse = np.unique(queries, return_inverse=True)
    search = keys.searchsorted
    prefixes = queries >> 32 << 32
    excluded = queries & _LOW_32_BITS_MASK
    lows = [search(prefixes), search(prefixes | bounds[excluded + 1])]
    highs = [search(prefixes | bounds[excluded]), search(prefixes | _LOW_32_BITS_MASK)]
    lows, highs = (np.column_stack(limits)[inverse].ravel() for limits in (lows, highs))
    ends = np.cumsum(highs - lows)
    total = (highs - lows).sum()
    for start in range(0, total, STEP_PAIRS):
        pair_idx = np.arange(start, min(start + STEP_PAIRS, total))
        range_idx = ends.searchsorted(pair_idx, "right")
        yield range_idx // 2, highs[range_idx] - ends[range_idx] + pair_idx


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_starts(values)]
