"""Vectorized operations on the characters or words of a text."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts.cumsum() + counts, counts
    )


def isin_small_set(values: np.ndarray, members: Sequence[int]) -> np.ndarray:
    """Test each value for membership in a small set. Unlike ``np.isin``, sorts only ``members``."""
    members = np.sort(np.array(members, values.dtype))
    if not len(members):
        return np.zeros(len(values), bool)
    return members.take(members.searchsorted(values), mode="clip") == values


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], max_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive columnar batches up to ``max_rows``. Larger batches pass through."""
    pending, pending_rows = [], 0

    def flush() -> list[np.ndarray]:
        columns = [
            np.concatenate(chunks) if len(chunks) > 1 else chunks[0]
            for chunks in zip(*pending)
        ]
        pending.clear()
        return columns

    for batch in batches:
        if pending and pending_rows + len(batch[0]) > max_rows:
            yield flush()
            pending_rows = 0
        if len(batch[0]):
            pending.append(batch)
            pending_rows += len(batch[0])
    if pending:
        yield flush()


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` values."""
    return _reduce_sliding_windows(
        values.astype(np.uint64, copy=False), length, _combine_hashes
    )


def sliding_window_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    return _reduce_sliding_windows(values, length, np.minimum)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, leftmost on ties.

    Two sequences that share a full window select the same hash from it (Schleimer, Wilkerson and
    Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """
    if len(hashes) < window:
        return np.empty(0, np.int64)
    offsets = np.zeros(len(hashes), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        is_right_smaller = hashes[step:] < hashes[:-step]
        offsets = (
            offsets[:-step] * ~is_right_smaller
            + (offsets[step:] + step) * is_right_smaller
        )
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return offsets + np.arange(len(offsets))


def find_duplicate_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-axis positions of duplicate hashes and the start offset of each group.

    A direct sort is several times faster than an argsort, so each hash drops its upper bits to make
    room for its position. The resulting collisions can merge groups but never split one.
    """
    position_bits = hashes.shape[-1].bit_length()
    keys = (
        hashes.view(np.int64) << position_bits | np.arange(hashes.shape[-1])
    ).ravel()
    keys.sort()
    hashes = keys >> position_bits
    is_start = np.ones(len(keys) + 1, bool)
    is_start[1:-1] = hashes[1:] != hashes[:-1]
    duplicates = np.flatnonzero(~(is_start[:-1] & is_start[1:]))
    return keys[duplicates] & 2**position_bits - 1, np.flatnonzero(is_start[duplicates])


def find_duplicate_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair the position of each duplicate 32-bit hash with that of its group's representative.

    Each hash table slot stores one entry. Different hashes that collide with it are rehashed and
    retried in a smaller table.
    """
    positions = np.arange(len(hashes))
    pairs = [(positions[:0], positions[:0])]
    while len(hashes):
        bits = len(hashes).bit_length() + 1
        indices = np.arange(len(hashes), dtype=np.int32)
        slots = (hashes >> 32 - bits).astype(np.intp)
        table = np.empty(2**bits, np.int32)
        table[slots] = indices
        representatives = table.take(slots)
        collisions = np.flatnonzero(representatives != indices)
        representatives = representatives.take(collisions).astype(np.intp)
        is_equal = hashes.take(collisions) == hashes.take(representatives)
        pairs.append(
            (
                positions.take(collisions[is_equal]),
                positions.take(representatives[is_equal]),
            )
        )
        collisions = collisions[~is_equal]
        positions = positions.take(collisions)
        hashes = hashes.take(collisions) * HASH_MULTIPLIER_32
    return tuple(map(np.concatenate, zip(*pairs)))


def _reduce_sliding_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window by combining smaller windows pairwise, in O(log length) passes."""
    if len(values) < length:
        return values[:0]
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _HASH_MULTIPLIER_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed
