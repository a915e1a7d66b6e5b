"""Per-word seed generation for ``find_fuzzy_repeats``, and the packed row format for the shuffle.

Seeds are generated for a batch of texts at once: ``words`` holds their concatenated word hashes
and ``bounds`` the start offset of each text. A seed is *active* if it is near an uncut word (one
not yet covered by a passage).
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from cartwright.llm.passages import (
    WORD_CODE_DTYPE,
    PassageConfig,
    find_run_starts,
    hash_words,
)
from cartwright.llm.support.sequences import (
    coalesce_batches,
    hash_ngrams,
    concat_ranges,
)
from cartwright.llm.support.word_hashing import iter_word_hashes

TAIL_WORDS = 3
"""Number of words after a seed that must match for a hit. With one extra, they fit in four bytes."""

PACKED_SEEDS = 2**19
"""Approximate number of seeds partitioned into buckets at a time."""

PACKED_SCHEMA = "bucket int, widths binary, planes binary"

_FIELD_DTYPES = (np.int64, np.int64, np.int32, np.bool_)
"""Types of a seed's shuffled fields: key, document ID, word position and active flag."""


def get_tail_length(terms: PassageConfig) -> int:
    """Return the number of words after a seed that must match for a seed hit."""
    return min(TAIL_WORDS, terms.sure_words - 1, terms.sure_runs - 1)


def min_seed_hits(terms: PassageConfig) -> int:
    """Return the number of seed hits that every passage is guaranteed to have.

    A passage's last shared seeds have no matching tail. Neither do those before two nearby edits,
    but such edits invalidate correspondingly fewer seeds.
    """
    return terms.sure_runs - get_tail_length(terms)


def get_padding_codes(doc_ids: list[int]) -> np.ndarray:
    """Return a padding code per document, used beyond its ends and matching no other text."""
    return ~hash_words(" ".join(map(str, doc_ids))).astype(WORD_CODE_DTYPE)


def tailed_seeds(
    terms: PassageConfig, texts: pa.RecordBatch, words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return all seeds, keyed by two bytes of the seed hash and one byte per following word."""
    doc_ids = texts["doc_id"].to_numpy()
    tail_bytes = get_tail_length(terms) + 1
    counts = np.maximum(np.diff(bounds) - terms.sure_words + 1, 0)
    indices = concat_ranges(bounds[:-1], counts)
    seeds = hash_ngrams(words, terms.sure_words).view(np.int64).take(indices)
    padding = get_padding_codes(doc_ids.tolist()).astype(np.uint8).repeat(tail_bytes)
    padded = np.insert(words.astype(np.uint8), bounds[1:].repeat(tail_bytes), padding)
    tails = np.zeros(len(padded) - tail_bytes + 1, WORD_CODE_DTYPE)
    for offset in range(tail_bytes):
        tails = tails << 8 | padded[offset : offset + len(tails)]
    tail_offsets = terms.sure_words + tail_bytes * np.arange(len(counts))
    keys = (seeds >> 48 & 0xFFFF) << 8 * tail_bytes | tails.take(
        indices + tail_offsets.repeat(counts)
    )
    positions = (indices - bounds[:-1].repeat(counts)).astype(np.int32)
    is_active = _is_near_uncut(texts["passages"], bounds, 2 * terms.context_words)
    return seeds, keys, doc_ids.repeat(counts), positions, is_active.take(indices)


def suspect_seeds(
    terms: PassageConfig, texts: pa.RecordBatch, words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the seeds whose context contains enough of the seed hits in the ``places`` column.

    A key is the high 32 bits of the seed hash plus the code of the preceding word. Seeds that
    collide on those bits are distinguished later.
    """
    radius = terms.context_words
    extra_hits = min_seed_hits(terms) - 1
    doc_ids = texts["doc_id"].to_numpy()
    starts, ends = texts["places"].flatten().to_numpy().reshape(-1, 2).T
    doc_idx = np.arange(len(doc_ids)).repeat(
        texts["places"].value_lengths().to_numpy() // 2
    )
    hits = concat_ranges(bounds[doc_idx] + starts, ends - starts)
    doc_idx = doc_idx.repeat(ends - starts)

    # Each window of enough hits lies in the context of one range of seeds, and these ranges ascend.
    windows = np.flatnonzero(
        doc_idx[extra_hits:] == doc_idx[: len(doc_idx[extra_hits:])]
    )
    doc_idx = doc_idx[windows]
    ends = (
        np.minimum(hits[windows] + radius, bounds[doc_idx + 1] - terms.sure_words) + 1
    )
    starts = np.maximum(hits[windows + extra_hits] - radius + 1, bounds[doc_idx])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    counts = np.maximum(ends - starts, 0)
    indices = concat_ranges(starts, counts)
    doc_idx = doc_idx.repeat(counts)

    seeds = hash_ngrams(words, terms.sure_words).view(np.int64).take(indices)
    positions = (indices - bounds[doc_idx]).astype(np.int32)
    prev_words = np.where(
        positions,
        words[indices - 1].astype(WORD_CODE_DTYPE),
        get_padding_codes(doc_ids.tolist())[doc_idx],
    )
    is_active = _is_near_uncut(texts["passages"], bounds, radius)
    return (
        seeds,
        seeds >> 32 << 32 | prev_words,
        doc_ids[doc_idx],
        positions,
        is_active.take(indices),
    )


def packed_seeds(
    seeded: Callable, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Pack many seeds of a bucket into each row, as a row per word would cost Spark far more.

    A row's ``planes`` hold all first bytes of a field, then all second bytes and so on, so small
    numbers compress well. Bytes beyond the fields' ``widths`` are all zero and are omitted.
    """

    def iter_bucketed_seeds() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for start, words, bounds in iter_word_hashes(batch["text"]):
                seeds, *fields = seeded(
                    batch.slice(start, len(bounds) - 1), words, bounds
                )
                bucket_ids = seeds - seeds // buckets * buckets
                yield bucket_ids.astype(np.min_scalar_type(buckets)), *fields

    return map(_pack_seeds, coalesce_batches(iter_bucketed_seeds(), PACKED_SEEDS))


def unpack_seeds(bucket: pa.Table) -> list[np.ndarray]:
    """Unpack a bucket's seeds into keys, document IDs, word positions and active flags."""
    rows = []
    for widths, payload in zip(bucket["widths"].to_pylist(), bucket["planes"]):
        planes = np.frombuffer(payload.as_buffer(), np.uint8).reshape(sum(widths), -1)
        rows.append(
            [
                planes[start:end]
                for start, end in pairwise(accumulate(widths, initial=0))
            ]
        )
    return [
        _from_byte_planes(chunks, dtype)
        for chunks, dtype in zip(zip(*rows), _FIELD_DTYPES)
    ]


def _is_near_uncut(passages: pa.Array, bounds: np.ndarray, radius: int) -> np.ndarray:
    """Flag each word ``i`` that has a word in ``[i - radius, i + radius)`` outside all passages.

    A text's passages are sorted and do not overlap, but they may be adjacent.
    """
    is_near = np.ones(bounds[-1], bool)
    bounds = bounds.tolist()
    for doc_start, doc_end, doc_passages in zip(
        bounds, bounds[1:], passages.to_pylist()
    ):
        start = end = doc_start
        for passage in doc_passages or ():
            if doc_start + passage["first_word"] > end:
                start = doc_start + passage["first_word"] + radius
            end = doc_start + passage["end_word"]
            is_near[start : doc_end if end >= doc_end else max(end - radius + 1, 0)] = (
                False
            )
    return is_near


def _pack_seeds(columns: list[np.ndarray]) -> list:
    bucket_ids, *fields = columns
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids.take(order))
    planes = [_to_byte_planes(field.take(order)) for field in fields]
    widths, planes = bytes(map(len, planes)), np.vstack(planes)
    payloads = [
        chunk.ravel().tobytes() for chunk in np.split(planes, starts[1:], axis=1)
    ]
    return [
        bucket_ids[order[starts]].astype(np.int32),
        [widths] * len(payloads),
        payloads,
    ]


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    width = (int(values.view(f"u{values.itemsize}").max()).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(len(values), -1).T[:width].copy()


def _from_byte_planes(chunks: tuple[np.ndarray, ...], kind: type) -> np.ndarray:
    bounds = list(accumulate((chunk.shape[1] for chunk in chunks), initial=0))
    planes = np.zeros((max(map(len, chunks)), bounds[-1]), np.uint8)
    for chunk, start, end in zip(chunks, bounds, bounds[1:]):
        planes[: len(chunk), start:end] = chunk
    values = np.zeros(bounds[-1], kind)
    for byte_idx, plane in enumerate(planes):
        values.view(np.uint8)[byte_idx :: values.itemsize] = plane
    return values
