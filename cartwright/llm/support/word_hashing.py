"""Vectorized XXH3 hashing of the words in a batch of texts, avoiding a Python call per word.

Words of up to 16 bytes use array implementations of the three XXH3 short-input cases. The few
longer words fall back to the ``xxhash`` package. All hashes match that package's output.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cartwright.llm.support.word_cache import flatten_to_bytes

_CHUNK_BYTES = 2**18
"""Bytes of text per chunk, small enough for the working arrays to fit in the CPU cache."""


def iter_word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the first row index, word hashes and per-text word offsets for each chunk of texts.

    Words are split on ASCII whitespace. Texts must not be null.
    """
    content, offsets = flatten_to_bytes(texts.cast(pa.binary()))
    chunk_starts = np.unique(offsets[:-1] // _CHUNK_BYTES, return_index=True)[1]
    for first_row, end_row in pairwise([*chunk_starts.tolist(), len(texts)]):
        text_offsets = offsets[first_row : end_row + 1]
        joined = b" ".join(
            [b"", *(content[a:b] for a, b in pairwise(text_offsets.tolist())), b" " * 8]
        )
        codes = np.frombuffer(joined, np.uint8)
        is_space = (codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t"))
        starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        word_offsets = starts.searchsorted(
            text_offsets - text_offsets[0] + np.arange(len(text_offsets))
        )
        yield first_row, _hash_words(joined, starts + 1, ends - starts), word_offsets


def hashed_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows as tuples, with ``text`` replaced by its word hashes."""
    word_hashes = (
        hashes[start:end]
        for _, hashes, offsets in iter_word_hashes(batch["text"])
        for start, end in pairwise(offsets.tolist())
    )
    names = batch.schema.names
    return zip(
        *(word_hashes if name == "text" else batch[name].to_pylist() for name in names)
    )


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for min_length, max_length, width, hash_fn in (
        (1, 3, 4, _hash_tiny_words),
        (4, 8, 4, _hash_short_words),
        (9, 16, 8, _hash_medium_words),
    ):
        indices = np.flatnonzero((min_length <= lengths) & (lengths <= max_length))
        unaligned_view = np.ndarray(
            len(content) - width + 1, f"<u{width}", content, strides=1
        )
        start, length = starts[indices], lengths[indices]
        tail_start = start + length - min(min_length, width)
        head, tail = (
            unaligned_view[offsets].astype(np.uint64) for offsets in (start, tail_start)
        )
        hashes[indices] = hash_fn(head, tail, length.astype(np.uint64))
    long_indices = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    digests = (
        xxh3_64_intdigest(content[start : start + length]) for start, length in spans
    )
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def _hash_tiny_words(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    middle = head >> (length >> 1 << 3) & 0xFF
    mixed = (
        middle << 24 | (head & 0xFF) << 16 | length << 8 | tail & 0xFF
    ) ^ 0x87275A9B
    mixed *= 0xC2B2AE3D27D4EB4F
    mixed ^= mixed >> 29
    mixed *= 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _hash_short_words(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    mixed = (head << 32 | tail) ^ 0xC73AB174C5ECD5A2
    mixed ^= (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    mixed *= 0x9FB21C651E98DF25
    mixed ^= (mixed >> 35) + length
    mixed *= 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _hash_medium_words(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    head = head ^ 0x6782737BEA4239B9
    tail = tail ^ 0xAF56BC3B0996523A
    mixed = (
        length + head.byteswap() + tail + (head * tail ^ _multiply_high_64(head, tail))
    )
    mixed ^= mixed >> 37
    mixed *= 0x165667919E3779F9
    return mixed ^ mixed >> 32


def _multiply_high_64(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (a_high, a_low), (b_high, b_low) = ((x >> 32, x & 2**32 - 1) for x in (a, b))
    cross = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high + (cross >> 32) + (a_low * b_high + (cross & 2**32 - 1) >> 32)
    )
