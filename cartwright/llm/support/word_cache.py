"""Cache token ids per word, since a small vocabulary accounts for most of a corpus."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 64 * 2**20

_CHUNK_BYTES = 2**16

WordEncoder = Callable[[pa.BinaryArray], pa.ListArray]
"""Encodes UTF-8 words as lists of 32-bit token ids. A cache must always use the same encoder."""


class WordCache:
    """Word-to-token-id cache that encodes only misses and evicts its newest half when full."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray, encode_words: WordEncoder) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        dictionary_array = texts.values.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of_distinct(dictionary_array.dictionary, encode_words).take(
            dictionary_array.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)

    def _ids_of_distinct(
        self, words: pa.BinaryArray, encode_words: WordEncoder
    ) -> pa.ListArray:
        # Build the hash table on the batch, since it is the smaller side.
        batch_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        chunk_ids = np.cumsum(pc.binary_length(new_words).to_numpy()) // _CHUNK_BYTES
        chunk_offsets = [*np.unique(chunk_ids, return_index=True)[1], len(new_words)]
        new_ids = [
            encode_words(new_words[start:end]) for start, end in pairwise(chunk_offsets)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return token_ids


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
