"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. No normalisation is applied, and
out-of-vocabulary characters fall back to their UTF-8 bytes, so the round trip is lossless.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from cartwright.llm.double_array import DoubleArrayTrie
from cartwright.llm.support.word_cache import WordCache, flatten_to_bytes
from cartwright.llm.support.workers import make_batch_udf

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

FALLBACK_PENALTY = 10.0
"""A byte-fallback character scores this much below the least likely piece."""


class UnigramVocabulary:
    """Pieces with their ids and log scores, plus the 256 byte-fallback ids.

    ``control_ids``, such as the sentence boundary tokens, decode to an empty string.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError("Byte fallback needs an id for each of the 256 bytes")
        # Match on real spaces so that a literal marker in the input is not treated as a space.
        id_to_bytes = {
            piece_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {piece_bytes: piece_id for piece_id, piece_bytes in id_to_bytes.items()}
        )
        self._scores = np.zeros(max(pieces, default=0) + 1)
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        self._byte_ids = np.array(byte_ids, np.int32)
        self._spans_words = any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in id_to_bytes.values()
        )

        id_to_bytes |= {byte_id: bytes([byte]) for byte, byte_id in enumerate(byte_ids)}
        id_to_bytes |= dict.fromkeys(control_ids, b"")
        # Reserve one extra entry after the last id for all out-of-range ids.
        ids = range(max(id_to_bytes) + 2)
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, UNKNOWN_TEXT.encode()) for piece_id in ids]
        )

    @classmethod
    def from_model_file(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces and scores from a SentencePiece model with byte fallback."""
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: (model.id_to_piece(piece_id), model.get_score(piece_id))
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        byte_ids = sorted(filter(model.is_byte, ids), key=model.id_to_piece)
        return cls(pieces, byte_ids, list(filter(model.is_control, ids)))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids, prepending a space so the first word is like any other."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = flatten_to_bytes(prefixed.fill_null(""))
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        words_per_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )
        ids = self._words.encode(words_per_text, self._encode_words)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.values.fill_null(unknown_id).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        data, offsets = flatten_to_bytes(piece_bytes)
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(" ")
            for start, end in pairwise(offsets[ids.offsets.to_numpy()].tolist())
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def _words(self) -> WordCache:
        return WordCache()

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Build one lattice of piece and byte edges for all words and return the best path's ids."""
        data, offsets = flatten_to_bytes(words)
        positions = np.arange(len(data), dtype=np.int32)
        piece_edges = self._trie.occurrences(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        fallback_edges = (positions, positions + 1, self._byte_ids[data])
        starts, ends, ids = map(np.concatenate, zip(fallback_edges, *piece_edges))
        is_lead_byte = (data & 0xC0) != 0x80
        fallback_scores = is_lead_byte * (self._scores.min() - FALLBACK_PENALTY)
        scores = np.concatenate([fallback_scores, self._scores[ids[len(data) :]]])
        path = find_viterbi_path(starts, ends, scores, len(data))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[path], offsets), ids[path]
        )


def find_viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices, in order, of the highest-scoring path from 0 to ``size``.

    The lattice splits into independent segments at each *cut point*, a position that no edge spans.
    All segments advance together, one position per step. Ties go to the last edge listed.
    """
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    is_cut_point = np.cumsum(span_deltas) == 0
    steps = ends - np.maximum.accumulate(np.arange(size + 1) * is_cut_point)[starts]
    origins = np.where(is_cut_point[starts], 0, starts)
    best_scores = np.append(0.0, np.full(size, -np.inf))
    edges_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(np.cumsum(np.bincount(steps)).tolist()):
        edges = edges_by_step[start:end]
        np.maximum.at(
            best_scores, ends[edges], best_scores[origins[edges]] + scores[edges]
        )

    best_edges = np.flatnonzero(best_scores[origins] + scores == best_scores[ends])
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        on_path[positions] = True
        positions = origins[backpointers[positions]]
        positions = positions[positions > 0]
    return backpointers[on_path]


class UnigramCodec:
    """Shuffle-free encode and decode column functions over a vocabulary that is broadcast once."""

    def __init__(self, spark: SparkSession, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode each full text to token ids. Null stays null; empty text gives an empty array."""
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.Array) -> pa.Array:
            return vocabulary.value.encode(batch)

        return make_batch_udf(encode_batch, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode id arrays to text. Null stays null; null or unknown ids become ``UNKNOWN_TEXT``."""
        vocabulary = self._vocabulary

        def decode_batch(batch: pa.Array) -> pa.Array:
            return vocabulary.value.decode(batch)

        return make_batch_udf(decode_batch, "string")(ids)
