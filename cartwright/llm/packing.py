"""Pack tokenised documents into training sequences with minimal padding.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_chunks`` assigns each chunk to a
sequence, and ``assemble_sequences`` concatenates the chunks of each sequence. Token ids are stored
in ``binary`` columns as little-endian uint32 values, the format that training code memory-maps.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwright.llm.cutting_stock import Pattern, solve_cutting_stock
from cartwright.llm.support.frames import deduplicate_by_id
from cartwright.llm.support.word_cache import WordCache
from cartwright.llm.support.workers import map_batches
from cartwright.operators.ordered import with_row_number
from cartwright.sources.scratch import materialize

SEQUENCE_LENGTH = 4096

_WORDS_PER_CALL = 64
_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


class TextEncoder:
    """Serialisable wrapper around a ``tokenizers`` tokenizer file, for use on executors.

    Set ``drops_white_space`` only if the tokenizer treats whitespace purely as a word boundary.
    Each distinct word is then encoded once and cached, giving the same ids at a much lower cost.
    """

    def __init__(self, tokenizer_path: str, drops_white_space: bool = False) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._drops_white_space = drops_white_space

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text without truncation or special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self._drops_white_space:
            return self._words.encode(
                pc.ascii_split_whitespace(texts), self._encode_words
            )
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache()

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in batches to amortise call overhead, then split the ids by word offset."""
        word_list = words.cast(pa.string()).to_pylist()
        ids = []
        batch_offsets = []
        for batch_start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = accumulate((len(word) + 1 for word in batch[:-1]), initial=0)
            token_starts = [start for start, _ in encoding.offsets]
            batch_offsets.append(
                len(ids) + np.searchsorted(token_starts, list(word_starts))
            )
            ids += encoding.ids
        offsets = np.concatenate([*batch_offsets, [len(ids)]])
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def tokenize_and_chunk(
    documents: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split it every ``sequence_length`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in its document), ``length``,
    ``doc_tokens`` and ``token_ids``; other input columns are ignored. A null or empty text yields
    only the EOS token. Rows are deduplicated by ``doc_id``, keeping the minimum text. Each row with
    a null id is treated as a separate document.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            encoded = broadcast_encoder.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            doc_tokens = np.diff(offsets) + 1
            row_idx = np.repeat(
                np.arange(len(doc_tokens)), -(-doc_tokens // sequence_length)
            )
            starts = (
                np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            ) * sequence_length
            lengths = np.minimum(doc_tokens[row_idx] - starts, sequence_length)
            chunk_bytes = [
                chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            yield batch["doc_id"].take(row_idx), starts, lengths, doc_tokens[
                row_idx
            ], chunk_bytes

    deduped_df = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return map_batches(deduped_df, generate_chunks, _CHUNK_SCHEMA)


def pack_chunks(
    chunks_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, granularity: int = 8
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and ``offset``, with no gaps between chunks.

    Lengths are rounded up to multiples of ``granularity`` and counted. The cutting-stock plan for
    that histogram has one slot per chunk. Chunks are ranked by rounded length, ``doc_id`` and
    ``start`` in a distributed sort, and the nth chunk is assigned to the nth slot. Only the
    histogram and the plan are held on the driver; neither grows with the corpus.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved.
    Raises ``ValueError`` if a ``length`` is null, below 1 or above ``sequence_length``.
    """
    capacity, remainder = divmod(sequence_length, granularity)
    if remainder:
        raise ValueError("The granularity must divide the sequence length")
    size = F.zeroifnull(F.ceil(F.col("length") / granularity)).alias("size")
    unassigned_df = chunks_df.drop("sequence_id", "offset")
    sized_df = materialize(unassigned_df.select(size, F.struct("*").alias("piece")))
    plan = solve_cutting_stock(
        dict(sized_df.groupBy("size").count().collect()), capacity
    )

    ranked_df = with_row_number(
        sized_df, ["size", "piece.doc_id", "piece.start"], "rank", start=0
    )
    assigned_df = ranked_df.join(
        F.broadcast(_build_slot_ranges(chunks_df.sparkSession, plan)), "size"
    ).filter("rank >= first_rank AND rank < end_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    return assigned_df.withColumn("sequence_id", sequence_id).select(
        "piece.*", "sequence_id", offset.alias("offset")
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Each row has ``token_ids``, the unpadded ``length``, and chunk metadata in ``pieces``, whose
    offsets give the boundaries for an attention mask. A sequence is padded to ``sequence_length``
    unless its length is a power of two, in which case it can be batched without padding.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "token_ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        sequence_length - F.col("length")
    )
    padding = F.unhex(
        F.repeat(F.lit(struct.pack("<I", pad_id).hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("token_ids"),
        "length",
        F.transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _build_slot_ranges(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Build a lookup table of the chunk rank range assigned to each size in each pattern."""
    allocations_by_size = defaultdict(list)
    first_sequence = 0
    for pattern in plan:
        for size, per_sequence in pattern.items.items():
            allocations_by_size[size].append(
                (per_sequence, pattern.bins, first_sequence)
            )
        first_sequence += pattern.bins
    slots, rank = [], 0
    for size in sorted(allocations_by_size):
        for per_sequence, num_sequences, first_sequence in allocations_by_size[size]:
            end = rank + per_sequence * num_sequences
            slots.append(
                dict(
                    zip(_SLOT_COLUMNS, (size, rank, end, per_sequence, first_sequence))
                )
            )
            rank = end
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))
