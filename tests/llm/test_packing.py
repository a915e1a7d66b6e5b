"""Tests for the cutting-stock solver, and for sequence packing against the reference tokenizer."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwright.llm.cutting_stock import solve_cutting_stock
from cartwright.llm.packing import (
    TextEncoder,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, tokenizer_file

EOS_TOKEN_ID = 2
WORD_TOKENIZER_FILE = tokenizer_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_FILE)
ENCODER = TextEncoder(WORD_TOKENIZER_FILE, drops_white_space=True)


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def count_bins(demand, capacity):
    plan = solve_cutting_stock(demand, capacity)
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert 0 < sum(size * count for size, count in pattern.items()) <= capacity
        packed_counts.update(
            {size: count * num_bins for size, count in pattern.items()}
        )
    assert packed_counts == Counter(demand)
    return sum(num_bins for _, num_bins in plan)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11), max_size=25
    )
)
def test_plan_satisfies_demand_exactly(demand):
    count_bins(demand, 40)


def test_column_generation_beats_first_fit_decreasing_worst_case():
    # First-fit decreasing needs 11 bins for every 9 in the optimal solution.
    assert count_bins({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100) == 9000


def test_packs_triplet_instance_near_optimally():
    sizes = np.random.default_rng(1).integers(120, 200, (2, 30_000))
    demand = Counter([*sizes.ravel().tolist(), *(512 - sizes.sum(axis=0)).tolist()])
    assert count_bins(demand, 512) <= 30_010


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("ae's. \n ̣́İΣ1가ᅡ") | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_file("byte_bpe_50k.json")
    (token_ids,) = TextEncoder(path).encode(pa.array(["a  b\n c"])).to_pylist()
    assert Tokenizer.from_file(path).decode(token_ids) == "a  b\n c"


def test_sequences_contain_every_token_exactly_once(spark, many_partitions):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 150)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        "a " * 255,
        *["the same text again"] * 100,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    input_df = documents(spark, rows).withColumns(
        {"length": F.lit("x"), "start": F.lit("x")}
    )
    chunks_df = tokenize_and_chunk(
        input_df,
        TextEncoder(WORD_TOKENIZER_FILE, drops_white_space=True),
        EOS_TOKEN_ID,
        256,
    )
    conflicting_columns_df = chunks_df.withColumns(
        {name: F.lit("x") for name in ("size", "rank", "piece", "offset")}
    )
    packed_df = pack_chunks(conflicting_columns_df, 256, granularity=2)
    assert packed_df.select("size", "rank", "piece").distinct().collect() == [
        ("x", "x", "x")
    ]

    sequences = assemble_sequences(packed_df, 7, 256).collect()
    actual = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 256
        )
        assert (
            set(token_ids[sequence.length :]) <= {7} and sequence.pieces[0].offset == 0
        )
        end_offsets = [
            *(chunk.offset for chunk in sequence.pieces[1:]),
            sequence.length,
        ]
        for chunk, end in zip(sequence.pieces, end_offsets):
            actual[chunk.doc_id].update(
                enumerate(token_ids[chunk.offset : end], chunk.start)
            )
    expected = {
        doc_id: dict(enumerate([*plain_ids(text), EOS_TOKEN_ID]))
        for doc_id, text in rows
    }
    total_tokens = sum(map(len, expected.values()))
    assert actual == expected and sum(row.length for row in sequences) == total_tokens
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert total_tokens > 0.98 * 256 * len(sequences)


def test_empty_input_produces_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), TextEncoder(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    assert assemble_sequences(pack_chunks(chunks_df)).count() == 0


def test_rejects_chunk_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 4097 AS length"))
