"""Tests for unigram encoding against exhaustive segmentation, SentencePiece and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartwright.llm.double_array import DoubleArrayTrie
from cartwright.llm.unigram import UnigramCodec, UnigramVocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, tokenizer_file

MODEL_FILE = tokenizer_file("piece_bpe_32k.model")
VOCABULARY = UnigramVocabulary.from_model_file(MODEL_FILE)

# Appending these bytes to a model file overrides its trainer's model type with unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def encode_texts(vocabulary, *texts):
    return vocabulary.encode(pa.array(texts, pa.string()))


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.data(),
)
def test_trie_finds_all_key_occurrences(keys, data):
    values = {key: i for i, key in enumerate(sorted(keys))}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([b"a", b"\0", *values]), min_size=1))
    )
    limits = np.full(len(text), len(text))
    matches = DoubleArrayTrie(values).occurrences(np.frombuffer(text, np.uint8), limits)
    assert {match for columns in matches for match in zip(*columns)} == {
        (start, start + len(key), value)
        for key, value in values.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }


@given(
    st.dictionaries(st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab ", min_size=1, max_size=9),
)
def test_viterbi_finds_optimal_segmentation(multi_char_pieces, text):
    scores = {"a": -4, "b": -5, "▁": -3} | multi_char_pieces
    pieces = dict(enumerate(scores.items(), 256))

    def best_score(suffix):
        matching_pieces = filter(suffix.startswith, scores)
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in matching_pieces
            ),
            default=0,
        )

    (ids,) = encode_texts(UnigramVocabulary(pieces, range(256)), text).to_pylist()
    escaped_text = f" {text}".replace(" ", "▁")
    assert "".join(pieces[token_id][0] for token_id in ids) == escaped_text
    assert sum(pieces[token_id][1] for token_id in ids) == best_score(escaped_text)


def test_ties_prefer_longer_last_piece_and_unknown_chars_use_byte_fallback():
    pieces = dict(
        enumerate([("▁", -1), ("a", -1), ("b", -1), ("▁a", -2), ("ab", -2)], 256)
    )
    ids = encode_texts(UnigramVocabulary(pieces, range(256)), "abé")
    assert ids.to_pylist() == [[256, 260, 0xC3, 0xA9]]


def test_segmentation_matches_or_outscores_sentencepiece_unigram():
    with open(MODEL_FILE, "rb") as model_file:
        reference = SentencePieceProcessor(
            model_proto=model_file.read() + UNIGRAM_MODEL_TYPE_BYTES
        )
    rng = random.Random(1)
    texts = [f"The {random_text(rng, 12)},\nthe café👾 and more." for _ in range(200)]
    encodings = zip(
        encode_texts(VOCABULARY, *texts).to_pylist(), reference.encode(texts)
    )
    mismatches = [
        (ids, reference_ids) for ids, reference_ids in encodings if ids != reference_ids
    ]
    # SentencePiece sums scores in single precision, so it occasionally misses the best path.
    assert len(mismatches) < 10
    for ids, reference_ids in mismatches:
        assert sum(map(reference.get_score, ids)) > sum(
            map(reference.get_score, reference_ids)
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n") | st.none()))
def test_encode_decode_round_trips_any_text(texts):
    assert VOCABULARY.decode(encode_texts(VOCABULARY, *texts)).to_pylist() == texts


def test_decode_handles_special_and_invalid_ids():
    ids = pa.array(
        [[1, 264, 2], [264, 0, None, -1, 10**6], [3 + 0xFF], [], None],
        pa.list_(pa.int32()),
    )
    assert VOCABULARY.decode(ids).to_pylist() == ["a", "a" + " ⁇ " * 4, "�", "", None]


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS * 2, random_text(random.Random(1), 100_000)]],
    ids=len,
)
def test_columns_round_trip(spark, texts):
    codec = UnigramCodec(spark, VOCABULARY)
    input_df = documents(spark, enumerate(texts)).withColumn("ids", F.lit("own"))
    result_df = input_df.withColumn("ids", codec.encode("text")).withColumn(
        "back", codec.decode("ids")
    )
    rows = sorted(result_df.collect())
    assert [row.back for row in rows] == texts
    assert [row.ids for row in rows] == encode_texts(VOCABULARY, *texts).to_pylist()
