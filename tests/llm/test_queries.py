"""End-to-end tests for the corpus jobs on sample and empty tables."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cartwright.llm import queries
from cartwright.llm.simhash import fingerprint
from tests.llm.corpora import tokenizer_file

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.packed_sequences: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_scores: SCORES_SCHEMA,
    queries.documents_without_repeats: "doc_id bigint, text string, removed_words int",
    queries.sentencepiece_ids: "doc_id bigint, token_ids array<int>, n_tokens int",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.license_findings: "doc_id bigint, licenses array<string>",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, "
    "kept boolean",
}


def column(corpus_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


def test_packed_chunk_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert (
            chunk.doc_tokens == len(token_ids) and chunk.offset + chunk.length <= 4096
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.985 * 4096 * len({chunk.sequence_id for chunk in chunks})


def test_fingerprints_are_16_digit_hex_strings(spark, sample_dir, texts):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.simhash_groups(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: f"{fingerprint(text) % 2**64:016x}" for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels(spark, data_root, query, label):
    labels = column(data_root / "sf0.1", "labels", "doc_id", label)
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.98
    assert (
        np.mean(
            [row.predicted for row in rows if row.held_out and labels.get(row.doc_id)]
        )
        > 0.9
    )


def test_nearest_neighbours_reach_90_percent_recall_with_exact_scores(spark, data_root):
    vectors = column(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    ground_truth = set()
    for query_id in ids[ids % queries.QUERY_STRIDE == 0]:
        ranked_ids = ids[np.lexsort((ids, -matrix @ vectors[query_id]))]
        ground_truth |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][: queries.NUM_NEIGHBOURS]
        }

    rows = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == len(ground_truth)
    assert np.mean([(row.query_id, row.vec_id) in ground_truth for row in rows]) >= 0.9
    dot_products = [np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in rows]
    assert [row.score for row in rows] == pytest.approx(dot_products, abs=1e-12)


def test_sentencepiece_round_trips_every_document(spark, sample_dir, texts):
    assert queries.sentencepiece_ids(spark, sample_dir).filter(
        "round_trips"
    ).count() == len(texts)


def test_detects_documents_with_license_notices(spark, sample_dir, texts):
    detected_ids = {
        row.doc_id
        for row in queries.license_findings(spark, sample_dir).collect()
        if row.licenses
    }
    assert detected_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("icense|rights reserved", text)
    }


def test_page_texts_match_article_elements(spark, sample_dir):
    html_by_page = column(sample_dir, "pages", "page_id", "html")
    for row in queries.page_texts(spark, sample_dir).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_page.pop(row.page_id), re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not html_by_page
