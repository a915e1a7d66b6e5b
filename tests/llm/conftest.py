"""Fixture for a corpus directory of empty tables."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, tiny_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{tiny_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)
