"""Main-text extraction from web pages using a conditional random field (CRF) over leaf blocks.

A *labelled page* is a row with ``html`` and ``main_text`` columns, where ``main_text`` has one line
per article block.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.crf import CRFModel, LabelledSequence, fit_crf
from cartwright.llm.html_blocks import extract_block_features, parse_text_blocks
from cartwright.llm.html_examples import generate_example_pages
from cartwright.llm.support.frames import bounded_sample, filter_by_ids
from cartwright.llm.support.workers import flat_map, make_scalar_udf
from cartwright.sources.scratch import materialize

BLOCKS_PER_SEQUENCE = 48
"""Maximum number of blocks per training sequence. Decoding runs on whole pages."""

MIN_ARTICLE_RATIO = 0.5


def fit_extractor(
    labelled_pages: DataFrame,
    max_sequences: int = 1000,
    examples: Iterable[tuple[str, str]] | None = None,
) -> CRFModel:
    """Train a CRF on up to ``max_sequences`` sequences sampled from the pages, plus ``examples``.

    ``examples`` holds ``(html, main_text)`` pairs and defaults to ``generate_example_pages()``.
    Rows with a null in either column are skipped. Other columns are ignored.
    """
    schema = "features array<array<string>>, labels array<boolean>"
    sequences_df = materialize(
        flat_map(
            labelled_pages.select("html", "main_text"), _iter_labelled_sequences, schema
        )
    )
    sample = bounded_sample(
        sequences_df, ["features", "labels"], max_sequences, sequences_df.count()
    ).collect()
    examples = generate_example_pages() if examples is None else examples
    return fit_crf(
        [
            *sample,
            *(
                sequence
                for page in examples
                for sequence in _iter_labelled_sequences(*page)
            ),
        ]
    )


def label_by_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to ``max_pages`` values of ``page_id`` and label those pages from their markup.

    A page is labelled if its ``article`` element, excluding boilerplate, contains most of the
    page's text. Otherwise its ``main_text`` is null.
    """
    ids_df = pages.select("page_id")
    sampled_ids_df = materialize(
        bounded_sample(ids_df, ["page_id"], max_pages, ids_df.count())
    )
    sample_df = filter_by_ids(pages.select("page_id", "html"), sampled_ids_df)
    return sample_df.select(
        "html",
        make_scalar_udf(_extract_article_text, "string")("html").alias("main_text"),
    )


def extract_main_text(pages: DataFrame, model: CRFModel) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each full ``html`` document.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null or empty pages and pages without an article yield an empty string.
    Malformed HTML is parsed on a best-effort basis. Rows are processed independently, with no
    deduplication or shuffle.
    """
    return pages.withColumn(
        "text", make_scalar_udf(partial(main_text, model), "string")("html")
    )


def main_text(model: CRFModel, html: str | None) -> str:
    """Return the main text of a single page. See ``extract_main_text`` for details."""
    blocks = parse_text_blocks(html)
    return " ".join(
        block.text
        for block in compress(blocks, model.decode(extract_block_features(blocks)))
    )


def _iter_labelled_sequences(
    html: str | None, main: str | None
) -> Iterator[LabelledSequence]:
    if main is None:
        return
    blocks = parse_text_blocks(html)
    main_lines = {" ".join(line.split()) for line in main.split("\n")}
    features = extract_block_features(blocks)
    labels = [block.text in main_lines for block in blocks]
    for start in range(0, len(blocks), BLOCKS_PER_SEQUENCE):
        yield features[start : start + BLOCKS_PER_SEQUENCE], labels[
            start : start + BLOCKS_PER_SEQUENCE
        ]


def _extract_article_text(html: str | None) -> str | None:
    blocks = parse_text_blocks(html)
    article_texts = [
        text
        for text, tag, _, (tags, roles, _), _ in blocks
        if "article" in tags
        and (not roles or (tag == "h1" and roles == {"article_header"}))
    ]
    page_length = sum(len(block.text) for block in blocks)
    return (
        "\n".join(article_texts)
        if sum(map(len, article_texts)) > MIN_ARTICLE_RATIO * page_length
        else None
    )
