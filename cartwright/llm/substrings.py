"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce every text to *seeds*: winnowed hashes of word n-grams.
2. Join each seed to the first document that contains it, so a passage found in n documents
   produces n - 1 candidate pairs instead of all pairwise combinations.
3. Chain the shared seeds of each pair, and align the words along each chain.
4. The first document with a seed may contain only a fragment of a passage, masking the true source.
   Unaligned spans whose seeds all occur in earlier documents are therefore looked up again by
   whole-passage hash. No exact repeat is missed.
5. These steps handle most repeats cheaply, but edits can change all of a passage's sparse seeds.
   ``find_fuzzy_repeats`` searches around the remaining words with every seed, and needs only one
   anchor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.evaluation import evaluate_once
from cartwright.llm.chaining import align_chain, find_collinear_chains
from cartwright.llm.edited_repeats import find_fuzzy_repeats
from cartwright.llm.passages import WORD_CODE_DTYPE, PassageConfig, Text, hash_words
from cartwright.llm.support.frames import (
    broadcast_if_small,
    filter_by_ids,
    deduplicate_by_id,
    short_lived_shuffles,
)
from cartwright.llm.support.sequences import (
    to_code_points,
    hash_ngrams,
    isin_small_set,
    find_true_runs,
    sliding_window_min,
    winnow,
)
from cartwright.llm.support.word_hashing import hashed_rows, iter_word_hashes
from cartwright.llm.support.workers import flat_map, map_batches, make_scalar_udf
from cartwright.sources.scratch import materialize

PAGE_WORDS = 1024
"""Words per page. Sources are fetched by page so a chain never pulls in an entire long document."""

_PASSAGES_SCHEMA = (
    "array<struct<first_word: int, end_word: int, source_id: long, identity: double>>"
)
_SPANS_SCHEMA = (
    "array<struct<start: int, end: int, words: int, source_id: long, identity: double>>"
)


def find_repeated_passages(
    documents: DataFrame, terms: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller ``doc_id``.

    The output columns are ``doc_id``, ``first_word`` (zero-based), ``end_word`` (exclusive),
    ``source_id`` and ``identity``. Overlapping passages are merged and take the source and identity
    of the longest. Words are split on ASCII whitespace and compared exactly. Repeats within a
    single document are not reported.

    Null or empty texts and rows with a null id are skipped. Rows are deduplicated by ``doc_id``,
    keeping the minimum text. Other columns are ignored.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _find_passages_per_document(texts, terms).select(
        "doc_id", F.inline("passages")
    )


def remove_repeated_passages(
    documents: DataFrame, terms: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping first occurrences.

    Adds ``removed_words`` and ``removed_spans`` (character ranges in the original text), replacing
    any existing columns with those names. A fully repeated text becomes empty. Null or empty texts
    and rows with a null id are returned unchanged. Rows are deduplicated by ``doc_id``.
    """
    deduplicated = deduplicate_by_id(documents, "doc_id", "text")
    passages = _find_passages_per_document(deduplicated.select("doc_id", "text"), terms)
    temp_column = f"work_{uuid4().hex}"
    passages = broadcast_if_small(passages, F.size("passages") * 2).withColumnRenamed(
        "passages", temp_column
    )
    strip_udf = make_scalar_udf(
        _strip_passages, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    spans = F.col(temp_column)["spans"]
    return (
        deduplicated.join(passages, "doc_id", "left")
        # Send a text to the Python worker only if it has passages to remove.
        .withColumn(
            temp_column,
            evaluate_once(
                strip_udf(F.when(F.isnotnull(temp_column), F.col("text")), temp_column)
            ),
        )
        .withColumns(
            {
                "text": F.coalesce(F.col(temp_column)["text"], "text"),
                "removed_words": F.aggregate(
                    spans["words"], F.lit(0), lambda acc, x: acc + x
                ),
                "removed_spans": spans,
            }
        )
        .drop(temp_column)
    )


def _find_passages_per_document(texts: DataFrame, terms: PassageConfig) -> DataFrame:
    texts = texts.select(F.col("doc_id").cast("long"), "text").dropna()
    seed_schema = "doc_id long, seed long, word int, windows int, is_first boolean"
    with short_lived_shuffles(texts.sparkSession):
        seeds = materialize(
            map_batches(texts, partial(_extract_seeds, terms), seed_schema)
        )
        aligned = _align_candidate_pairs(texts, _build_candidate_pairs(seeds), terms)
        exact_repeats = _find_exact_repeats(texts, seeds, aligned, terms)
        passages = materialize(
            aligned.select("doc_id", F.inline("passages")).unionByName(exact_repeats)
        )
        known_passages = _merge_passages_per_document(passages)
        fuzzy_repeats = find_fuzzy_repeats(texts, known_passages, terms)
        return _merge_passages_per_document(passages.unionByName(fuzzy_repeats))


def _merge_passages_per_document(passages: DataFrame) -> DataFrame:
    fields = ["first_word", "end_word", "source_id", "identity"]
    grouped = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("found")
    )
    merged = make_scalar_udf(_merge_overlapping_passages, _PASSAGES_SCHEMA)(
        *(f"found.{field}" for field in fields)
    )
    return materialize(grouped.select("doc_id", merged.alias("passages")))


def _build_candidate_pairs(seeds: DataFrame) -> DataFrame:
    """Return (document, source) pairs with their ``anchors``: shared seeds first seen in the source."""
    first_occurrences = materialize(
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("word", "doc_id").alias("source_word"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
        .drop("holders")
    )
    anchor = F.struct("word", "source_word", "windows", "seed")
    return materialize(
        seeds.join(first_occurrences, "seed")
        .filter("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(F.sort_array(F.collect_list(anchor)).alias("anchors"))
    )


def _align_candidate_pairs(
    texts: DataFrame, pairs: DataFrame, terms: PassageConfig
) -> DataFrame:
    """Return each candidate document's aligned ``passages`` and unresolved ``open_seeds``."""
    meets_min_span = (
        F.array_max("anchors.word") - F.array_min("anchors.word")
        >= terms.min_chain_span
    )
    chains = flat_map(
        pairs.filter(meets_min_span).select(
            "doc_id", "source_id", "anchors.word", "anchors.source_word"
        ),
        partial(_chain_anchors, terms),
        "doc_id long, source_id long, words array<int>, source_words array<int>",
    )
    candidates = materialize(
        pairs.groupBy("doc_id")
        .agg(
            F.flatten(F.collect_list("anchors")).alias("all"),
            F.bool_or(meets_min_span).alias("is_wide"),
        )
        .filter(
            F.col("is_wide")
            | (_longest_run_upper_bound("all", terms) >= terms.windows_per_passage)
        )
        .select("doc_id", F.col("all.seed").alias("borrowed"))
    )
    alignment_input = (
        filter_by_ids(texts, candidates.select("doc_id"))
        .join(candidates, "doc_id")
        .join(
            _fetch_source_excerpts(texts, materialize(chains), terms), "doc_id", "left"
        )
    )
    schema = f"doc_id long, passages {_PASSAGES_SCHEMA}, open_seeds array<long>"
    return materialize(
        flat_map(alignment_input, partial(_align_document, terms), schema, hashed_rows)
    )


def _longest_run_upper_bound(anchors_column: str, terms: PassageConfig) -> Column:
    """Return an upper bound on the longest run of winnowing windows whose seeds are all anchors."""

    def make_state(reach: Column, run: Column, longest: Column) -> Column:
        return F.struct(
            reach.alias("reach"), run.alias("run"), longest.alias("longest")
        )

    def update_state(acc: Column, anchor: Column) -> Column:
        run = F.when(anchor.word <= acc.reach, acc.run).otherwise(0) + anchor.windows
        reach = anchor.word + anchor.windows + terms.window
        return make_state(reach, run, F.greatest(acc.longest, run))

    return F.aggregate(
        F.sort_array(anchors_column),
        make_state(F.lit(0), F.lit(0), F.lit(0)),
        update_state,
    ).longest


def _fetch_source_excerpts(
    texts: DataFrame, chains: DataFrame, terms: PassageConfig
) -> DataFrame:
    """Collect the source words around each document's chains, as one excerpt per page, in order.

    Only the first excerpt of a chain includes its anchors.
    """
    sources = filter_by_ids(texts, chains.select(F.col("source_id").alias("doc_id")))
    pages = flat_map(
        sources,
        _split_into_pages,
        "source_id long, page int, codes binary",
        hashed_rows,
    )
    chains_with_bounds = chains.withColumns(
        {
            "first": F.greatest(F.array_min("source_words") - terms.max_gap, F.lit(0)),
            "end": F.array_max("source_words") + terms.max_gap,
        }
    )
    first_page, last_page = (
        F.floor(F.col(name) / PAGE_WORDS).cast("int") for name in ("first", "end")
    )
    page_start = F.col("page") * PAGE_WORDS
    chain_pages = chains_with_bounds.withColumn(
        "page", F.explode(F.sequence(first_page, last_page))
    ).withColumns(
        {
            "chain": F.col("words")[0],
            "first": F.greatest("first", page_start),
            "anchors": F.when(
                F.col("page") == first_page, F.array("words", "source_words")
            ),
        }
    )
    offset = F.col("first") - page_start
    length = F.col("end") - F.col("first")
    codes = F.col("codes").substr(
        offset * WORD_CODE_DTYPE.itemsize + 1, length * WORD_CODE_DTYPE.itemsize
    )
    excerpt = F.struct("chain", "first", "source_id", "anchors", codes.alias("codes"))
    return (
        chain_pages.join(pages, ["source_id", "page"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(excerpt)).alias("excerpts"))
    )


def _find_exact_repeats(
    texts: DataFrame, seeds: DataFrame, aligned: DataFrame, terms: PassageConfig
) -> DataFrame:
    """Find unaligned spans around unresolved seeds that appear verbatim in an earlier document."""
    unresolved_seeds = materialize(
        aligned.select(F.explode("open_seeds").alias("seed")).distinct()
    )
    seeds_per_document = materialize(
        filter_by_ids(seeds.filter("is_first"), unresolved_seeds)
        .groupBy("doc_id")
        .agg(F.collect_list("seed").alias("seeds"))
        .join(aligned.select("doc_id", "passages"), "doc_id", "left")
    )
    items_per_row = F.size("seeds") + 2 * F.zeroifnull(F.array_size("passages"))
    spans = materialize(
        map_batches(
            texts.join(broadcast_if_small(seeds_per_document, items_per_row), "doc_id"),
            partial(_deduplicate_aligned_spans, terms),
            "doc_id long, content long, first_word int, end_word int, is_open boolean",
        )
    )
    first_occurrences = materialize(
        spans.groupBy("content")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
    )
    repeats = (
        spans.filter("is_open")
        .join(first_occurrences, "content")
        .filter("doc_id > source_id")
    )
    identity = F.lit(1.0).alias("identity")
    return repeats.select("doc_id", "first_word", "end_word", "source_id", identity)


def _hash_seeds(words: np.ndarray, terms: PassageConfig) -> np.ndarray:
    return hash_ngrams(words, terms.seed_words).view(np.int64)


def _extract_seeds(
    terms: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for first_row, words, offsets in iter_word_hashes(batch["text"]):
            row_indices, *columns = _winnow_seeds(terms, words, offsets)
            yield [batch["doc_id"].take(first_row + row_indices), *columns]


def _winnow_seeds(
    terms: PassageConfig, words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each seed's row, hash, word position, window count and first-in-text flag."""

    def find_run_starts(rows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        is_run_start = np.ones(len(rows), bool)
        is_run_start[1:] = (rows[1:] != rows[:-1]) | (seeds[1:] != seeds[:-1])
        return np.flatnonzero(is_run_start)

    hashes = _hash_seeds(words, terms)
    word_rows = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    positions = winnow(hashes, terms.window)
    positions = positions[
        word_rows[: len(positions)] == word_rows[terms.seed_words + terms.window - 2 :]
    ]
    starts = find_run_starts(word_rows[positions], hashes[positions])
    rows = word_rows[positions[starts]]
    seeds = hashes[positions[starts]]
    order = np.argsort(seeds, kind="stable")
    is_first = np.zeros(len(seeds), bool)
    is_first[order[find_run_starts(rows[order], seeds[order])]] = True
    return (
        rows,
        seeds,
        positions[starts] - offsets[rows],
        np.diff(starts, append=len(positions)),
        is_first,
    )


def _chain_anchors(
    terms: PassageConfig,
    doc_id: int,
    source_id: int,
    words: list[int],
    source_words: list[int],
) -> Iterator[tuple]:
    for chain in find_collinear_chains(list(zip(words, source_words)), terms.max_gap):
        if chain[-1][0] - chain[0][0] >= terms.min_chain_span:
            yield doc_id, source_id, *zip(*chain)


def _split_into_pages(doc_id: int, text: Text) -> Iterator[tuple]:
    codes = hash_words(text).astype(WORD_CODE_DTYPE)
    for page, start in enumerate(range(0, len(codes), PAGE_WORDS)):
        yield doc_id, page, codes[start : start + PAGE_WORDS].tobytes()


def _align_document(
    terms: PassageConfig,
    doc_id: int,
    text: Text,
    borrowed: list[int],
    excerpts: list[dict] | None,
) -> Iterator[tuple]:
    words = hash_words(text)
    target = words.astype(WORD_CODE_DTYPE).tolist()
    passages = []
    is_covered = np.zeros(len(words), bool)
    for _, group in groupby(excerpts or [], itemgetter("chain")):
        first_page, *_ = pages = list(group)
        source = np.frombuffer(
            b"".join(page["codes"] for page in pages), WORD_CODE_DTYPE
        ).tolist()
        chain = [
            (word, source_word - first_page["first"])
            for word, source_word in zip(*first_page["anchors"])
        ]
        for alignment in align_chain(
            target, source, chain, terms.max_gap_edits, terms.max_gap
        ):
            length = alignment.end - alignment.first
            identity = (length - alignment.edits) / max(length, 1)
            if length >= terms.min_words and identity >= terms.min_identity:
                passages.append(
                    (alignment.first, alignment.end, first_page["source_id"], identity)
                )
                is_covered[alignment.first : alignment.end] = True

    # A span can be an exact repeat only if all its seeds repeat. Its minimum seed is the lookup key.
    hashes = _hash_seeds(words, terms)
    window_seeds = sliding_window_min(hashes, terms.window)
    may_repeat = sliding_window_min(
        isin_small_set(window_seeds, borrowed), terms.windows_per_passage
    )
    is_unresolved = may_repeat & ~sliding_window_min(is_covered, terms.min_words)
    min_seeds = sliding_window_min(window_seeds, terms.windows_per_passage)
    yield doc_id, passages, np.unique(min_seeds[is_unresolved])


def _deduplicate_aligned_spans(
    terms: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield all unresolved spans, plus each batch's first occurrence of every aligned span.

    Aligned spans are only needed as sources, so later occurrences can be dropped.
    """
    for batch in batches:
        spans = (
            _extract_candidate_spans(terms, *row)
            for row in hashed_rows(batch.sort_by("doc_id"))
        )
        _, span_hashes, _, _, is_unresolved = columns = list(
            map(np.concatenate, zip(*spans))
        )
        keep_mask = is_unresolved.copy()
        keep_mask[np.unique(span_hashes, return_index=True)[1]] = True
        yield [column[keep_mask] for column in columns]


def _extract_candidate_spans(
    terms: PassageConfig,
    doc_id: int,
    text: Text,
    seeds: list[int],
    passages: list[dict] | None,
) -> tuple[np.ndarray, ...]:
    """Return the ``min_words``-word spans whose minimum seed is in ``seeds``, flagged if unresolved."""
    words = hash_words(text)
    min_seeds = sliding_window_min(
        _hash_seeds(words, terms), terms.min_words - terms.seed_words + 1
    )
    positions = np.flatnonzero(isin_small_set(min_seeds, seeds))
    start, end = (
        (positions[0], positions[-1] + terms.min_words) if len(positions) else (0, 0)
    )
    span_hashes = hash_ngrams(words[start:end], terms.min_words).view(np.int64)[
        positions - start
    ]
    # A phrase repeated back to back produces identical overlapping spans, which are merged into one.
    order = np.argsort(span_hashes, kind="stable")
    positions, span_hashes, is_boundary = (
        positions[order],
        span_hashes[order],
        np.ones(len(positions) + 1, bool),
    )
    is_boundary[1:-1] = (span_hashes[1:] != span_hashes[:-1]) | (
        positions[1:] - positions[:-1] >= terms.min_words
    )
    starts = positions[is_boundary[:-1]]
    ends = positions[is_boundary[1:]] + terms.min_words

    is_uncovered = np.ones(len(words), bool)
    for passage in passages or ():
        is_uncovered[passage["first_word"] : passage["end_word"]] = False
    uncovered_prefix_sum = np.append(0, np.cumsum(is_uncovered))
    is_unresolved = uncovered_prefix_sum[ends] > uncovered_prefix_sum[starts]
    return (
        np.full(len(starts), doc_id),
        span_hashes[is_boundary[:-1]],
        starts,
        ends,
        is_unresolved,
    )


def _merge_overlapping_passages(*fields: list) -> list[tuple]:
    """Merge overlapping passages, taking the source and identity from the longest of each group."""
    merged, max_length = [], 0
    for start, end, *source_info in sorted(zip(*fields)):
        if not merged or start >= merged[-1][1]:
            merged.append([start, end])
            max_length = 0
        merged[-1][1] = max(merged[-1][1], end)
        if end - start > max_length:
            merged[-1][2:], max_length = source_info, end - start
    return [tuple(passage) for passage in merged]


def _strip_passages(text: str | None, passages: list[dict] | None) -> tuple:
    """Remove each passage and its trailing whitespace (also leading, if it ends the text)."""
    if not passages:
        return None, []
    codes = to_code_points(text)
    starts, ends = find_true_runs(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )
    spans = []
    word_limit = len(starts)
    char_limit = len(text)
    for first_word, end_word, *source_info in (
        passage.values() for passage in reversed(passages)
    ):
        if end_word == word_limit:
            bounds = int(ends[first_word - 1]) if first_word else 0, char_limit
            word_limit, char_limit = first_word, bounds[0]
        else:
            bounds = int(starts[first_word]), int(starts[end_word])
        spans.append((*bounds, end_word - first_word, *source_info))
    spans.reverse()
    cut_points = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
        ),
        spans,
    )
