"""Find fuzzy repeated passages that are missed by matching sparse seeds to their first occurrences.

Every n-gram of ``sure_words`` words is a seed here, and every passage contains at least one. In a
large corpus many seeds collide by chance, so they are first filtered for *seed hits*: shared seeds
whose next few words also match within one edit. Every passage produces several hits in both of its
documents, so only seeds with that many hits nearby are retained.

A word run shared by two documents is processed once, at its start: the position where the seed is
preceded by different words.

Each such position is shuffled with its *context*, the codes of the surrounding words; overlapping
contexts are stored in one excerpt. Positions that pass the ``excerpts`` filter are aligned with the
earlier occurrences of their seed that ``context_pairs`` selects, one per distinct context.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.llm.chaining import EDIT_PENALTY
from cartwright.llm.context_pairs import BOUNDARY_MATCH_WORDS, candidate_pairs
from cartwright.llm.dense_seeds import (
    PACKED_SCHEMA,
    min_seed_hits,
    get_padding_codes,
    packed_seeds,
    suspect_seeds,
    get_tail_length,
    tailed_seeds,
    unpack_seeds,
)
from cartwright.llm.excerpts import find_candidate_contexts
from cartwright.llm.passages import (
    WORD_CODE_DTYPE,
    PassageConfig,
    Text,
    find_run_starts,
    hash_words,
)
from cartwright.llm.support.frames import broadcast_if_small
from cartwright.llm.support.sequences import (
    find_duplicate_groups,
    coalesce_batches,
    hash_ngrams,
)
from cartwright.llm.support.word_hashing import hashed_rows
from cartwright.llm.support.workers import flat_map, map_batches
from cartwright.sources.scratch import materialize

BUCKET_BYTES = 4 * 2**20
"""Bytes of input text per seed bucket. A worker holds one bucket in memory at a time."""

POSITIONS_PER_BUCKET = 16_384
"""Positions per context bucket. Near-duplicates have far more positions per byte than other text."""

GROUP_ROWS = 8192
"""Approximate number of contexts paired per batch. A seed is never split across batches."""

SCREENED_BYTES = 2**20
"""Approximate bytes of excerpts filtered per batch. A seed is never split across batches."""


def find_fuzzy_repeats(
    texts_df: DataFrame, known_passages_df: DataFrame, terms: PassageConfig
) -> DataFrame:
    """Return repeated passages that cover words outside each document's known passages."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total_bytes // BUCKET_BYTES + 1
    docs_df = texts_df.join(
        broadcast_if_small(known_passages_df, F.size("passages") * 2), "doc_id", "left"
    )
    hits_df = _select_seeds(
        docs_df, partial(tailed_seeds, terms), partial(_find_seed_hits, terms), buckets
    )
    hits_df = hits_df.where(F.col("count") >= min_seed_hits(terms))
    candidates_df = _join_seed_positions(docs_df, hits_df)
    positions_df = _select_seeds(
        candidates_df, partial(suspect_seeds, terms), _find_shared_run_starts, buckets
    )
    buckets = (
        positions_df.agg(F.sum("count")).first()[0] or 0
    ) // POSITIONS_PER_BUCKET + 1
    contexts_df = flat_map(
        _join_seed_positions(docs_df, positions_df),
        partial(_extract_context_excerpts, terms, buckets),
        "bucket int, seed long, doc_id long, word array<int>, codes binary, uncut binary",
        hashed_rows,
    )
    schema = (
        "doc_id long, first_word int, end_word int, source_id long, identity double"
    )
    return _apply_per_bucket(
        contexts_df, partial(_align_bucket, terms), schema, buckets
    )


def _select_seeds(
    texts_df: DataFrame, seed_fn: Callable, select_fn: Callable, buckets: int
) -> DataFrame:
    """Return the ``count`` and ``places`` of each document's seeds selected by ``select_fn``.

    ``select_fn`` runs once per bucket. ``places`` encodes runs of consecutive positions as
    alternating start and exclusive end offsets.
    """
    seeds_df = map_batches(
        texts_df, partial(packed_seeds, seed_fn, buckets), PACKED_SCHEMA
    )
    next_positions = F.transform("words", lambda position: position + 1)
    bounds = F.concat(
        F.array_except("words", next_positions), F.array_except(next_positions, "words")
    )
    return materialize(
        _apply_per_bucket(seeds_df, select_fn, "doc_id long, word int", buckets)
        .groupBy("doc_id")
        .agg(F.collect_list("word").alias("words"))
        .select(
            "doc_id",
            F.size("words").alias("count"),
            F.sort_array(bounds).alias("places"),
        )
    )


def _join_seed_positions(texts_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    return texts_df.join(
        broadcast_if_small(positions_df.drop("count"), F.size("places") / 2), "doc_id"
    )


def _expand_position_ranges(places: list[int]) -> list[int]:
    return [
        position
        for start, end in zip(places[::2], places[1::2])
        for position in range(start, end)
    ]


def _apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], Sequence], schema: str, buckets: int
) -> DataFrame:
    """Apply ``func`` to each bucket. Buckets are partitioned round-robin to avoid hash skew."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(list(func(bucket)), schema=arrow_schema)

    num_partitions = min(
        buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _encode_with_padding(
    terms: PassageConfig, doc_id: int, text: Text, passages: list[dict] | None
) -> tuple[np.ndarray, ...]:
    """Return a document's seeds, word codes and mask of words not covered by ``passages``.

    The codes and mask are padded on both sides. The padding codes match no other document.
    """
    word_codes = hash_words(text)
    radius = terms.context_words
    codes = get_padding_codes([doc_id]).repeat(len(word_codes) + 2 * radius)
    codes[radius:-radius] = word_codes
    is_uncovered = np.zeros(len(codes), bool)
    is_uncovered[radius:-radius] = True
    for passage in passages or ():
        is_uncovered[radius + passage["first_word"] : radius + passage["end_word"]] = (
            False
        )
    return hash_ngrams(word_codes, terms.sure_words).view(np.int64), codes, is_uncovered


def _find_seed_hits(
    terms: PassageConfig, bucket: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed occurrences whose following words match after deleting one word from each."""
    keys, doc_ids, positions, is_uncovered = unpack_seeds(bucket)
    is_hit = np.zeros(len(keys), bool)
    tail_bits = 8 * (get_tail_length(terms) + 1)
    suffix_masks = 2 ** np.arange(0, tail_bits, 8)[:, None] - 1
    # Process the bucket in chunks because each key expands into several deletion variants.
    chunk_ids = (keys >> tail_bits).astype(np.uint8) & 31
    order = np.argsort(chunk_ids, kind="stable")
    for rows in np.split(order, find_run_starts(chunk_ids.take(order))[1:]):
        chunk_keys = keys.take(rows)
        deletion_variants = (chunk_keys >> 8) ^ (
            (chunk_keys >> 8 ^ chunk_keys) & suffix_masks
        )
        duplicate_rows, starts = find_duplicate_groups(deletion_variants)
        if len(rows := rows[duplicate_rows]):
            is_hit[
                rows[_is_alignment_candidate(starts, doc_ids[rows], is_uncovered[rows])]
            ] = True
    return doc_ids[is_hit], positions[is_hit]


def _find_shared_run_starts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return occurrences of each seed preceded by differing words, up to its last uncovered one."""
    keys, doc_ids, positions, is_uncovered = unpack_seeds(bucket)
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    starts = find_run_starts(keys >> 32)
    counts = np.diff(starts, append=len(keys))
    is_start = np.repeat(keys[starts] != keys[starts + counts - 1], counts)
    is_selected = is_start & _is_alignment_candidate(
        starts, doc_ids, is_uncovered[order]
    )
    return doc_ids[is_selected], positions[order[is_selected]]


def _is_alignment_candidate(
    starts: np.ndarray, doc_ids: np.ndarray, is_uncovered: np.ndarray
) -> np.ndarray:
    """Flag each group's occurrences up to the last document with an uncovered occurrence.

    Nothing is flagged if that document is also the first in its group.
    """
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(doc_ids)))
    first_doc = doc_ids[starts]
    last_uncovered_doc = np.full(len(starts), doc_ids.min())
    np.minimum.at(first_doc, group_ids, doc_ids)
    np.maximum.at(last_uncovered_doc, group_ids[is_uncovered], doc_ids[is_uncovered])
    return (first_doc < last_uncovered_doc)[group_ids] & (
        doc_ids <= last_uncovered_doc[group_ids]
    )


def _extract_context_excerpts(
    terms: PassageConfig,
    buckets: int,
    doc_id: int,
    text: Text,
    passages: list[dict] | None,
    places: list[int],
) -> Iterator[tuple]:
    """Yield one excerpt per group of overlapping contexts with the same seed and preceding word."""
    seeds, codes, is_uncovered = _encode_with_padding(terms, doc_id, text, passages)
    positions = _expand_position_ranges(places)
    radius = terms.context_words
    excerpts_by_key = defaultdict(list)
    for position, key in zip(
        positions,
        zip(seeds[positions].tolist(), codes[radius - 1 :][positions].tolist()),
    ):
        excerpts = excerpts_by_key[key]
        if not excerpts or position - excerpts[-1][-1] > 2 * radius:
            excerpts.append([])
        excerpts[-1].append(position)
    codes = codes.tobytes()
    uncovered = is_uncovered.tobytes()
    code_size = WORD_CODE_DTYPE.itemsize
    for (seed, _), excerpts in excerpts_by_key.items():
        for excerpt_positions in excerpts:
            start = excerpt_positions[0]
            end = excerpt_positions[-1] + 2 * radius
            excerpt = codes[start * code_size : end * code_size], uncovered[start:end]
            yield seed % buckets, seed, doc_id, excerpt_positions, *excerpt


def _align_bucket(terms: PassageConfig, bucket: pa.Table) -> list[list]:
    bucket = bucket.combine_chunks()
    seeds = bucket["seed"].to_numpy()
    sizes = pc.binary_length(bucket["codes"]).to_numpy()
    order = np.lexsort([bucket["doc_id"].to_numpy(), seeds])
    slices = _iter_seed_group_slices(
        seeds[order], sizes[order].cumsum() // SCREENED_BYTES
    )
    candidates = (
        find_candidate_contexts(terms, bucket.take(order[rows])) for rows in slices
    )
    batches = coalesce_batches(candidates, GROUP_ROWS)
    passages = [
        passage
        for batch in batches
        for passage in _align_seed_occurrences(terms, *batch)
    ]
    return [[passage[field] for passage in passages] for field in range(5)]


def _iter_seed_group_slices(seeds: np.ndarray, groups: np.ndarray) -> Iterator[slice]:
    """Return a row slice per group, assigning all rows of a seed to the group of its first row."""
    seed_starts = find_run_starts(seeds)
    group_starts = seed_starts[find_run_starts(groups[seed_starts])].tolist()
    return map(slice, group_starts, [*group_starts[1:], len(seeds)])


def _align_seed_occurrences(
    terms: PassageConfig,
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    codes: np.ndarray,
    uncovered: np.ndarray,
) -> Iterator[tuple]:
    """Yield the passages found by aligning all occurrences of a batch of seeds.

    The input must be sorted by seed and document.
    """
    radius = terms.context_words
    offsets = np.arange(2 * radius)
    for targets, sources in candidate_pairs(terms, seeds, doc_ids, codes, uncovered):
        starts, ends, edits = _best_passages(terms, codes[targets], codes[sources])
        is_inside = (starts[:, None] <= offsets) & (offsets < ends[:, None])
        adds_coverage = (uncovered[targets] & is_inside).any(axis=1)
        columns = (
            column[adds_coverage].tolist()
            for column in (targets, sources, starts, ends, edits)
        )
        for target, source, start, end, num_edits in zip(*columns):
            if uncovered[target, start:end].any():
                uncovered[target, start:end] = False
                shift = int(positions[target]) - radius
                identity = (end - start - num_edits) / (end - start)
                yield doc_ids[target], start + shift, end + shift, doc_ids[
                    source
                ], identity


def _best_passages(
    terms: PassageConfig, targets: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bounds and edit count of the best passage through each pair's seed.

    The range is empty for pairs with no valid passage.
    """
    radius = terms.context_words
    pairs = np.arange(len(targets))
    targets = targets.T.copy()
    sources = sources.T.copy()
    left_edits = _min_edits_to_boundary(
        targets[:radius][::-1], sources[:radius][::-1], terms.max_gap_edits
    )
    right_edits = _min_edits_to_boundary(
        targets[radius:], sources[radius:], terms.max_gap_edits
    )
    lengths = np.arange(2 * radius + 1, dtype=np.int16)[:, None]
    max_edits = (lengths * (1 - terms.min_identity) + 1e-9).astype(np.int16)
    max_edits[: terms.min_words] = -1

    # Fast path: usually either the best endpoints of the two sides form a passage, or none do.
    scores = [
        lengths[: radius + 1] - EDIT_PENALTY * side_edits
        for side_edits in (left_edits, right_edits)
    ]
    left, right = (side_scores.argmax(axis=0) for side_scores in scores)
    is_valid = (
        left_edits[left, pairs] + right_edits[right, pairs]
        <= max_edits[left + right, 0]
    )
    is_valid &= scores[0][left, pairs] + scores[1][right, pairs] > 1
    left, right = left * is_valid, right * is_valid
    if len(
        rest := np.flatnonzero(~is_valid & _has_passage(terms, left_edits, right_edits))
    ):
        left[rest], right[rest] = _find_best_endpoints(
            left_edits.take(rest, 1), right_edits.take(rest, 1), max_edits
        )
    return (
        radius - left,
        radius + right,
        left_edits[left, pairs] + right_edits[right, pairs],
    )


def _has_passage(
    terms: PassageConfig, left_edits: np.ndarray, right_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair has endpoints that satisfy ``min_words`` and ``min_identity``."""
    lengths = np.arange(len(left_edits))
    edit_budget = (lengths[:, None] * (1 - terms.min_identity)).astype(np.float32)
    slack, tolerance = edit_budget - right_edits, 0.01
    for i in reversed(range(len(right_edits) - 1)):
        np.maximum(slack[i], slack[i + 1], out=slack[i])
    slack = slack[np.maximum(terms.min_words - lengths, 0)]
    return (edit_budget - left_edits + slack >= -tolerance).any(axis=0)


def _find_best_endpoints(
    left_edits: np.ndarray, right_edits: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's best-scoring left and right extensions within the per-length edit limit."""
    radius = len(left_edits) - 1
    pairs = np.arange(left_edits.shape[1])
    lengths = np.arange(2 * radius + 1, dtype=np.int16)[:, None]

    def score(length: np.ndarray, limit: np.ndarray, edits: np.ndarray) -> np.ndarray:
        return np.maximum(length - EDIT_PENALTY * edits, 1) * (edits <= limit)

    spans = (slice(left, left + radius + 1) for left in range(radius + 1))
    best = [
        score(lengths[span], max_edits[span], left_edits[span.start] + right_edits).max(
            axis=0
        )
        for span in spans
    ]
    left = np.argmax(best, axis=0)
    length = left + lengths[: radius + 1]
    edits = left_edits[left, pairs] + right_edits
    return left, score(length, max_edits[length, 0], edits).argmax(axis=0)


def _min_edits_to_boundary(
    targets: np.ndarray, sources: np.ndarray, band_radius: int
) -> np.ndarray:
    """Compute the banded edit distance for each target prefix length and pair.

    Rows are word positions and columns are pairs. An alignment must end in ``BOUNDARY_MATCH_WORDS``
    matching words; if none does, the result is a sentinel greater than the context length.
    """
    band_width = 2 * band_radius + 1
    sources = np.pad(sources, ((band_radius, band_radius), (0, 0)))
    sentinel = np.min_scalar_type(2 * (len(targets) + band_width)).type(
        2 * len(targets) + 1
    )
    band = np.full((band_width, targets.shape[1]), sentinel)
    band[band_radius:] = np.arange(band_radius + 1)[:, None]
    mismatches = [np.ones(band.shape, np.uint8)] * BOUNDARY_MATCH_WORDS
    distances = [np.zeros_like(band[0])]
    for i, word in enumerate(targets):
        mismatches = [
            *mismatches[1:],
            (sources[i : i + band_width] != word).view(np.uint8),
        ]
        prev_band, band = band, band + mismatches[-1]
        distances.append(
            np.maximum(band, sentinel * reduce(np.bitwise_or, mismatches)).min(axis=0)
        )
        np.minimum(band[:-1], prev_band[1:] + 1, out=band[:-1])
        for gap in (2**power for power in range((band_width - 1).bit_length())):
            np.minimum(band[gap:], band[:-gap] + gap, out=band[gap:])
    return np.array(distances, np.int16)
