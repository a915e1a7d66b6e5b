"""Tests for repeated-passage detection against brute-force chaining, edit distance and n-grams."""

import random
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm import (
    chaining,
    context_pairs,
    dense_seeds,
    edited_repeats,
    excerpts,
)
from cartwright.llm.chaining import (
    align_chain,
    compute_chain_scores,
    find_collinear_chains,
    edit_distance,
)
from cartwright.llm.passages import hash_words
from cartwright.llm.substrings import (
    PassageConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from cartwright.llm.support import frames
from cartwright.llm.support.word_hashing import hashed_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, words

ANCHORS = st.dictionaries(st.integers(0, 90), st.integers(0, 90)).map(
    lambda x: sorted(x.items())
)
SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


@given(ANCHORS)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    expected = []
    for target, source in anchors:
        predecessor_scores = (
            score - (target - t) - (source - s)
            for (t, s), score in zip(anchors, expected)
            if s < source
        )
        expected.append(30 + max([0, *predecessor_scores]))
    assert compute_chain_scores(anchors, 30)[0] == expected


@given(ANCHORS)
def test_chains_are_increasing_and_use_each_anchor_once(anchors):
    chains = list(find_collinear_chains(anchors, 15))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    for chain in chains:
        assert all(
            0 < b[0] - a[0] <= 15 and 0 < b[1] - a[1] <= 15
            for a, b in zip(chain, chain[1:])
        )


@given(SYMBOLS, SYMBOLS, st.integers(0, 8))
def test_edit_distance_matches_full_dp_table(left, right, limit):
    row = list(range(len(right) + 1))
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_symbol != right_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


def test_alignment_splits_at_unrelated_words():
    source = list(range(60))
    target = [*source[:30], *range(100, 120), *source[30:]]
    assert list(align_chain(target, source, [(9, 9), (60, 40)], 10, 80)) == [
        (0, 30, 0),
        (50, 80, 0),
    ]


def repeated_words(texts, length):
    """Return (doc_id, position) for each word in a `length`-gram that occurs in an earlier text."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, text in enumerate(texts):
        tokens = text.split()
        for start in range(len(tokens) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(tokens[start : start + length]), doc_id
                )
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + length))
    return repeated


def test_finds_all_exact_repeats_despite_earlier_fragments(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ITEMS", 0)
    rng = random.Random(1)
    passages = [words(rng, length) for length in (49, 50, 51, 70, 120, 3000)]
    passages += [["la"] * 200, words(rng, 3) * 40]
    fragments = [
        passage[pos : pos + 30]
        for passage in passages[:5]
        for pos in range(0, len(passage), 10)
    ]
    texts = [
        f"{random_text(rng, 20)} {' '.join(fragment)} {random_text(rng, 20)}"
        for fragment in fragments
    ]
    for passage in [*passages * 3, *[passages[3]] * 40]:
        padding = words(rng, rng.choice([0, 1, 1500])), words(rng, rng.choice([0, 90]))
        texts.append(" ".join([*padding[0], *passage, *padding[1]]))

    matches = find_repeated_passages(documents(spark, enumerate(texts))).collect()
    covered = [
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.first_word, row.end_word)
    ]
    assert sorted(covered) == sorted(repeated_words(texts, 50))
    assert all(row.source_id < row.doc_id for row in matches)


def apply_word_edits(passage, positions, edit_types="s"):
    """Return a copy of the passage with one word edited at each position.

    Edits cycle through `edit_types`: "s" substitutes, "i" inserts and "d" deletes.
    """
    edited = list(passage)
    for i, pos in enumerate(sorted(positions, reverse=True)):
        new_word = f"edit{pos}"
        edited[pos : pos + 1] = {
            "s": [new_word],
            "i": [new_word, edited[pos]],
            "d": [],
        }[edit_types[i % len(edit_types)]]
    return edited


def find_missed_duplicates(spark, rng, cases):
    """Return the indices of the cases whose duplicate is not detected in full.

    Each case lists the earlier texts followed by the duplicate.
    """
    texts, undetected = [], {}
    for case_index, case in enumerate(cases):
        texts += [
            f"{random_text(rng, 30)} {' '.join(passage)} {random_text(rng, 30)}"
            for passage in case
        ]
        undetected[len(texts) - 1] = case_index, 30 + len(case[-1])
    for row in find_repeated_passages(documents(spark, enumerate(texts))).collect():
        assert row.source_id < row.doc_id and row.identity >= 0.8
        if (
            row.doc_id in undetected
            and row.first_word <= 30
            and row.end_word >= undetected[row.doc_id][1]
        ):
            del undetected[row.doc_id]
    return [case_index for case_index, _ in undetected.values()]


def test_finds_fuzzy_repeats_down_to_min_identity(spark):
    rng, cases = random.Random(3), []
    for length in [51, 60, 75, 100] * 10:
        interior = range(4, length - 4)
        edits = [(interior[::step], "s") for step in (5, 6, 7, 10, 20)]
        edits += [(interior[::7], "isd"), (rng.sample(interior[::3], length // 7), "s")]
        for positions, edit_types in edits:
            passage = words(rng, length)
            cases.append([passage, apply_word_edits(passage, positions, edit_types)])
    assert find_missed_duplicates(spark, rng, cases) == []


def test_finds_fuzzy_repeats_despite_earlier_fragments(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ITEMS", 0)
    monkeypatch.setattr(edited_repeats, "BUCKET_BYTES", 50_000)
    rng, cases = random.Random(4), []
    for length, fragment_copies in [(50, 1), (60, 1), (80, 1), (200, 1)] * 10 + [
        (60, 150)
    ]:
        for positions in (range(30, length - 4, 40), range(4, length - 4, 7)):
            passage = words(rng, length)
            fragments = [passage[pos : pos + 45] for pos in range(0, length - 15, 15)]
            cases.append(
                [
                    *fragments * fragment_copies,
                    passage,
                    apply_word_edits(passage, positions),
                ]
            )
    assert find_missed_duplicates(spark, rng, cases) == []


def test_contexts_are_not_shuffled_for_coincidental_seed_matches(spark, monkeypatch):
    rng = random.Random(5)
    captured_dfs = []
    flat_map = edited_repeats.flat_map

    def spy_flat_map(*args):
        captured_dfs.append(flat_map(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(edited_repeats, "flat_map", spy_flat_map)
    vocabulary = [f"word{i}" for i in range(30)]
    passage = words(rng, 60)
    texts = [rng.choices(vocabulary, k=300) for _ in range(200)]
    duplicate = apply_word_edits(passage, range(4, 56, 5))
    assert find_missed_duplicates(spark, rng, [[*texts, passage, duplicate]]) == []
    assert 0 < captured_dfs[0].count() < 200


def passage_words_for_seed(texts, word):
    """Return (doc_id, position) for each word in the passages seeded by four repeats of `word`."""
    config, rows = PassageConfig(), []
    for doc_id, text in enumerate(texts):
        seed_positions = (
            pos for pos in range(len(text)) if text[pos : pos + 4] == [word] * 4
        )
        seed_bounds = [bound for pos in seed_positions for bound in (pos, pos + 1)]
        rows += edited_repeats._extract_context_excerpts(
            config, 1, doc_id, " ".join(text), None, seed_bounds
        )
    column_names = ["bucket", "seed", "doc_id", "word", "codes", "uncut"]
    matches = edited_repeats._align_bucket(
        config, pa.table(list(map(list, zip(*rows))), column_names)
    )
    return {
        (doc_id, pos)
        for doc_id, start, end in zip(*matches[:3])
        for pos in range(start, end)
    }


def test_single_word_runs_do_not_trigger_all_pairs_alignment(monkeypatch):
    pair_counts = []
    best_passages = edited_repeats._best_passages

    def spy_best_passages(config, targets, sources):
        pair_counts.append(len(targets))
        return best_passages(config, targets, sources)

    monkeypatch.setattr(edited_repeats, "_best_passages", spy_best_passages)
    # Synthetic texts with long runs of a repeated word.
    texts = [[f"a{i}"] * 35 + ["la"] * 35 + [f"b{i}"] * 35 for i in range(60)]
    assert passage_words_for_seed(texts, "la") == set()
    assert sum(pair_counts) < 100 * len(texts)


def test_single_word_runs_do_not_store_a_context_per_occurrence():
    # Synthetic texts with a long run of a repeated word. Earlier passes have already removed
    # the run from all but the first text.
    config, rows, repeats = PassageConfig(), [], 2_000
    for doc_id in range(50):
        known_passages = (
            [{"first_word": 1, "end_word": repeats + 1}] if doc_id else None
        )
        text = f"start{doc_id} {'la ' * repeats} end{doc_id}"
        rows += edited_repeats._extract_context_excerpts(
            config, 1, doc_id, text, known_passages, [1, repeats - 2]
        )
    column_names = ["bucket", "seed", "doc_id", "word", "codes", "uncut"]
    bucket = pa.table(list(map(list, zip(*rows))), column_names)
    tracemalloc.start()
    matches = edited_repeats._align_bucket(config, bucket)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches == [[]] * 5
    assert bucket.nbytes < 2 * 2**20 and peak_bytes < 30 * 2**20


@given(st.lists(st.text() | st.text("ab \t\n\x0b\x0c\r\x08\x0e\x1c\x85é")))
def test_batch_word_hashing_matches_per_text_hashing(texts):
    texts = [
        "left out",
        *texts,
        " ".join("abcdefghijklmnopqrstu"[:end] for end in range(21)),
    ]
    batch = pa.record_batch({"text": texts}).slice(1)
    expected = [hash_words(text).tolist() for text in texts[1:]]
    assert [hashes.tolist() for (hashes,) in hashed_rows(batch)] == expected


@pytest.mark.parametrize("first_wave", [1, 256])
def test_candidate_pairs_cover_same_words_as_all_pairs(monkeypatch, first_wave):
    def all_pairs(config, seeds, doc_ids, codes, uncut):
        preceding_codes = codes[:, config.context_words - 1]
        yield np.nonzero(
            (doc_ids[:, None] > doc_ids) & (preceding_codes[:, None] != preceding_codes)
        )

    # Synthetic texts with long runs of a repeated word.
    rng = random.Random(6)
    vocabulary = ["la", "la", "la", *"abcdefg"]
    runs_per_text = [rng.choices(vocabulary, k=8) for _ in range(24)]
    texts = [
        [word for word in runs for _ in range(rng.randint(1, 28))]
        for runs in runs_per_text
    ]
    monkeypatch.setattr(context_pairs, "FIRST_WAVE", first_wave)
    covered = passage_words_for_seed(texts, "la")
    monkeypatch.setattr(edited_repeats, "candidate_pairs", all_pairs)
    assert covered and covered == passage_words_for_seed(texts, "la")


def test_near_duplicates_are_aligned_in_small_buckets(spark, monkeypatch):
    rng = random.Random(7)
    captured_dfs = []
    flat_map = edited_repeats.flat_map

    def spy_flat_map(*args):
        captured_dfs.append(flat_map(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(edited_repeats, "flat_map", spy_flat_map)
    passage = words(rng, 100)
    duplicates = [apply_word_edits(passage, [rng.randrange(5, 95)]) for _ in range(700)]
    assert (
        find_missed_duplicates(
            spark,
            rng,
            [[passage, duplicates[0]], *([duplicate] for duplicate in duplicates)],
        )
        == []
    )
    bucket_sizes = [
        row[1]
        for row in captured_dfs[0]
        .groupBy("bucket")
        .agg(F.sum(F.size("word")))
        .collect()
    ]
    assert sum(bucket_sizes) > 60_000 and max(bucket_sizes) < 30_000


def test_hot_seed_peak_memory_is_proportional_to_bucket_size():
    rng = np.random.default_rng(8)
    config = PassageConfig()
    rows = []
    for doc_id in range(30_000):
        word_hashes = rng.integers(2**63, size=130, dtype=np.uint64)
        word_hashes[60:70] = range(10)
        rows += edited_repeats._extract_context_excerpts(
            config, 1, doc_id, word_hashes, None, [60, 61]
        )
    column_names = ["bucket", "seed", "doc_id", "word", "codes", "uncut"]
    bucket = pa.table(list(map(list, zip(*rows))), column_names)
    tracemalloc.start()
    matches = edited_repeats._align_bucket(config, bucket)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches == [[]] * 5 and peak_bytes < 3.5 * bucket.nbytes


def test_passages_and_sources_are_independent_of_batch_sizes(monkeypatch):
    # Synthetic texts with long runs of a repeated word.
    rng = random.Random(9)
    config = PassageConfig()
    rows = []
    for doc_id in range(40):
        runs = rng.choices("aabcde", k=8)
        tokens = [word for word in runs for _ in range(rng.randint(1, 28))]
        rows += edited_repeats._extract_context_excerpts(
            config, 1, doc_id, " ".join(tokens), None, [0, len(tokens) - 3]
        )
    column_names = ["bucket", "seed", "doc_id", "word", "codes", "uncut"]
    bucket = pa.table(list(map(list, zip(*rows))), column_names)
    expected = sorted(zip(*edited_repeats._align_bucket(config, bucket)))
    monkeypatch.setattr(context_pairs, "STEP_PAIRS", 500)
    monkeypatch.setattr(edited_repeats, "SCREENED_BYTES", 20_000)
    monkeypatch.setattr(edited_repeats, "GROUP_ROWS", 100)
    monkeypatch.setattr(excerpts, "MATCHED_RUNS", 100)
    assert (
        expected
        and sorted(zip(*edited_repeats._align_bucket(config, bucket))) == expected
    )


def test_early_termination_does_not_change_alignment_extension(monkeypatch):
    rng, pairs = random.Random(10), []
    for _ in range(3_000):
        tokens = rng.choices(range(rng.choice([3, 50])), k=30)
        positions = rng.sample(range(30), 9)
        edit_types = rng.sample("ssid", 3)
        pairs.append((tokens, apply_word_edits(tokens, positions, edit_types)))
    actual = [chaining._extend_alignment(*pair) for pair in pairs]
    monkeypatch.setattr(chaining, "_may_resume", lambda *_: True)
    assert actual == [chaining._extend_alignment(*pair) for pair in pairs]


def test_best_passages_match_exhaustive_endpoint_search():
    rng = np.random.default_rng(11)
    config = PassageConfig()
    targets = rng.integers(1, 2**31, (2_000, 120), np.uint32)
    sources = targets + (
        rng.random(targets.shape) < rng.random((2_000, 4)).repeat(30, 1) / 2
    )
    left_edits = edited_repeats._min_edits_to_boundary(
        targets.T[:60][::-1], sources.T[:60][::-1], 10
    )
    right_edits = edited_repeats._min_edits_to_boundary(
        targets.T[60:], sources.T[60:], 10
    )
    max_edits = np.array(
        [[length // 5 if length >= 50 else -1] for length in range(121)]
    )
    left_lengths, right_lengths = edited_repeats._find_best_endpoints(
        left_edits, right_edits, max_edits
    )
    starts, ends, _ = edited_repeats._best_passages(config, targets, sources)
    assert 0 < np.count_nonzero(left_lengths + right_lengths) < len(targets)
    assert (starts.tolist(), ends.tolist()) == (
        (60 - left_lengths).tolist(),
        (60 + right_lengths).tolist(),
    )


@pytest.mark.parametrize("is_screened", [False, True])
def test_batch_seed_packing_matches_per_text_packing(monkeypatch, is_screened):
    monkeypatch.setattr(dense_seeds, "PACKED_SEEDS", 1)
    rng = random.Random(12)
    config = PassageConfig()
    rows = []
    expected = []
    radius = 60 if is_screened else 120
    for doc_id in [0, -(2**63), 2**63 - 1, *range(250, 290)]:
        num_words = rng.choice([0, 3, 4, 9, 70, 600])
        split_points = sorted({0, num_words, *rng.choices(range(num_words + 1), k=3)})
        known_spans = [
            bounds
            for bounds in zip(split_points, split_points[1:])
            if rng.random() < 0.7
        ]
        uncovered = set(range(num_words)).difference(
            *(range(*bounds) for bounds in known_spans)
        )
        seed_hits = sorted(
            rng.sample(range(num_words - 3), min(len(range(num_words - 3)), 12))
        )
        for word_index in range(num_words - 3):
            window = range(word_index - radius, word_index + radius)
            if not is_screened or sum(
                pos in window for pos in seed_hits
            ) >= dense_seeds.min_seed_hits(config):
                expected.append((doc_id, word_index, not uncovered.isdisjoint(window)))
        passages = [
            {"first_word": start, "end_word": end} for start, end in known_spans
        ] or None
        seed_bounds = [bound for pos in seed_hits for bound in (pos, pos + 1)]
        rows.append((doc_id, random_text(rng, num_words), passages, seed_bounds))
    batch = pa.record_batch(
        list(map(list, zip(*rows))), ["doc_id", "text", "passages", "places"]
    )
    extract_seeds = partial(
        dense_seeds.suspect_seeds if is_screened else dense_seeds.tailed_seeds, config
    )

    def pack_and_unpack(batches):
        packed = dense_seeds.packed_seeds(extract_seeds, 3, batches)
        table = pa.concat_tables(
            pa.table(columns, ["bucket", "widths", "planes"]) for columns in packed
        )
        return sorted(
            zip(*(column.tolist() for column in dense_seeds.unpack_seeds(table)))
        )

    batch_seeds = pack_and_unpack([batch])
    assert batch_seeds == pack_and_unpack(
        batch.slice(row, 1) for row in range(len(batch))
    )
    assert sorted(seed[1:] for seed in batch_seeds) == sorted(expected)


def test_shuffle_cleanup_is_scoped_and_respects_explicit_config(spark):
    config_key = frames.SHUFFLE_CLEANUP_SETTING
    spark.conf.set(config_key, "false")
    with frames.short_lived_shuffles(spark):
        assert spark.conf.get(config_key) == "false"
    spark.conf.unset(config_key)
    with frames.short_lived_shuffles(spark):
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key, None) is None


def test_removes_exact_and_fuzzy_repeats_and_preserves_other_text(spark):
    rng = random.Random(2)
    passage = words(rng, 120)
    edited = [
        *passage[:30],
        "new",
        *passage[30:55],
        *passage[57:90],
        "other",
        *passage[91:],
    ]
    noisy = [word if pos % 9 < 6 else "noise" for pos, word in enumerate(passage)]
    passage_text = " ".join(passage)
    unique_text = random_text(rng, 70)
    removal_cases = {
        2: (f"Début  ici.\n{passage_text}\nfin 😀", "Début  ici.\nfin 😀", 120),
        3: (f"start {' '.join(edited)} end", "start end", 119),
        4: (f"only the tail\t{passage_text} \n", "only the tail", 120),
        5: (passage_text, "", 120),
        6: (
            f"{passage_text} between {unique_text} {passage_text}",
            f"between {unique_text}",
            240,
        ),
    }
    in_doc_repeat = random_text(rng, 60)
    unchanged_texts = [
        " ".join(noisy),
        f"{in_doc_repeat} {in_doc_repeat}",
        random_text(rng, 100_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [
        (1, f"first {passage_text} holder"),
        (None, passage_text),
        *enumerate(unchanged_texts, 10),
    ]
    expected = {doc_id: (text, 0) for doc_id, text in rows}
    expected |= {
        doc_id: tuple(outcome) for doc_id, (_, *outcome) in removal_cases.items()
    }
    rows += [(doc_id, text) for doc_id, (text, *_) in removal_cases.items()] * 2

    conflicting_columns = {
        name: F.lit("own") for name in ("passages", "seed", "removed_words")
    }
    result = remove_repeated_passages(
        documents(spark, rows).withColumns(conflicting_columns)
    ).collect()
    assert {row.doc_id: (row.text, row.removed_words) for row in result} == expected
    assert len(result) == len(expected) and {row.passages for row in result} == {"own"}
    spans = {row.doc_id: row.removed_spans for row in result}
    assert spans[2] == [(12, 13 + len(passage_text), 120, 1, 1.0)]
    assert spans[3][0].identity == pytest.approx(115 / 119)


def test_config_rejects_min_words_shorter_than_seed_window():
    with pytest.raises(ValueError, match="long enough"):
        PassageConfig(min_words=19)
