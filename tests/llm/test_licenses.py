"""Tests for license scanning, checked against injected notices and unbanded local alignment."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm.license_templates import LicenseTemplate, build_standard_templates
from cartwright.llm.licenses import LicenseIndex, banded_alignment, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

TEMPLATES = build_standard_templates()
INDEX = LicenseIndex(TEMPLATES)
MIT_WORDS = TEMPLATES[0].text.split()


@given(st.text("abc", max_size=10), st.text("abc", max_size=10))
def test_wide_band_finds_optimal_local_alignment(template, words):
    best_score, row = 0, [0] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [0]
        for i, word in enumerate(words):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == template_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score = max(best_score, *row)
    pairs = banded_alignment(template, words, 0, 10)
    edits = sum(max(b[0] - a[0], b[1] - a[1]) - 1 for a, b in zip(pairs, pairs[1:]))
    assert 2 * len(pairs) - edits == best_score


def test_detects_every_template_with_correct_span():
    rng = random.Random(1)
    for template in TEMPLATES:
        prefix = f"İé😀 {random_text(rng, 40)}\n"
        body = template.text.upper().rstrip(".")
        span = len(prefix), len(prefix) + len(body)
        matches = INDEX.scan(f"{prefix}{body}. {random_text(rng, 40)}")
        assert matches == [(template.license, template.name, 1.0, *span)]


def test_reports_partial_coverage_for_edited_license():
    edited_words = [
        *MIT_WORDS[:20],
        "and",
        "more",
        *MIT_WORDS[20:40],
        *MIT_WORDS[46:-10],
    ]
    (match,) = INDEX.scan(" * \n * ".join(edited_words))
    assert match.license == "MIT" and 0.8 < match.coverage < 0.85


@pytest.mark.parametrize(
    ("spdx", "last_words"),
    [
        ("MIT", "DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "DEALINGS IN THE SOFTWARE"),
    ],
)
def test_short_license_match_extends_to_end_of_disclaimer(spdx, last_words):
    variants = [
        " ".join(template.text.split())
        for template in TEMPLATES
        if template.license == spdx
    ]
    full_text = max(variants, key=len)
    (match,) = INDEX.scan(full_text)
    assert match[:4] == (spdx, "text", 1.0, 0) and full_text[: match.end].endswith(
        last_words
    )

    grant, disclaimer = full_text.split("SOFTWARE IS PROVIDED")
    (match,) = INDEX.scan(grant)
    assert match.license == spdx and (match.template == "terms" or match.coverage < 1)
    assert INDEX.scan(disclaimer) == []


def test_matches_every_occurrence_of_a_notice():
    assert [match.start for match in INDEX.scan("All rights reserved. " * 3)] == [
        0,
        21,
        42,
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1.",
        "All rights and seats are reserved for the general public.",
        " ".join(MIT_WORDS[:15]),
    ],
)
def test_similar_wording_does_not_match(text):
    assert INDEX.scan(text) == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([LicenseTemplate("X", "notice", "by me")])


def test_scans_full_text_and_finds_no_license_in_edge_cases(spark):
    long_text = f"{
        random_text(random.Random(2), 100_000)
    } Licensed under CC BY-NC 4.0. All rights reserved"
    rows = [(None, long_text)] * 2 + list(enumerate(EDGE_CASE_TEXTS))
    input_df = documents(spark, rows).withColumn("licenses", F.lit("own"))
    actual = scan_licenses(input_df).select("doc_id", "licenses").collect()
    assert len(actual) == len(rows)
    for doc_id, licenses in actual:
        assert licenses == (
            ["CC-BY-NC-4.0", "LicenseRef-Reserved"] if doc_id is None else []
        )
