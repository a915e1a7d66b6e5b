"""Test case and accent folding, tokenization and label parsing."""

import sys
import unicodedata

from pyspark.sql import functions as F

from cartwright.functions.labels import (
    normalize_labels,
    label_ordinal,
    find_unknown_labels,
)
from cartwright.functions.text import fold, fold_string, is_full_match, words
from cartwright.model.shop import CATEGORIES, TAGS
from cartwright.operators.relevance import extract_terms
from tests.support.awkward_shop import COMBINING_ACUTE
from tests.support.comparison import evaluate, collect_sorted_rows


def test_fold_normalizes_case_and_accents_but_preserves_whitespace(spark):
    texts = [
        "CAFÉ",
        f"cafe{COMBINING_ACUTE}",
        " Café ",
        "ЁЖ",
        "İ",
        "Søren",
        "한글",
        "",
        None,
    ]
    expected = ["cafe", "cafe", " cafe ", "еж", "i", "søren", "한글", "", None]
    assert evaluate(spark, fold, texts) == expected


def test_fold_matches_canonical_decomposition_for_european_scripts(spark):
    letters = [
        letter
        for letter in map(chr, range(sys.maxunicode))
        if unicodedata.ucd_3_2_0.category(letter) in ("Lu", "Ll")
        and len(unicodedata.normalize("NFD", letter)) > 1
    ]
    assert len(letters) > 700
    assert evaluate(spark, fold, letters) == [fold_string(letter) for letter in letters]


def test_extract_terms_returns_whole_tokens_without_stop_words(spark):
    text = f"The USB_C hub, 4K: semi-me{COMBINING_ACUTE}canique {'x' * 84} {'y' * 85} 2024 de{COMBINING_ACUTE}"
    texts_df = spark.createDataFrame(
        [(1, text), (2, ""), (3, None)], "id int, text string"
    )
    terms = ["usb_c", "hub", "semi", "mecanique", "x" * 84, "2024"]
    assert collect_sorted_rows(extract_terms(texts_df, "id", F.col("text"))) == sorted(
        (1, t) for t in terms
    )


def test_words_does_not_truncate_long_text(spark):
    (tokens,) = evaluate(spark, words, ["filler " * 50_000 + "finale"])
    assert (len(tokens), tokens[-1]) == (50_001, "finale")


def test_full_match_rejects_trailing_newline(spark):
    def is_digits_or_dash(text):
        return is_full_match(text, r"\d+|-")

    assert evaluate(spark, is_digits_or_dash, ["12", "12\n", "12-"]) == [
        True,
        False,
        False,
    ]


def test_label_ordinals_follow_declaration_order(spark):
    values = ["electronics", "BÖOKS", "books ", None]
    ordinals = evaluate(spark, lambda value: label_ordinal(value, CATEGORIES), values)
    assert ordinals == [1, 3, 0, None]


def test_comma_separated_list_splits_into_declared_and_unknown_labels(spark):
    label_lists = ["heavy,NEW,heavy", "", "b,,new,B,b", None]
    declared = evaluate(spark, lambda text: normalize_labels(text, TAGS), label_lists)
    unknown = evaluate(spark, lambda text: find_unknown_labels(text, TAGS), label_lists)
    assert declared == [["new", "heavy"], [], ["new"], None]
    assert unknown == [[], [], ["b", "", "B"], None]
