"""Tests for main-text extraction, checked against enumerated label sequences and held-out pages.

All pages and reader comments are synthetic test data.
"""

from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm.crf import CRFObjective, CRFModel
from cartwright.llm.html_blocks import extract_block_features, parse_text_blocks
from cartwright.llm.html_examples import generate_example_pages
from cartwright.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    main_text,
)
from tests.llm.corpora import table
from tests.support.comparison import collect_sorted_rows

OPENING_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to its northern wall and locks."
CLOSING_PARAGRAPH = "Ferries will run twice a day until May, when the full summer timetable takes over again."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{OPENING_PARAGRAPH}</p>{{}}<p>At last.</p><p>{CLOSING_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens {OPENING_PARAGRAPH} At last. {CLOSING_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
READER_COMMENT_HTML = "<p>I have waited for this all winter and I must say that the new wall looks splendid.</p>"
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <a> </a> <div> </div> <svg/> <![ <!x < & x".split()
)

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>"
    + ARTICLE_HTML.format(
        '<div class="adSlot">Buy two tickets and get a third one free.</div>'
    )
    + f'<section id="comments"><article>{READER_COMMENT_HTML * 5}</article></section></article></main>'
    + f"<aside>{READER_COMMENT_HTML}</aside><footer>&copy; Gazette</footer>",
    "classes": '<body class="sidebar-left"><div class="cookie-bar">We use cookies.</div>'
    + f'<div class="wrap has-sidebar"><div class="top-menu">{NAV_LINKS_HTML}</div><div class="entry">'
    + ARTICLE_HTML.format(
        "<form><label>Your address, for our letter</label><button>Go</button></form>"
    )
    + f'</div><div class="user-comments"><div class="content">{READER_COMMENT_HTML * 3}</div></div></div>',
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.format('')}</div><div>{NAV_LINKS_HTML}</div><div>© 2026</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML.format('')}<tr><td>© Gazette</table>",
    "wrapped": f'<form><div class="menu">{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.format("")}</div></form>',
    "alone": ARTICLE_HTML.format(
        "<p hidden>Draft note.</p><script>let x = '</p>';</script>"
    ),
}


def pages(spark, htmls):
    return table(spark, enumerate(htmls), page_id=pa.int64(), html=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(label_by_markup(pages(spark, [])))


def chain_score(labels, emissions, transitions):
    return np.dot(labels, emissions) + sum(
        transitions[a][b] for a, b in zip(labels, labels[1:])
    )


@given(
    st.lists(st.integers(-4, 4), max_size=7),
    st.lists(st.integers(-3, 3), min_size=4, max_size=4),
)
def test_viterbi_finds_highest_scoring_label_sequence(emissions, flat_transitions):
    transitions = [flat_transitions[:2], flat_transitions[2:]]
    weights = {str(value): value for value in emissions}
    labels = CRFModel(weights, transitions).decode(
        [[str(value)] for value in emissions]
    )
    scores = (
        chain_score(candidate, emissions, transitions)
        for candidate in product((0, 1), repeat=len(emissions))
    )
    assert chain_score(labels, emissions, transitions) == max(scores)


def test_crf_loss_and_gradient_match_brute_force():
    sequences = [
        ([["a"], ["a", "b"], [], ["b"]], [1, 1, 0, 0]),
        ([["b"], ["a"]], [0, 1]),
        ([["a"]], [0]),
    ]

    def brute_force_loss(params):
        weights = dict(zip("ab", params))
        transitions = params[2:].reshape(2, 2)
        loss = params @ params / 4
        for items, labels in sequences:
            emissions = [sum(map(weights.get, item)) for item in items]
            candidates = product((0, 1), repeat=len(items))
            loss += np.logaddexp.reduce(
                [
                    chain_score(candidate, emissions, transitions)
                    for candidate in candidates
                ]
            )
            loss -= chain_score(labels, emissions, transitions)
        return loss

    params = np.random.default_rng(1).normal(size=6)
    loss, gradient = CRFObjective(sequences, penalty=0.5)(params)
    numerical_gradient = [
        (brute_force_loss(params + step) - brute_force_loss(params - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert loss == pytest.approx(
        brute_force_loss(params)
    ) and gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b> &amp;lt; &#233;&nbsp;\n c<br>d<p>e", ["ab &lt; é c d", "e"]),
        (
            "<title>t</title><style>p{}</style><!-- <p>c -->x<div>y</div>z",
            ["x", "y", "z"],
        ),
        ('<p>a <span style="display: none">b</span>c</i></div> 1 < 2', ["a c 1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "deep"],
)
def test_parses_leaf_text_blocks(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extracts_features_from_arbitrary_markup(fragments):
    blocks = parse_text_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(model, layout):
    assert main_text(model, LAYOUTS[layout]) == ARTICLE_TEXT


def test_labels_held_out_blocks_accurately(model):
    is_correct = []
    for html, expected_text in islice(generate_example_pages(900), 600, None):
        blocks = parse_text_blocks(html)
        labels = model.decode(extract_block_features(blocks))
        is_correct += [
            label == (block.text in expected_text.split("\n"))
            for block, label in zip(blocks, labels)
        ]
    assert np.mean(is_correct) > 0.98


def test_learns_main_text_from_custom_labels(spark):
    rows = [(f"<p>note {n}</p><pre>code {n}</pre>", f"code {n}") for n in range(30)]
    rows += [(None, "x"), ("<p>unlabelled</p>", None)]
    custom_model = fit_extractor(
        table(spark, rows, html=pa.string(), main_text=pa.string()), examples=[]
    )
    assert (
        main_text(custom_model, "<p>other note</p><pre>other code</pre>")
        == "other code"
    )


def test_label_by_markup_only_labels_pages_with_a_leading_article(spark):
    htmls = [
        f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.format('')}</article>",
        LAYOUTS["bare"],
        None,
    ]
    labels = dict(label_by_markup(pages(spark, htmls)).collect())
    assert labels == dict(
        zip(
            htmls,
            [
                f"Harbour reopens\n{OPENING_PARAGRAPH}\nAt last.\n{CLOSING_PARAGRAPH}",
                None,
                None,
            ],
        )
    )


def test_handles_empty_duplicate_and_very_long_pages(spark, model):
    long_page = f"<article>{f'<p>{OPENING_PARAGRAPH}</p>' * 20_000}</article>"
    htmls = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        LAYOUTS["bare"],
        LAYOUTS["bare"],
        long_page,
    ]
    extracted_df = extract_main_text(
        pages(spark, htmls).withColumn("text", F.lit(1)), model
    )
    expected = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([OPENING_PARAGRAPH] * 20_000),
    ]
    assert collect_sorted_rows(extracted_df.drop("html")) == list(enumerate(expected))
