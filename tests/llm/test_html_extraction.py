"""Tests for HTML main content extraction. All pages, including reader comments, are synthetic."""

import itertools
import random

import numpy as np
import pytest

from farelake.llm import dom
from farelake.llm.html_examples import bootstrap_pages
from farelake.llm.html_extraction import ContentModel, DomTreeBatch, fit_content_model
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_df,
    random_prose,
    with_conflicting_columns,
)
from tests.llm.sites import STYLES, make_site_page

PAGES_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first ferries left on time."
SECOND_PARAGRAPH = "Engineers had replaced the whole eastern pier, which a storm had torn loose in November of last year."
COMMENT = (
    "I have taken this ferry for thirty years and must say at some length that it was never this punctual. "
    * 2
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"


def _make_pages_df(spark, seed: int):
    rng = random.Random(seed)
    pages = [
        f"<nav>{MENU}</nav><article><h1>{random_prose(rng, 6)}</h1><p>{random_prose(rng, 80)}<p>{random_prose(rng, 30)}</article>"
        for _ in range(60)
    ]
    return make_df(spark, PAGES_SCHEMA, enumerate([None, "", *pages]))


@pytest.fixture(scope="module")
def model(spark) -> ContentModel:
    return fit_content_model(
        bootstrap_pages(with_conflicting_columns(_make_pages_df(spark, 8), "made"))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b><br>c\n d<p>&lt;e&gt;&nbsp;&amp;amp; &#233;",
            ["ab c d", "<e> &amp; é"],
        ),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><STYLE>p{}</style ><title>no</title>yes',
            ["yes"],
        ),
        ('<div title="a > b">1 < 2</div></p></span>3', ["1 < 2", "3"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>d<!-- never closed <p>e",
            ["a", "b", "c", "d"],
        ),
        ("&#" + "9" * 5_000 + ";<a href='cut", ["\ufffd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert list(filter(None, dom.parse(page).texts)) == blocks


def test_message_passing_matches_brute_force_marginals():
    forest = DomTreeBatch(["<div><p>a</p>b</div>c", "d"])
    rng = np.random.default_rng(0)
    random_model = ContentModel(
        rng.normal(size=(forest.features.max() + 1, 3)) / 3, rng.normal(size=(3, 3))
    )
    unary_scores = random_model.weights[forest.features].sum(1)
    states = np.array(list(itertools.product(range(3), repeat=len(unary_scores))))
    children = np.concatenate(forest.levels)
    pairwise_scores = random_model.ties[
        states[:, forest.parents[children]], states[:, children]
    ]
    weights = np.exp(
        unary_scores[np.arange(len(unary_scores)), states].sum(1)
        + pairwise_scores.sum(1)
    )
    expected = np.stack(
        [np.average(states == state, 0, weights) for state in range(3)], 1
    )
    np.testing.assert_allclose(random_model.marginals(forest)[0], expected, atol=1e-9)


def test_generalizes_to_held_out_layouts(spark, model):
    held_out = (
        bootstrap_pages(_make_pages_df(spark, 9), layouts=500).toArrow().to_pydict()
    )
    extracted_texts = model.main_texts(held_out["html"])
    matches = [
        sorted(text.split()) == sorted(" ".join(expected_blocks).split())
        for text, expected_blocks in zip(extracted_texts, held_out["content"])
    ]
    assert np.mean(matches) > 0.85


@pytest.mark.parametrize("boxed_lead", [False, True], ids=["plain title", "boxed lead"])
@pytest.mark.parametrize("style", STYLES)
def test_removes_boilerplate_from_full_pages(model, style, boxed_lead):
    rng = random.Random(24)
    pages, expected_texts = zip(
        *(make_site_page(style, rng, boxed_lead) for _ in range(200))
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(model.main_texts(pages), expected_texts)
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><p>The Daily Example</p>{MENU}</header><div class="cookie-banner">We use cookies.</div>
            <main><article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><div class="advert">Buy boats now!</div>
            <p>Yes.</p><p>{SECOND_PARAGRAPH}</p>
            <footer><a href="/s">Share</a></footer></article><section id="comments"><p>{COMMENT}</p></section></main>
            <aside><p>{SECOND_PARAGRAPH}!</p></aside><form><label>Name</label><input></form><footer>&copy; Example</footer>""",
        f"""<div id="topNav">{MENU}</div><div class="wrap">
            <div class="story"><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>
            <div class="commentList"><div>{COMMENT}</div></div></div><div id="footer">All rights reserved</div>""",
        f"<div>{MENU}</div><div><h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div><div>{MENU}</div>",
    ],
    ids=["semantic tags", "class names", "neither"],
)
def test_extracts_main_text_from_handwritten_pages(model, page):
    assert model.main_texts([page]) == [
        f"Harbour {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
    ]


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article><h1>T</h1>{f'<p>{FIRST_PARAGRAPH}' * 5_000}</article>"
    pages = [
        None,
        "",
        "<script>only()</script>",
        long_page,
        long_page,
        "<div>" * 5_000,
        "<" * 50_000 + "<a b='" * 20_000,
    ]
    texts = collect_sorted_by_id(
        model.extract(
            with_conflicting_columns(
                make_df(spark, PAGES_SCHEMA, enumerate(pages)), "text"
            )
        ),
        "text",
    )
    assert texts[:6] == [
        "",
        "",
        "",
        *[" ".join(["T", *[FIRST_PARAGRAPH] * 5_000])] * 2,
        "",
    ]
    assert model.extract(make_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_model_trained_on_empty_input_extracts_nothing(spark):
    assert fit_content_model(
        bootstrap_pages(make_df(spark, PAGES_SCHEMA, []))
    ).main_texts(["<p>text"]) == [""]
