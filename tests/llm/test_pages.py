"""Tests for HTML parsing, exact inference on trees and content extraction from held-out synthetic pages."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.pages.dom import parse
from beatbook.llm.pages.extraction import extract_main_content, fit
from beatbook.llm.pages.features import describe
from beatbook.llm.pages.tree_model import Forest
from tests.llm.corpora import collect_multiset, make_documents_df, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
MARKUP = """<p> </p> <div> </div> <h1> <a\thref> </a> <li> <br> <td> <article> <nav> <b\thidden> </b> <script> <title>
    </title> <!-- --> < > = " ' &amp; &#99999999; text <x-y> <x-y\thidden> </x-y> <svg> <svg/> </svg>""".split()


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def make_text(max_words: int) -> str:
        return generate_text(rng.randint(1, max_words), rng.random())

    def make_container(tag: str, css_class: str, inner_html: str) -> str:
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if seed % 2
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    lines = [make_text(8), *(make_text(60) for _ in range(rng.randint(2, 8)))]
    blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    blocks.insert(
        rng.randint(1, len(blocks)), f'<div class="advert">{make_text(30)}</div>'
    )
    menu = make_container(
        "nav", "menu", "".join(f'<li><a href="/">{make_text(2)}</a>' for _ in range(4))
    )
    comments = "".join(
        f"<div><h4>{make_text(2)}</h4><p>{make_text(80)}</div>"
        for _ in range(rng.randint(0, 5))
    )
    trailing_html = f'<div id="comments">{comments}</div>{make_container("footer", "footer", make_text(20))}'
    return menu + make_container(
        "article", "post", "".join(blocks)
    ) + trailing_html, "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(80)), (None, "text"), ("<p>text", None), ("", "")]
    return fit(make_documents_df(spark, rows, "html string, text string"), max_pages=60)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;e<p>&lt;p&gt; &amp;amp; &#233;",
            ["a bc d e", "<p> &amp; é"],
        ),
        (
            '<head><title>t</title><script>x="</p>"</script><style>p{}</style><body>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<div title='a>b'>1 < 2<br>x<hr>y</span></div>z", ["1 < 2", "x", "y", "z"]),
        (
            '<p>a<span hidden>b</span>c<p style="display: none">d<p class="hidden-xs">e',
            ["ac", "e"],
        ),
        ("<UL><LI>a<li>b</ul>c<script>never closed<p>d", ["a", "b", "c"]),
        (
            "<p>a<svg><svg/><svg></svg><text>x</text></svg>b<template><template></template>y</template>c",
            ["abc"],
        ),
        (
            "<script src=a/>x</script>a<script/>b<script>'</script-x>'</script >c<video>y</video><svg/>d",
            ["abcd"],
        ),
        ("<p>a<!-->b<!--->c<!-- x --!>d", ["abcd"]),
        (
            "<p><x-term>a</x-term> <math><mi>x</mi><mo>=</mo></math>1<o:p></o:p><x-y hidden>z</x-y>.",
            ["a x=1."],
        ),
        ("<x-menu>a</x-menu><x-story>b</x-story>", ["a", "b"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};&#{'0' * 5000};",
            ["A\ufffd\ufffd"],
            id="endless numbers",
        ),
    ],
)
def test_text_blocks(html, blocks):
    assert [node.text for node in parse(html).nodes if node.text] == blocks


def test_block_inherits_class_names_from_sole_inline_element():
    nodes = parse(
        '<p> <span class="ad">a <b>b</b></span> <p><span class="ad">c</span> d'
    ).nodes
    assert [(node.text, node.names) for node in nodes if node.text] == [
        ("a b", "ad"),
        ("c d", ""),
    ]


def test_oversized_title_is_ignored():
    headings = "<h2>a b</h2><p>c" * 2000
    assert describe(parse(f"<title>{'a b ' * 100_000}</title>{headings}")) == describe(
        parse(headings)
    )


def test_implied_end_tags_make_siblings():
    nodes = parse("<div><p><b>a<p>b<table><tr><td>c<td>d<tr><td>e</div><p>f").nodes
    pairs = Counter(
        (nodes[node.parent].tag, node.tag) for node in nodes[1:] if not node.text
    )
    assert pairs == {
        ("body", "div"): 1,
        ("div", "p"): 2,
        ("div", "table"): 1,
        ("table", "tr"): 2,
        ("tr", "td"): 3,
    } | {("body", "p"): 1}


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=30).map("".join))
def test_arbitrary_markup_yields_tree_with_features_per_node(html):
    page = parse(html)
    assert all(node.parent < index for index, node in enumerate(page.nodes))
    assert len(describe(page)) == len(page.nodes)


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest([[-1, 0, 1, 1, 0, 4], [-1], [-1, 0]])
    unary_scores = rng.normal(size=9)
    pairwise_scores = rng.normal(size=(2, 2))
    labellings = np.array(list(product([0, 1], repeat=9)))
    parent_labels = labellings[:, forest.parents[forest.children]]
    child_labels = labellings[:, forest.children]
    probs = np.exp(
        labellings @ unary_scores
        + pairwise_scores[parent_labels, child_labels].sum(axis=1)
    )
    probs /= probs.sum()
    marginals, pair_counts = forest.expectations(unary_scores, pairwise_scores)
    assert marginals == pytest.approx(probs @ labellings)
    edge_states = 2 * parent_labels + child_labels
    assert pair_counts.ravel() == pytest.approx(
        [probs @ (edge_states == state).sum(axis=1) for state in range(4)]
    )


def test_unseen_pages_are_extracted_exactly(spark, model):
    labelled = {page_id: labelled_page(page_id) for page_id in range(1000, 1060)}
    pages_df = make_documents_df(
        spark,
        [(page_id, "url", html) for page_id, (html, _) in labelled.items()],
        PAGES_SCHEMA,
    )
    assert collect_multiset(extract_main_content(pages_df, model)) == {
        (page_id, "url", text, len(text)): 1 for page_id, (_, text) in labelled.items()
    }


def test_extraction_handles_edge_case_pages(spark, model):
    lines = [generate_text(30, seed) for seed in range(3000)]
    long_html = f"<article><h1>{'<p>'.join(lines)}"
    text = "\n".join(lines)
    rows = [
        (1, None, long_html),
        (1, None, long_html),
        (None, "u", None),
        (2, "u", ""),
        (3, "u", "<div>" * 50_000),
    ]
    assert collect_multiset(
        extract_main_content(make_documents_df(spark, rows, PAGES_SCHEMA), model)
    ) == Counter(
        [(1, None, text, len(text))] * 2
        + [(page_id, "u", "", 0) for page_id in (None, 2, 3)]
    )
    assert extract_main_content(
        make_documents_df(spark, [], PAGES_SCHEMA), model
    ).isEmpty()


def test_model_fitted_on_empty_input_extracts_nothing(spark):
    untrained = fit(make_documents_df(spark, [], "html string, text string"))
    assert (
        extract_main_content(
            make_documents_df(spark, [(1, "u", "<p>text")], PAGES_SCHEMA), untrained
        )
        .first()
        .text
        == ""
    )
