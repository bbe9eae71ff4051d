"""Test main-text extraction and its minimum-cut solver using synthetic pages."""

import html
import re
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from martloom.llm import queries
from martloom.llm.html_extraction import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    extract_page_text,
)
from martloom.llm.min_cut import solve_min_cut
from martloom.sources.tables import read_table
from tests.llm.corpora import write_corpus
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows

ARTICLE_TEXT = (
    "The harbour was quiet that morning, and the boats lay still on the grey water."
)
NAV_MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>The news</a><li><a href='/x'>Us</a></ul>"

PAGES = {
    f"""<html><head><title>Tab</title><style>p {{}}</style><script>w("</p>")</script></head>
    <body class="has-sidebar"><header><p>{ARTICLE_TEXT}</p></header><nav>{NAV_MENU_HTML}</nav>
    <div id="cookieNotice">{ARTICLE_TEXT}</div>
    <article><header><h1>Fish &amp; chips</h1></header><p><b>{ARTICLE_TEXT}<br>It&#8217;s <i>la</i>te.
    <p>Yes.</p><div class="ad-slot"><p>{ARTICLE_TEXT}</p></div><!-- note --><p hidden>Unseen</p>
    <ul><li>One<li>Two &lt;3</ul><p>See\n <a href="/map">the map</a>.</p>
    <form><label>Your name</label><button>Send</button></form>
    <section id="comments"><article><p>{ARTICLE_TEXT}</p></article></section></article>
    <aside><p>{ARTICLE_TEXT}</p></aside><footer>&copy; {ARTICLE_TEXT}</footer>""": (
        f"Fish & chips\n{ARTICLE_TEXT} It’s late.\nYes.\nOne\nTwo <3\nSee the map."
    ),
    f"<div>{NAV_MENU_HTML}</div><div><div>{ARTICLE_TEXT}</div><div>Later</div><div>{ARTICLE_TEXT}</div></div>"
    f"<div>{NAV_MENU_HTML}</div><div>© 2025</div>": f"{ARTICLE_TEXT}\nLater\n{ARTICLE_TEXT}",
    f"<form><div>{NAV_MENU_HTML}</div><main><p>{ARTICLE_TEXT}</main></form>": ARTICLE_TEXT,
    f"<div class='sidebar-left'><h1>Dawn</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}<aside>{ARTICLE_TEXT}</aside></div>": (
        f"Dawn\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}"
    ),
    f"<nav>{NAV_MENU_HTML}</nav>": "",
    f"</p></div><![what]><p>{ARTICLE_TEXT} &#{'9' * 5000};": f"{ARTICLE_TEXT} \N{REPLACEMENT CHARACTER}",
    "<div>" * 5000 + f"<p>{ARTICLE_TEXT}" * 5000: "\n".join([ARTICLE_TEXT] * 5000),
    "": "",
    None: "",
}


def test_extracts_article_text_without_boilerplate(spark, tmp_path):
    pages = [(None, None, page) for page in PAGES] * 2
    result = queries.page_main_text(spark, write_corpus(spark, tmp_path, pages=pages))
    expected = [(None, None, text, len(text)) for text in PAGES.values()] * 2
    assert_rows_equal(result.collect(), expected)


def test_extracted_text_matches_article_element(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_rows(medium_dir, "pages")
    ]
    result = queries.page_main_text(spark, medium_dir).select("page_id", "text")
    assert_rows_equal(result.collect(), expected)


def test_classifier_trained_on_one_site_generalizes_to_other_layouts(spark, medium_dir):
    weights = fit_block_classifier(read_table(spark, medium_dir, "pages"))
    assert weights != PRIOR_WEIGHTS
    assert {page: extract_page_text(page or "", weights) for page in PAGES} == PAGES


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.page_main_text(spark, empty_dir).collect() == []


@given(
    st.lists(st.sampled_from([*"<>/&#;![]-=' ", "p", "a", "li", "nav", "script", "x9"]))
)
def test_handles_malformed_markup(fragments):
    assert "  " not in extract_page_text("".join(fragments))


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            score for score, label in zip(scores, labels) if label
        ), sum(labels)

    assert tuple(solve_min_cut(scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )
