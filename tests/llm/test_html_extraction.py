"""Tests for main text extraction, using synthetic HTML pages that are not in the training set."""

import html
import re

import pytest

from starhaul.llm import queries
from starhaul.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    weakly_label_pages,
)
from starhaul.llm.page_blocks import block_features, parse_text_blocks
from tests.builders import make_df
from tests.llm.corpus import make_documents_df, check_passthrough_and_collect

TITLE = "River ferry returns after ten years"
FIRST_PARAGRAPH = "The ferry crossed the river on Monday for the first time in a decade, with forty people and a goat on board."
SECOND_PARAGRAPH = "It will run twice an hour until the autumn, when the council decides whether the crossing pays for itself."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>What comes next</h2><p>{SECOND_PARAGRAPH}</p><p>Fares stay.</p>"
MAIN_TEXT = "\n\n".join(
    [TITLE, FIRST_PARAGRAPH, "What comes next", SECOND_PARAGRAPH, "Fares stay."]
)

NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">Local news</a><li><a href="/sport">Sport</a></ul>'
COMMENT_HTML = "<p>I took that ferry every day as a child, and I can tell you it was never once on time in those years.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside><footer>© Us</footer>",
    "class names": f'<div class="cookie-bar">{COMMENT_HTML}</div><div id="topNav">{NAV_LINKS_HTML}</div><div class="wrap">'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}</div></div>'
    f'<div class="comment-list"><div class="content">{COMMENT_HTML * 9}</div></div><div id="footer">{COMMENT_HTML}</div>',
    "no names": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">All rights reserved.</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© 2025 Gazette</table>",
    "inserts": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="ad-slot">{COMMENT_HTML}</div><script>"<p>no</p>"</script><h2>',
    )
    + f'<p hidden>Hidden.</p><form><label>Your mail</label><input></form><div class="comments">{COMMENT_HTML}</div>',
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(weakly_label_pages(make_df(spark, "html string", [])))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p><b>one<br>two<p>th<i>ree</i> &amp;&#x41;&nbsp;\n x</b>y",
            ["one two", "three &A xy"],
        ),
        (
            "<title>t</title><style>p{}</style><!-- <p>c --><div>a<div>b</div>c</div></p>d",
            ["a", "b", "c", "d"],
        ),
        ("<![bogus]><ul><li>a<ul><li>b</ul><li>c</ul>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["inline", "nested", "broken", "deep"],
)
def test_parses_pages_into_text_blocks(page, texts):
    blocks = parse_text_blocks(page)
    assert [block.text for block in blocks] == texts
    assert len(block_features(blocks)) == len(texts)


def test_extracts_main_text_from_every_layout(spark, model):
    rows = extract_main_text(
        make_df(spark, "layout string, html string", LAYOUTS.items()), model
    ).collect()
    assert {row.layout: row.text for row in rows} == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_handles_edge_cases_and_long_pages(spark, model):
    long_page = f"<article>{ARTICLE_HTML}{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    pages = [
        (1, None),
        (None, ""),
        (2, "<script>x"),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, long_page),
    ]
    pages_df = make_documents_df(spark, pages, "page_id bigint, html string")
    texts = sorted(
        row.text
        for row in check_passthrough_and_collect(extract_main_text(pages_df, model))
    )
    assert texts == [
        "",
        "",
        "",
        MAIN_TEXT,
        MAIN_TEXT,
        MAIN_TEXT + f"\n\n{FIRST_PARAGRAPH}" * 20_000,
    ]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_extractor_learns_main_text_from_labelled_pages(spark):
    page = LAYOUTS["semantic"]
    nav_model = fit_extractor(
        make_df(
            spark,
            "html string, main_text string",
            [(page, "Home\n\nLocal news\n\nSport")] * 9,
        )
    )
    (row,) = extract_main_text(
        make_df(spark, "html string", [(page,)]), nav_model
    ).collect()
    assert row.text == "Home\n\nLocal news\n\nSport"


def test_extracts_articles_from_sample_data(spark, large_dir):
    expected = []
    for page_id, url, page in queries.read_table(spark, large_dir, "pages").collect():
        fragments = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, paragraphs))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.main_texts(spark, large_dir).collect()) == sorted(expected)
