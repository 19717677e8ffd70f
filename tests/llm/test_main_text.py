"""Tests for main-text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.main_text import extract_main_text, with_main_text
from spokehouse.llm.queries import page_main_text
from tests.llm.support import read_export_rows
from tests.support import create_df, ordered, collect_sorted_rows

LONG_SENTENCE = "Rivers rise, bend, flood and fall, and the towns beside them, large or small, plan for it."
COMMENTS_HTML = (
    "<p>Well, I think, honestly, that this, too, is wrong, as ever, and here is why.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, worth, reading, {n}</a>' for n in range(30)
)
UNTITLED_BODY_HTML = (
    f"<p>{LONG_SENTENCE}</p><p>Yes.</p><ul><li>one<li>two</ul><p>{LONG_SENTENCE}"
)
BODY_HTML = f"<h1>Rivers</h1>{UNTITLED_BODY_HTML}"
HTML_FRAGMENTS = [" ", *"< > </ <! <![ <? -- p a td li div nav ' = &# ; /".split()]
TEXT = f"Rivers {LONG_SENTENCE} Yes. one two {LONG_SENTENCE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article><footer>{LONG_SENTENCE}</footer>",
        f"<header><h1>Site</h1></header><main>{BODY_HTML}</main><aside>{COMMENTS_HTML}</aside>",
        f'<div class="post">{BODY_HTML}</div><div id="userComments"><article>{COMMENTS_HTML}</article></div>',
        f'<article>{BODY_HTML}<div class="ad-slot">Buy</div><form>Mail<input></form></article>',
        f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY_HTML}</div><div>All rights reserved</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<tr><td>Imprint</table>",
        f'<body class="sidebar"><form><div class="has-sidebar">{BODY_HTML}</div></form>',
        f"<nav><a href=/>Home</a><article>{BODY_HTML}</article>",
        f'<p class="cookie-notice">{LONG_SENTENCE}</p>{BODY_HTML}<p hidden>x<p style="display: none">y',
        f'<script>a = "</p>";</script><style>p {{}}</style><![odd]>{BODY_HTML}<!-- never ends <p>x',
        f"<article><h1>Rivers</h1><section><p>{LONG_SENTENCE}<p>Yes.</section>one<br>two<div>{LONG_SENTENCE}",
        f"<h1>Rivers</h1><div><p>{LONG_SENTENCE}</div><p>Yes.<ul><li>one<li>two</ul><div><p>{LONG_SENTENCE}</div>",
        f'<article class="post comments-open">{BODY_HTML}</article><div id="comments">{COMMENTS_HTML}</div>',
        f'<div class="content-sidebar-wrap"><div>{BODY_HTML}</div></div><div id="comments">{COMMENTS_HTML}',
        f'<form><div class="sidebar-left"><div>{BODY_HTML}</div></div></form><aside>{COMMENTS_HTML}</aside>',
        f'<form><div class="content">{BODY_HTML.replace("h1", "h2")}</div></form>',
        f"<article>{BODY_HTML}</article><section><h2>9 Comments</h2><div>{COMMENTS_HTML}</div></section>",
        f'<div class="masthead"><h1>Site</h1>{COMMENTS_HTML}</div><div>{BODY_HTML}</div>',
        f"<article><header><h1>Rivers</h1><p>Posted on Monday</header>{UNTITLED_BODY_HTML}</article>",
        f'<div><div class="entry-header"><h1>Rivers</h1>Monday</div><div>{UNTITLED_BODY_HTML}</div></div>',
        f"<main><h1>Rivers</h1><article>{UNTITLED_BODY_HTML}</article></main>",
        f"<div><div><h3>Browse</h3><nav>{LINKS_HTML}</nav></div><article>{BODY_HTML}</article></div>",
        f"<ul>{LINKS_HTML}</ul>{BODY_HTML}<div><a>Terms</a> | <a>Jobs</a> | <a>Help</a></div>",
        f"<div><p><a>Home</a> <a>News</a> <a>Sport</a></p>{BODY_HTML}<ul>{LINKS_HTML}</ul></div>",
        f'<div id="cookiebar">{LONG_SENTENCE}</div>{BODY_HTML}<div class="sitefooter">{LONG_SENTENCE}</div>',
        f'<div class="topnav">Home</div>{BODY_HTML}<div id="usercomments">{COMMENTS_HTML}</div>',
        f'<h1>Rivers</h1><div class="commentary nosidebar">{UNTITLED_BODY_HTML}</div>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == TEXT


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Caf&eacute; &amp;amp;\n&#x1F600;&nbsp;un<b>bro</b>ken <a>link</a>, 1 < 2 &amp"
    assert extract_main_text(page) == "Café &amp; 😀 unbroken link, 1 < 2 &"


def test_heading_anchor_and_header_class_are_not_treated_as_boilerplate():
    page = f'<div>{BODY_HTML}<h2 id="related-work" class="section-header">Related work</h2></div>'
    assert extract_main_text(page) == f"{TEXT} Related work"


def test_keeps_sections_with_separate_headings_and_wrappers():
    short = f"<h2>A</h2><div><p>{LONG_SENTENCE}</div>"
    long = f"<h2>B</h2><div>{f'<p>{LONG_SENTENCE}' * 3}</div>"
    page = f"<div><h1>Rivers</h1><div>{short}</div><div>{long}</div></div>"
    assert (
        extract_main_text(page)
        == f"Rivers A {LONG_SENTENCE} B {LONG_SENTENCE} {LONG_SENTENCE} {LONG_SENTENCE}"
    )


def test_keeps_article_section_titled_comments():
    page = f"<article>{BODY_HTML}<section><h2>Comments</h2><p>Start one with #.</section></article>"
    assert extract_main_text(page) == f"{TEXT} Comments Start one with #."


def test_keeps_links_when_mid_text_inside_article_or_sparse():
    links = "<ul><li><a>A</a><li><a>B</a><li><a>C</a></ul>"
    assert (
        extract_main_text(f"{BODY_HTML}{links}<p>{LONG_SENTENCE}")
        == f"{TEXT} A B C {LONG_SENTENCE}"
    )
    assert (
        extract_main_text(f"<article>{BODY_HTML}{links}</article>") == f"{TEXT} A B C"
    )
    page = f"<h1><a>Rivers</a></h1>{UNTITLED_BODY_HTML}<p><a>Source</a>"
    assert extract_main_text(page) == f"{TEXT} Source"


def test_returns_empty_text_for_pages_without_article():
    assert (
        extract_main_text('<div id="header"><h1>Site</h1></div><form><p>Sign in</form>')
        == ""
    )
    assert (
        extract_main_text(
            f"<header><h1>Site</h1></header><ul>{LINKS_HTML}</ul><footer>End"
        )
        == ""
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 20_000 + LONG_SENTENCE) == LONG_SENTENCE
    assert extract_main_text(f"<p><b>{LONG_SENTENCE}" * 20_000) == " ".join(
        [LONG_SENTENCE] * 20_000
    )
    assert extract_main_text("a&#" + "9" * 5000 + ";") == "a\N{REPLACEMENT CHARACTER}"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(max_examples=300, deadline=None)
def test_handles_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(None, None, "old"), (1, "", "old"), *[(2, "\ufeff" + BODY_HTML, None)] * 2]
    pages = create_df(spark, rows, "page_id long, html string, text string")
    result = with_main_text(pages).drop("html")
    assert collect_sorted_rows(result) == [(None, ""), (1, ""), (2, TEXT), (2, TEXT)]
    assert with_main_text(pages.limit(0)).isEmpty()


def test_query_returns_article_text_for_each_corpus_page(spark, corpus):
    expected = []
    for page in read_export_rows(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_text(spark, corpus)) == ordered(expected)
