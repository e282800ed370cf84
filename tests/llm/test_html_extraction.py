"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytolake.llm.html_extraction import extract_main_text, extract_article
from tests.llm.corpus import create_df
from tests.support import collect_sorted_tuples

FIRST_PARAGRAPH = (
    "The first paragraph is long, has commas, and says what the page is about."
)
SECOND_PARAGRAPH = (
    "The second paragraph goes on, at some length, about the very same matter."
)
BOILERPLATE_TEXT = (
    "Something else, with commas, that is not the article, though it is long, too. " * 3
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/'>A link, with a long title, to another page</a>" * 9
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> <b> </b> <nav> <![ <! & x".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f"<div id=cookieNotice>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div class='left-sidebar'><p>{BOILERPLATE_TEXT}</div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Printed in 2020</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "comments": f"<main><div>{ARTICLE_HTML}</div><div id=comments>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 9}</div></main>",
    "inserts": f"<article><p>{FIRST_PARAGRAPH}<div class=ad>{BOILERPLATE_TEXT}</div>{LINKS_HTML}<form>{BOILERPLATE_TEXT}</form><p>{SECOND_PARAGRAPH}<aside>{BOILERPLATE_TEXT}",
    "siblings": f"<div><div><p>{FIRST_PARAGRAPH}</div><div class=promo>{BOILERPLATE_TEXT}</div><div><p>{SECOND_PARAGRAPH}</div><div>Top</div></div>",
    "wrapped": f"<body class=nav-open><form><div class=has-sidebar><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT[:99]}</aside>",
    "layout name": f"<div class=sidebar-left><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT[:99]}</aside></div>",
    "described": f"<div class='content-with-sidebar no-ads'>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_TEXT}</div>",
    "tagged": f"<article class='post tag-social category-advertising'>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
    "microdata": f"<div><div itemprop=articleBody>{ARTICLE_HTML}</div><div itemprop=comment><p>{BOILERPLATE_TEXT}</div></div>",
    "nested replies": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 9}</section></article>",
    "nested story": f"<article><article>{ARTICLE_HTML}</article></article>",
    "hidden": f"<div><p>{FIRST_PARAGRAPH}<span hidden>x</span><p style='display: none'>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}<button>Like</button></div>",
    "scripts": f"<title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><p>{FIRST_PARAGRAPH}<script>'</p>'</script><!-- <p>x --><p>{SECOND_PARAGRAPH}",
    "unclosed": f"<article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></article><div>{BOILERPLATE_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_preserves_article_content_in_order():
    page = (
        "<article><header><h1>A &amp; B</h1></header><section><p>\n Caf&eacute;\t&#x1F600; <b>bo</b>ld<br>&lt;p&gt;"
        f"<p>Ok.<p>{FIRST_PARAGRAPH}</section><ul><li>one<li>two</ul>loose <a href=x>link</a><pre>a\n b</pre></article>"
    )
    assert extract_article(page).split("\n\n") == [
        "A & B",
        "Café 😀 bold <p>",
        "Ok.",
        FIRST_PARAGRAPH,
        "one",
        "two",
        "loose link",
        "a b",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_handles_edge_case_pages(strained):
    nested_html = "<div><b>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000
    long_html = f"<article>{ARTICLE_HTML * 10_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS_HTML}</nav>"),
        (4, nested_html),
        (5, long_html),
        (None, "bare"),
        (None, "bare"),
    ]
    pages_df = create_df(
        strained, rows, page_id=pa.int64(), html=pa.string()
    ).withColumn("text", F.lit(1))
    expected_texts = [
        "bare",
        "bare",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
    ]
    actual = collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    )
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected_texts]
    assert collect_sorted_tuples(extract_main_text(pages_df.limit(0))) == []
