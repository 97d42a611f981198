"""Tests for main text extraction, boilerplate removal and per-host content path voting. All pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coppice.llm.html_outline import Outline
from coppice.llm.html_text import extract_main_text, rank_content_paths
from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"
ONE = prose(40, 1)
TWO = prose(30, 2)
NOISE = prose(200, 3)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
MENU = "<div><a href=/a>Home</a> | <a href=/b>About</a></div>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{NOISE}</nav>"
        f"<main><article>{BODY}</article><aside>{NOISE}</aside></main><footer>{NOISE}</footer>"
    ),
    "named": (
        f'<div id="cookieBanner">{NOISE}</div>'
        f'<div class="wrap has-sidebar"><div class="post-7">{BODY}</div><div class="sidebar">{NOISE}</div></div>'
    ),
    "unnamed": f"<div>{MENU}<div>{BODY}</div><div>All rights reserved.</div></div>",
    "comments": f'<article>{BODY}<section id="comments"><article><p>{NOISE}</article></section></article>',
    "interrupted": (
        f'<article><h1>Title</h1><p>{ONE}<div class="ad">Buy</div>'
        f"<form><label>Mail</label></form>{MENU}<p>{TWO}</article>"
    ),
    "sections": f"<div><h1>Title</h1><section><div><p>{ONE}</div></section><section class=b><p>{TWO}</section></div>",
    "table": f"<table><tr><td>{MENU}<td class=c>{BODY}</table>",
    "in a form": f"<form>{MENU}<div>{BODY}</div></form>",
    "misnamed": f'<div class="sidebar-left"><article class="comments-open">{BODY}</article></div><footer>{NOISE}',
    "bare": f"<title>Tab</title>{BODY}",
    "hidden": (
        f'<article>{BODY}<p hidden>x</p><div style="display: none">x</div>'
        '<script>"</p><div>"</script><!-- <p>x --><style>p>b{}</style></article>'
    ),
}


def main_text(page):
    outline = Outline(page)
    return outline.text(outline.best())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = '<ARTICLE><p title="a>b"> x&amp;lt;\n y&nbsp;&#x41; <b>bo</b>ld<br>1 < 2'
    page += "<ul><li>one<li><a href=x>two</a></ul>end"
    assert main_text(page) == "x&lt; y A bold\n1 < 2\none\ntwo\nend"


FRAGMENTS = [
    *"<>/=\"' &#;a",
    "<div",
    "</div>",
    "<p>",
    "<nav>",
    "<!--",
    "<script>",
    "<td>",
    "<a href",
    "&#99999999;",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_normalized_text(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in main_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "</i>", '<a x="', "<", "<!--", "<script ", "&#1", "9"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text("<p>&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_host_content_path_takes_precedence_over_longer_reply(spark):
    def make_page(page_id, article, reply):
        return f'<div class="k-{page_id}"><p>{article}</div><div class="z"><p>{reply}</div>'

    rows = [
        (n, f"https://{'WWW.' * (n % 2)}a.example:80/{n}", make_page(n, ONE, "Nice."))
        for n in range(5)
    ]
    rows += [
        (5, "http://a.example/5", make_page(5, "Short.", NOISE)),
        (6, "http://b.example/", make_page(6, "Short.", NOISE)),
    ]
    rows += [(7, "http://a.example/other-template", LAYOUTS["semantic"])]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_tuples(rank_content_paths(pages)) == [
        ("a.example", ["/div.k"])
    ]
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages), "page_id", "text"
        )
    ]
    assert texts == [*[ONE] * 5, "Short.", NOISE, f"Title\n{ONE}\n{TWO}"]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(200_000, 4)
    rows = [
        (None, None, "plain"),
        (1, "no url", None),
        (2, "http://a.example", ""),
        (3, "", "<nav>x</nav>"),
    ]
    rows += [(4, "//a.example", f"<p>{long_text}")] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "text", "host", "paths"
    )
    expected = [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (4, long_text),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(pages), "page_id", "text") == expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []
