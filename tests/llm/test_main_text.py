"""All HTML pages in this module are synthetic test data."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from magnetide.llm.main_text import (
    find_dense_spans,
    extract_main_text,
    extract_page_text,
)
from tests.support import make_df, collect_sorted_rows

FIRST_PARAGRAPH = (
    "The storm reached the monitor at dawn and the field turned south for six hours, "
    * 2
    + "as expected."
)
SECOND_PARAGRAPH = "Operators lowered the load on three transformers, and none of them was damaged in the end."
BODY_HTML = f"<h1>Storm report</h1><p>{FIRST_PARAGRAPH}</p><h2>Effects</h2><p>{SECOND_PARAGRAPH}</p><p>No more.</p>"
ARTICLE_TEXT = f"Storm report\n{FIRST_PARAGRAPH}\nEffects\n{SECOND_PARAGRAPH}\nNo more."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
HTML_FRAGMENTS = [
    *"<>/=\"'& x",
    "<p>",
    "</div>",
    "<a ",
    "<h1>",
    "<!--",
    "<nav>",
    "<td>",
    "&#9999999;",
]
COMMENT_TEXT = (
    "I have lived near that station for years and never once noticed anything like it."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><article>{BODY_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f'<div class="cookieNotice">{COMMENT_TEXT}</div><div id=x>{BODY_HTML}</div><div id="comments"><p>{COMMENT_TEXT * 9}</p></div>',
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now!</div><div>{BODY_HTML}</div><div><p>Ann</p><p>{COMMENT_TEXT}</p></div>",
        f"<div>{BODY_HTML}<div><h3>2 Comments</h3><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></div>",
        f'<body class="sidebar"><form><div class="has-sidebar">{BODY_HTML}</div><aside>{COMMENT_TEXT}</aside></form>',
        f"<main>{BODY_HTML}<form><label>Email</label><button>Go</button></form><p hidden>{COMMENT_TEXT}</p></main>",
        f'<title>T</title><style>p{{}}</style><script>s="</p><p>x"</script><!-- <p>old</p> -->{BODY_HTML}<script>cut off',
        "<article>"
        + BODY_HTML.replace(
            "<h2>",
            f'<div class="ad"><p>{COMMENT_TEXT}</p><p>Ad</p></div><ul>{NAV_LINKS_HTML}</ul><h2>',
        ),
        BODY_HTML.replace("</p>", "").replace("<p>", '<P title="a > b">'),
        BODY_HTML.replace("<p>", "<div><p>").replace("</p>", "</p></div>\n\n\n\n"),
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a &amp;amp; b&nbsp;&#233;&#x1F600;\n\t<b>bo</b>ld <a href=x>link</a> 1 < 2 &lt;p&gt;</p><p> </p><li>z"
    assert extract_page_text(page) == "a &amp; b é😀 bold link 1 < 2 <p>\nz"


def test_preserves_short_and_multi_section_articles():
    assert (
        extract_page_text(
            f"<nav>{COMMENT_TEXT}</nav><article><p>Hi</p></article><footer>{COMMENT_TEXT}</footer>"
        )
        == "Hi"
    )
    sections = f"<article><section>{BODY_HTML}</section><section><h2>End</h2><p>Bye</p></section></article>"
    assert extract_page_text(sections) == f"{ARTICLE_TEXT}\nEnd\nBye"


def test_drops_unmarked_comments_but_keeps_body_separated_from_headline():
    comments = f"<div><b>Ann</b><p>{COMMENT_TEXT * 2}</p></div>" * 5
    assert (
        extract_page_text(
            f"<div><h1>Storm report</h1><p>{SECOND_PARAGRAPH}</p></div>{comments}"
        )
        == f"Storm report\n{SECOND_PARAGRAPH}"
    )
    page = f"<div><h1>Storm report</h1><p>{SECOND_PARAGRAPH}</p></div><div>{f'<p>{FIRST_PARAGRAPH}</p>' * 3}</div>"
    assert extract_page_text(page).split("\n") == [
        "Storm report",
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


def test_dense_spans_exclude_low_density_lines():
    lengths = [9, 9, 0, 0, 0, 5, 200, 0, 0, 180, 4, 0, 0, 0, 30, 0, 0, 0, 150]
    selected_lengths = [
        length
        for span in find_dense_spans(lengths, 3, 1 / 3)
        for length in lengths[span]
        if length
    ]
    assert selected_lengths == [5, 200, 180, 4, 150]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "</b>",
        "<a x='",
        "<script ",
        "<!--",
        "<",
        "<p>many words</p>",
        "&#1",
        "1",
    ],
)
def test_very_long_pages_take_linear_time(unit):
    start = time.process_time()
    extract_page_text("&#" + unit * 60_000)
    assert time.process_time() - start < 5


def test_extract_main_text_handles_edge_case_rows(spark):
    long_page = f"<p>{SECOND_PARAGRAPH}</p>" * 20_000
    rows = [
        (1, BODY_HTML, 0),
        (1, BODY_HTML, 0),
        (2, None, 0),
        (3, "", 0),
        (4, "<nav>x</nav>", 0),
        (None, long_page, None),
    ]
    pages = make_df(spark, "page_id bigint, html string, text int", rows)
    expected = [
        (1, ARTICLE_TEXT),
        (1, ARTICLE_TEXT),
        (2, ""),
        (3, ""),
        (4, ""),
        (None, "\n".join([SECOND_PARAGRAPH] * 20_000)),
    ]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).collect() == []
