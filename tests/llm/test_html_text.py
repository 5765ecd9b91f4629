"""Tests for article extraction across a range of HTML layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import islice

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm import reports
from feedweir.llm.html_text import (
    compute_content_threshold,
    extract_main_text,
    extract_article,
    gaussian_smooth,
)
from tests.llm.samples import to_multiset, prose
from tests.support import make_df

BLOCKS = ["A headline", prose(1, 70), "Short.", prose(2, 120), prose(3, 40), "The end."]
ARTICLE = "\n".join(BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = HEADLINE + "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="k9"><a href="/u">someone</a><p>{prose(n, 45)}</p><a href="#r">Answer</a></div>'
    for n in range(30, 40)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{prose(9, 900)}</p></article></section></main>
        <aside><p>{prose(8, 300)}</p></aside><footer>{prose(7, 90)}</footer>""",
    "named boxes": f"""<div id="topMenu">{LINKS}</div>
        <div class="cookie-notice">{prose(7, 99)}</div>
        <div class="post">{BODY}</div><div class="comment_list">{COMMENTS}</div>""",
    "unnamed boxes": f"""<div>{LINKS}</div><div>{prose(7, 25)}</div><div>{LINKS}</div>
        <div><div>{BODY}</div><div>{COMMENTS}</div></div><div>{LINKS}<p>{prose(8, 15)}</p></div>""",
    "flat": f"<body><div>My site</div>{LINKS}{BODY}{LINKS}<div>All rights reserved</div></body>",
    "table": f"""<table><tr><td colspan=2>My site<tr><td>{LINKS}<td>{BODY}
        <tr><td colspan=2>All rights reserved</table>""",
    "boxes as paragraphs": f"""<div>{LINKS}</div><div>{HEADLINE}
        {"".join(PARAGRAPHS).replace("p>", "div>")}</div><div>{LINKS}</div>""",
    "double breaks": f"""<div>{LINKS}</div><div>{HEADLINE}{"<br> <br>".join(BLOCKS[1:])}</div>""",
    "interrupted": f"""<article><header>{HEADLINE}<p>By someone</p></header>
        {"".join(PARAGRAPHS[:2])}
        <div class="ad">{prose(7, 50)}</div><script>let end = "</p>";</script><!-- <p>old</p> -->
        <form><p>{prose(8, 30)}</p><button>Go</button></form><p hidden>unseen</p>{LINKS}
        {"".join(PARAGRAPHS[2:])}<footer>Tags</footer></article>""",
    "sections": f"""<div>{LINKS}</div><div>{HEADLINE}
        <div class="part">{"".join(PARAGRAPHS[:2])}</div>
        <div>{LINKS}</div><div class="part">{"".join(PARAGRAPHS[2:])}</div></div>""",
    "wrapped in a form": f"""<body class="has-sidebar"><form><div>{LINKS}</div>
        <div class="with-sidebar"><div>{BODY}</div></div></form></body>""",
    "named header": f"""<div class="site-header"><h1>Site</h1>{LINKS}</div><div class="tag-social">
        <div class="post-header">{HEADLINE}<span>Today</span></div>
        <div class="post-body">{"".join(PARAGRAPHS)}</div></div>""",
    "unclosed": f"""<title>T</title><nav>{LINKS}</nav><article>{BODY.replace("</p>", "<b>")}""",
    "teasers": f"""<article><h2><a href="/x">Other</a></h2><p>{prose(7, 20)}</p></article>
        <article>{BODY}</article><article><p>{prose(8, 20)}</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_prefers_short_article_with_headline_over_longer_boilerplate(heading):
    headline, text = prose(5, 9), prose(6, 25)
    notices = [f'<div class="k{n}"><p>{prose(n, 30)}</p></div>' for n in range(3)]
    page = f"""<title>{headline} | Site</title><div>{notices[0]}{LINKS}{notices[1]}
        <div><{heading}>{headline}</{heading}><div><p>{text}</p><p>Done.</p></div></div>
        <div>{COMMENTS}</div>{notices[2]}</div>"""
    assert extract_article(page) == f"{headline}\n{text}\nDone."


def wrap_in_generic_divs(article_html: str) -> str:
    return f"""<div><p>{prose(7, 30)}</p></div><div>{LINKS}</div><div>{article_html}</div>
        <div><h3>About</h3><p>{prose(8, 50)}</p>{LINKS}</div><div>{COMMENTS}</div>"""


@pytest.mark.parametrize("box", ["<div>", '<div class="part">'])
@pytest.mark.parametrize(
    "sizes", [(1, 4), (2, 3), (4, 1), (1, 2, 1, 1), (1, 1, 1, 1, 1)]
)
def test_merges_sections_of_any_size_into_one_article(box, sizes):
    paragraphs = iter(PARAGRAPHS)
    sections = "".join(
        f"{box}{''.join(islice(paragraphs, size))}</div>" for size in sizes
    )
    assert extract_article(wrap_in_generic_divs(HEADLINE + sections)) == ARTICLE


def test_keeps_lead_paragraph_between_headline_and_body():
    article_html = f"{HEADLINE}{PARAGRAPHS[0]}<div>{''.join(PARAGRAPHS[1:])}</div>"
    assert extract_article(wrap_in_generic_divs(article_html)) == ARTICLE


def test_treats_leading_h2_as_headline():
    article_html = f"<h2>{BLOCKS[0]}</h2><div>{''.join(PARAGRAPHS)}</div>"
    assert extract_article(wrap_in_generic_divs(article_html)) == ARTICLE


def test_removes_link_list_and_its_heading():
    article_html = BODY.replace(
        PARAGRAPHS[2], f"<div><h3>Read on</h3>{LINKS}</div>{PARAGRAPHS[2]}"
    )
    assert extract_article(wrap_in_generic_divs(article_html)) == ARTICLE
    assert extract_article(f"<article>{article_html}</article>") == ARTICLE


def test_ignores_line_breaks_in_html_source():
    assert extract_article(LAYOUTS["unnamed boxes"].replace("><", ">\n  <")) == ARTICLE


def test_decodes_entities_and_normalizes_whitespace():
    page = """<article><h2> Fish &amp;\n chips </h2><p>caf&eacute; <i>au</i>&#32;la<b>it</b><br>hot
        <a href="/x">here</a> &lt;p&gt;</p><ul><li>one<li>two</ul>
        <pre>x  = 1 <span class="comment"># why</span></pre></article>"""
    assert (
        extract_article(page)
        == "Fish & chips\ncafé au lait hot here <p>\none\ntwo\nx = 1 # why"
    )


@pytest.mark.parametrize("page", ["", " ", "<p></p>", "<footer>c</footer>", LINKS])
def test_page_without_article_returns_empty_string(page):
    assert extract_article(page) == ""


def test_parses_pathological_markup_in_reasonable_time():
    assert extract_article("<div>" * 20_000 + "deep") == "deep"
    assert extract_article("<p><b>x" * 20_000) == "\n".join("x" * 20_000)
    assert extract_article(f"<p>a&#{'9' * 5_000};</p>") == "a\N{REPLACEMENT CHARACTER}"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> <article> </article> <h1> </h1> <nav> <br>"
            " <button> </button> <form> <main> <![x <!-- < & &# word more".split()
        )
    )
)
def test_malformed_html_yields_nonempty_normalized_lines(fragments):
    text = extract_article(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothing_fills_gaps_and_suppresses_isolated_lines():
    density = gaussian_smooth(
        np.array([0, 0, 4.0, 0, 0, 0, 5, 6, 0, 6, 5, 0]), sigma=1.0
    )
    assert np.flatnonzero(density >= compute_content_threshold(density)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_extract_main_text_handles_edge_cases(spark):
    long_text = prose(4, 200_000)
    records = [
        (1, None, "x"),
        (2, "", "x"),
        (None, BODY, "x"),
        (None, BODY, "x"),
        (3, long_text, "x"),
    ]
    pages = make_df(spark, "page_id BIGINT, html STRING, text STRING", records)
    expected = [(1, ""), (2, ""), (None, ARTICLE), (None, ARTICLE), (3, long_text)]
    assert to_multiset(extract_main_text(pages), "page_id", "text") == to_multiset(
        expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_articles_report_matches_article_elements(spark, data_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pq.read_table(f"{data_dir}/sf0.1/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_expected_text(p["html"]), len(text))
        for p in pages
    ]
    assert to_multiset(
        reports.page_articles(spark, f"{data_dir}/sf0.1")
    ) == to_multiset(expected)
