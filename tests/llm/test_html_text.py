"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import jobs
from civitally.llm.dom import parse_page
from civitally.llm.html_text import (
    extract_main_text,
    extract_article_text,
    compute_densities,
)
from tests.llm.corpora import LONG_TEXT, pages, generate_text, query_duckdb
from tests.support import assert_same_rows, rows

PARAGRAPHS = [generate_text(60, seed) for seed in range(3)]
ARTICLE = "<h1>Headline</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
EXPECTED_TEXT = "\n".join(["Headline", *PARAGRAPHS])
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12))
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(200, seed)}</p><p>Reply</p></div>"
    for seed in range(10, 16)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div><a href=/>Imprint</a> 2025</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<td><a href=/>More stories</a></table>",
        f"<div>We use biscuits to count you.</div><div><div>{ARTICLE}</div></div><ul>{LINKS}</ul>",
        f"<header><h1>Site</h1></header><article>{ARTICLE}</article><aside>{COMMENTS_HTML}</aside>",
        f'<main><div>{ARTICLE}</div><section id="readerComments">{COMMENTS_HTML}</section></main>',
        f'<div class="has-sidebar"><div>{ARTICLE}</div><div class=sidebar>{COMMENTS_HTML}</div></div>',
        f"<form><div>{ARTICLE}<ul>{LINKS}</ul><p hidden>Unseen</p></div></form>",
        f"<article>{ARTICLE}<div class='ad-slot'>Buy now</div><form>Subscribe</form></article>",
        f'<title>T</title><script>"</p><p>x"</script><!-- <p>y --><style>p{{}}</style>{ARTICLE}',
    ],
)
def test_removes_boilerplate(page):
    assert extract_article_text(page) == EXPECTED_TEXT


def test_links_reduce_density_and_parent_sums_child_densities():
    body = parse_page(
        "<div><p>twenty letters of it</p><p><a href=/>twenty letters</a> of it</p></div>"
    )
    densities = compute_densities(body)
    (container,) = body.children()
    plain, linked = (densities[child] for child in container.children())
    assert plain.composite > 5 * linked.composite > 0
    assert densities[container].child_sum == pytest.approx(
        plain.composite + linked.composite
    )


def test_keeps_second_text_dense_block():
    paragraphs = [generate_text(50, seed) for seed in (7, 8)]
    page = f"<div>{ARTICLE}</div><ul>{LINKS}</ul><div><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p></div>"
    assert extract_article_text(page) == "\n".join([EXPECTED_TEXT, *paragraphs])


def test_handles_block_elements_character_references_and_unclosed_tags():
    page = """<article><header><h1>Fish &amp;\n chips</h1><p>By A. Writer</p></header>
        <p><b>Bo</b>ld &#233;&eacute; <a href=/>link</a><br>after<p>next<ul><li>one<li>two</ul>
        loose <i>text</i><table><tr><td>a<td>b</table><pre> x\n  y </pre></article>"""
    expected_lines = [
        "Fish & chips",
        "Bold éé link after",
        "next",
        "one",
        "two",
        "loose text",
        "a",
        "b",
        "x y",
    ]
    assert extract_article_text(page).split("\n") == expected_lines


def test_handles_very_long_numeric_character_references():
    assert (
        extract_article_text(f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;")
        == "\N{REPLACEMENT CHARACTER} A"
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <a_href=x> </a> <article> <header> </header> <h1> </h2>
            <script> </script> <![if]> <![CDATA[ <!-- --> < > & &#x110000; &#0; &#xD800; text
            <li> <br/> <main> <nav> <td> <b_class> <?""".split()
        )
    )
)
def test_malformed_html_produces_normalized_lines(fragments):
    text = extract_article_text("".join(fragments).replace("_", " "))
    assert text.encode().decode() == text
    assert all(
        line and line == " ".join(line.split()) for line in text.split("\n") if text
    )


def test_handles_edge_case_pages(spark):
    long_page = "".join(f"<p>{line}</p>" for line in LONG_TEXT.split("\n"))
    text_by_page = {
        None: "",
        "": "",
        f"<ul>{LINKS}</ul>": "",
        "bare 🙂": "bare 🙂",
        long_page: LONG_TEXT,
    }
    text_by_page["<div>" * 20_000 + "deep"] = "deep"
    records = [(None, None, page) for page in text_by_page] + [(1, "u", "<p>x</p>")] * 2
    expected = [
        (page_id, url, text_by_page.get(page, "x"), len(text_by_page.get(page, "x")))
        for page_id, url, page in records
    ]
    assert_same_rows(extract_main_text(pages(spark, records)), expected)
    assert rows(extract_main_text(pages(spark, []))) == []


def test_job_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_expected_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block)
            for block in re.split("</?p>|</?h1>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )

    expected = [
        (page_id, extract_expected_text(page))
        for page_id, page in query_duckdb(
            sample_data, "SELECT page_id, html FROM pages"
        )
    ]
    assert_same_rows(
        jobs.page_main_text(spark, sample_data).select("page_id", "text"), expected
    )
