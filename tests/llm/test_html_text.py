"""Tests for HTML main-text extraction. All pages are synthetic."""

import math
import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillhouse.llm.dom import parse
from tillhouse.llm.html_text import extract_main_text, main_text, compute_element_stats

PARAGRAPHS = [
    generate_text(seed, 40 + 9 * seed).replace("\n", " ") for seed in range(4)
] + ["Short."]
ARTICLE_HTML = "<h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
EXPECTED_TEXT = "\n".join(["Title", *PARAGRAPHS])
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FILLER_HTML = "".join(f"<p>{generate_text(seed, 90)}</p>" for seed in range(10, 18))
COMMENT_THREAD_HTML = "".join(
    f"<div><b>Reader {seed}</b><p>{generate_text(seed, 300)}</p></div>"
    for seed in range(20, 24)
)
COOKIE_NOTICE = "This site stores small files on your device to count its visitors."

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{FILLER_HTML}</aside><footer>{COOKIE_NOTICE}</footer>",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{COOKIE_NOTICE}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>"
    f'<div>{COOKIE_NOTICE} <a href="/terms">Terms</a></div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<tr><td>{COOKIE_NOTICE}</table>",
    "long comments": f'<div class="post has-comments">{ARTICLE_HTML}</div><div id="userComments">{FILLER_HTML}</div>',
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad-slot">Buy</div>{NAV_LINKS_HTML}<form>Mail <input></form>'
    f'<section class="comments"><article>{FILLER_HTML}</article></section><p hidden>No</p></article>',
    "wrapped in a form": f'<form><div class="page sidebar-left"><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{'<p>'.join(PARAGRAPHS[:4])}</section>"
    "<section><p>Short.</section></article>",
    "split by a menu": f"<div><h1>Title</h1><p>{'<p>'.join(PARAGRAPHS[:2])}</div><div>{NAV_LINKS_HTML}</div>"
    f"<div><p>{'<p>'.join(PARAGRAPHS[2:])}</div><div>{COOKIE_NOTICE}</div>",
    "unnamed comments": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Opinions</h3>{COMMENT_THREAD_HTML}</div>",
    "unnamed text beside a marked article": f"<div>{FILLER_HTML}</div><article>{ARTICLE_HTML}</article><div>{FILLER_HTML}</div>",
    "a box per paragraph": f"<div>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML.replace('<p>', '<div>').replace('</p>', '</div>')}</div>",
    "named header": f'<div class="header">Site</div><div class="post"><div class="post-header"><h1>Title</h1></div>'
    f'<div class="x1"><p>{"<p>".join(PARAGRAPHS)}</div></div><div class="x2"><p>{generate_text(9, 150)}</div>',
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><h1>Title</h1><div>{'<br>'.join(PARAGRAPHS)}</div><div>{COOKIE_NOTICE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head>'
    assert main_text(f"{head}<body><!-- note -->{LAYOUTS[layout]}") == EXPECTED_TEXT


def test_text_density_matches_formula():
    elements = parse(
        '<div><p>aaaaaaaaaa<a href="/">bb</a></p><p>cccc</p></div><a href="/">dddd</a>'
    )
    _, div, first_paragraph, _, second_paragraph, _ = compute_element_stats(elements)
    assert div.density == pytest.approx(
        16 / 3 * math.log(16 / 2 * 3, math.log(16 / 14 * 2 + 6 / 20 * 16 + math.e))
    )
    assert div.density_sum == pytest.approx(
        first_paragraph.density + second_paragraph.density
    )


def test_handles_entities_whitespace_and_unclosed_tags():
    html = "<article><h1>A &amp; B</h1><p><b>one\n\t t<i>w</i>o &#233;&lt;p&gt;<br>"
    html += "<p> a&nbsp;b </span><p>&nbsp;</article>"
    assert main_text(html) == "A & B\none two é<p>\na\u00a0b"


def test_extraction_tolerates_malformed_html():
    rng = random.Random(10)
    fragments = [
        "<a href>",
        *"< > </ <p> </p> <div> </div> </a> <td> <![x]> <!-- --> <? <h1> <svg/>".split(),
    ]
    fragments += ["&#x0;", "&#xD800;", "&#", "word"]
    for _ in range(2000):
        assert isinstance(
            main_text("".join(rng.choices(fragments, k=rng.randint(0, 25)))), str
        )
    assert main_text("<div>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    assert main_text(f"<p>a &#{'9' * 5000}; b") == "a \ufffd b"


def test_edge_case_rows(spark):
    paragraphs = [f"Paragraph number {n}." for n in range(20_000)]
    html_inputs = [
        None,
        "",
        NAV_LINKS_HTML,
        "plain",
        "plain",
        "<p>" + "<p>".join(paragraphs),
    ]
    rows = [(None, html, 0) for html in html_inputs]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string, text int")
    )
    extracted_df = extract_main_text(pages_df)
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join(paragraphs),
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS html")
    assert extract_main_text(invalid_utf8_df).select("text").first().text == "a\ufffd"
    assert (
        extracted_df.columns == pages_df.columns
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )
