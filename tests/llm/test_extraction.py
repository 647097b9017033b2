"""Tests for main-text extraction, using synthetic sites."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, generate_words
from tests.support import assert_same_rows, collect_rows
from waybill.llm.extraction.style_tree import (
    extract_main_text,
    parse_pages,
    build_style_tree,
)
from waybill.llm.queries import page_texts, read_table
from waybill.operators import joins

PAGES_SCHEMA = "page_id long, url string, html string"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text\n &amp; more": "just text & more",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c --><p>x<p>y<br>z": "x\ny\nz",
    "<p>a<b>b</b> <i>c&nbsp;&#x1F4E6;&lt;d&gt;</p><ul><li>e<li>f</ul>g": "ab c 📦<d>\ne\nf\ng",
    "<header>site</header><nav>menu</nav><p>body</p><aside>more</aside><footer>legal": "body",
    "<div>teaser</div><article><header><h1>T</h1></header><p>body</article>": "T\nbody",
    '<article><p>a</p><div class="adSlot">buy</div><form>name</form><p>b</p></article>': "a\nb",
    '<main><p>body</p><div id="comments"><article>a far longer remark</article></div>': "body",
    '<form><div class="has-sidebar"><h1>T</h1><p>body</p></div><nav>m</nav></form>': "T\nbody",
    "<div><a href=/>home</a> <a href=/b>blog</a></div><p>see <a href=/c>it</a> now": "see it now",
    '<p hidden>no</p><p>yes<span style="display: none">no</span><button>no</button>': "yes",
    "<table><tr><td>a<td>b<tr><td>c</table></div></p><![odd[ x ]]>": "a\nb\nc",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<div>" * 3000 + "deep": "deep",
    "<p>word</p>" * 30_000: "\n".join(["word"] * 30_000),
}


def page(article: str, page_number: int) -> str:
    """Build an HTML page with no semantic tags or class names that identify its boilerplate."""
    return (
        '<div class="a">The Daily Invention, with all the news that we could think of</div>'
        f'<div class="b"><h2>Summary</h2><p>{article}</p><div class="d">Tell a friend</div>'
        f"{'<ul><li>only here</li></ul>' if page_number < 2 else ''}</div>"
        f'<div class="c"><div>Written by nobody in particular</div><div>No. {page_number}</div></div>'
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_removes_site_boilerplate_and_preserves_articles(
    spark, chance, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    articles = [" ".join(generate_words(chance, size)) for size in range(1, 13)]
    hosts = ["https://site.example", "HTTP://Site.Example:80"]
    rows = [
        (n, f"{hosts[n % 2]}/{n}", page(text, n)) for n, text in enumerate(articles)
    ]
    other_site_row = (
        99,
        "https://other.example/",
        "<div class='a'>Tell a friend</div>",
    )

    result_df = extract_main_text(table(spark, [*rows, other_site_row], PAGES_SCHEMA))

    expected = [
        (n, f"Summary\n{text}" + "\nonly here" * (n < 2))
        for n, text in enumerate(articles)
    ]
    assert_same_rows(result_df.drop("url"), [*expected, (99, "Tell a friend")])


def test_removes_unmarked_ads_and_comments_that_vary_by_page(spark, chance):
    def generate_text(size: int) -> str:
        return " ".join(generate_words(chance, size))

    articles = [
        (generate_text(3), generate_text(size), generate_text(4))
        for size in (2, 60, 70, 80)
    ]
    pages = [
        f'<div class="c1">{generate_text(5)}</div><div class="ad3f9" id="p{n}"><div><h1>{title}</h1></div>'
        f'<section>{first}</section><section>{last}</section></div><div class="c2">{generate_text(20)}</div>'
        for n, (title, first, last) in enumerate(articles)
    ]
    result_df = extract_main_text(
        table(spark, [(0, "//site", markup) for markup in pages], PAGES_SCHEMA)
    )

    assert_same_rows(
        result_df.select("text"), [("\n".join(article),) for article in articles]
    )


def test_preserves_article_repeated_across_site(spark):
    body = "<article><p>the same story</p><ul><li>its list</li></ul></article>"
    rows = [(n, "http://site.example/", f"<nav>{n % 4}</nav>{body}") for n in range(9)]
    result_df = extract_main_text(
        table(spark, [*rows, rows[0], (None, None, body)], PAGES_SCHEMA)
    )
    assert (
        collect_rows(result_df.select("text")) == [("the same story\nits list",)] * 11
    )


def test_extracts_standalone_pages_using_markup_only(spark):
    pages_df = table(
        spark,
        [(n, None, markup) for n, markup in enumerate(EXPECTED_TEXT_BY_HTML)],
        PAGES_SCHEMA,
    )

    result_df = extract_main_text(pages_df).orderBy("page_id")

    assert [row.text for row in result_df.collect()] == list(
        EXPECTED_TEXT_BY_HTML.values()
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_parsing_drops_text_in_boilerplate_tags(spark):
    markup = "<nav>menu</nav><article>story</article><footer>legal</footer>"

    parsed = parse_pages(table(spark, [(0, "//site", markup)], PAGES_SCHEMA)).first()

    assert [block.text for block in parsed.blocks] == ["story"] and len(
        parsed.nodes
    ) == 4


def test_entropy_uses_page_count_as_log_base(spark):
    rows = [
        (n, "//s", f"<div>same</div><div>{n % 2}</div><div>{n}</div>") for n in range(4)
    ]
    nodes_df = parse_pages(table(spark, rows, PAGES_SCHEMA)).select(
        "site", F.inline("nodes")
    )

    entropies = sorted(
        row.content_entropy for row in build_style_tree(nodes_df).collect()
    )

    assert entropies == pytest.approx([0, 0.5, 1, 1])


def test_extracts_exact_article_text_from_sample(spark, sample):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_rows(
        read_table(spark, sample, "pages").select("page_id", "url", "html")
    )
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(page_texts(spark, sample), expected)
