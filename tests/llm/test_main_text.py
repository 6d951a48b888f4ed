"""Tests for HTML parsing and site boilerplate removal."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns, generate_prose, read
from tests.support import assert_rows, collect_rows, settings
from visitcast.llm import frames, jobs
from visitcast.llm.html_tree import Page
from visitcast.llm.main_text import SiteTemplate, main_text
from visitcast.llm.site_templates import extract_main_text, site_templates
from visitcast.workspace import create_small_dataframe

HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <head> <h1> </h2> <article> <nav> <!-- < > ' = x &".split()
PATHOLOGICAL_FRAGMENTS = [
    "<div>a ",
    "<!--",
    "<a b='",
    "<",
    "</i>",
    "<script>",
    "<script/>",
    "<nav>a",
    "<header>a<h1>",
    "<form>a",
]
SINGLE_PAGE_CASES = {
    "references": (
        "<p>a &amp;amp; &lt;b&gt; &#x20AC;&#8364; &copy &am</p>",
        "a &amp; <b> €€ © &am",
    ),
    "long references": (
        f"a &#{'9' * 5000}; &#{'0' * 5000}66; &#{'0' * 5000};",
        "a \ufffd B \ufffd",
    ),
    "final slashes": (
        "<p>a<script src=//x/>b</script><p>c<style/><p>d <svg id='e'/> f<style>g</style>",
        "a c d f",
    ),
    "spacing": (
        "<div> a\n\t b<br>c<p>d</p>e <b>f</b><i>g</i> <a href=x>h</a>i</div>",
        "a b c d e fg hi",
    ),
    "scripts": (
        '<script>var t="</p><p>x";</script><STYLE>p{}</Style><p>a<!-- <p>b --></p><title>c</title>',
        "a",
    ),
    "attributes": ("<p title='a > b' class=\"x\">c < d</p>", "c < d"),
    "unclosed": (
        "<html><head><title>t</title><body><p><b>a<br><p>b<ul><li>c<li>d</ul></div>e<!-- f",
        "a b c d e",
    ),
    "no markup": ("just words", "just words"),
    "furniture only": ("<nav>a</nav><footer>b</footer>", ""),
    "article": (
        "<header><h1>Site</h1></header><div class='wrap has-sidebar'><aside><article>A long teaser</article></aside>"
        "<article class='post tag-cookies'><header><h1>Title</h1><p>By someone</p></header><p>Body</p>"
        "<div class=adSlot>Buy</div><h2 id=related-work>More</h2><p hidden>x</p><form><label>Name</label></form>"
        "<section id=comments><article>A much longer reader comment</article></section></article></div>",
        "Title Body More",
    ),
    "main": (
        "<div>Menu</div><div role=main><p>Body</p><div class=share-bar>Share</div></div><div>End</div>",
        "Body",
    ),
    "unknown classes": (
        "<div class=a>Welcome</div><div class=b><h1>Title</h1><div class=c><p>The first and longest part.</p></div>"
        "<h2>Then</h2><div class=c><p>The second.</p></div><div class=d><p>A reader agrees.</p></div></div>",
        "Title The first and longest part. Then The second.",
    ),
    "classes": (
        "<form><div id=top-menu>Home</div><div><a href=/>One</a> <a href=/>Two</a></div><h1>Title</h1>"
        "<div class=shadow><p>Some words <a href=/>and a link</a> here.</p></div><div class=cookie_notice>Agree</div>",
        "Title Some words and a link here.",
    ),
}


def pages(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def make_non_semantic_page(page_number, article):
    """Build a page with no semantic markup, so only frequency counts can separate boilerplate from the article."""
    return (
        f"<body><div data-n={page_number}><div>{generate_prose('motto', 9)}</div></div><div>{generate_prose(f'advert {page_number % 3}', 12)}</div>"
        f"<div>{article}<div>Tell your friends</div></div><div><p>{generate_prose('legal', 300)}</p></div></body>"
    )


@pytest.mark.parametrize(
    ("html", "expected"), SINGLE_PAGE_CASES.values(), ids=SINGLE_PAGE_CASES
)
def test_extracts_main_text_without_site_template(html, expected):
    assert main_text(Page(html), SiteTemplate()) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    text = main_text(Page("".join(fragments)), SiteTemplate())
    assert text == " ".join(text.split())


@pytest.mark.parametrize("part", PATHOLOGICAL_FRAGMENTS)
def test_parses_pathological_markup_in_linear_time(part):
    start_time = time.process_time()
    main_text(Page(part * 30_000 + "<h1>a"), SiteTemplate())
    assert time.process_time() - start_time < 5


def test_page_texts_job_returns_complete_articles(spark, small_dir):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>.*</article>", html, re.S)[0]
                )
            ).split()
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read(small_dir, "pages")
    ]
    assert_rows(
        jobs.page_texts(spark, small_dir), [(*row, len(row[2])) for row in expected]
    )


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_NUMBERS, -1])
def test_removes_boilerplate_by_frequency_but_keeps_quotes_and_duplicates(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", broadcast_limit)
    blocks_by_page = [
        [generate_prose(page_id, 40), *[generate_prose("quote", 60)] * (page_id % 2)]
        for page_id in range(20)
    ]
    blocks_by_page += [blocks_by_page[0]] * 200
    articles = [
        "".join(f"<p>{block}</p>" for block in blocks) for blocks in blocks_by_page
    ]
    urls = ["https://site.example/a", "HTTP://user@www.Site.example:80?b"]
    rows = [
        (page_id, urls[page_id % 2], make_non_semantic_page(min(page_id, 20), article))
        for page_id, article in enumerate(articles)
    ]
    other_host_rows = [
        (-1, "https://other.example/", f"<p>{generate_prose('legal', 300)}</p>")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = {
            page_id: text
            for page_id, _, text in collect_rows(
                extract_main_text(pages(spark, rows + other_host_rows))
            )
        }
    assert actual == {
        -1: generate_prose("legal", 300),
        **{page_id: " ".join(blocks) for page_id, blocks in enumerate(blocks_by_page)},
    }


def test_keeps_article_when_host_has_only_near_duplicate_pages(spark):
    body = f"<h1>Title</h1><p>{generate_prose(1)}</p><p>{generate_prose(2)}</p><p>{generate_prose(3)}</p>"
    rows = [
        (
            page_id,
            "//copies.example",
            f"<nav>{page_id}</nav><article>{body}<p>{page_id}</p></article>",
        )
        for page_id in range(9)
    ]
    expected = [
        (
            page_id,
            url,
            f"Title {generate_prose(1)} {generate_prose(2)} {generate_prose(3)} {page_id}",
        )
        for page_id, url, _ in rows
    ]
    assert_rows(extract_main_text(pages(spark, rows)), expected)


def test_handles_edge_case_rows_with_precomputed_templates(spark):
    templates = site_templates(
        pages(
            spark,
            [
                (
                    page_id,
                    "//a.example",
                    make_non_semantic_page(page_id, generate_prose(page_id)),
                )
                for page_id in range(9)
            ],
        )
    )
    long_text = generate_prose(0, 200_000)
    rows = [(None, None, None), (1, "", ""), (2, None, "<p>x"), (2, None, "<p>x")]
    rows.append((3, "a.example/b", make_non_semantic_page(1, long_text)))
    expected = [
        (None, None, ""),
        (1, "", ""),
        (2, None, "x"),
        (2, None, "x"),
        (3, "a.example/b", long_text),
    ]
    assert_rows(extract_main_text(pages(spark, rows), templates), expected)
