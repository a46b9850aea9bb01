"""Main text of pages that the test builds, and of the stored ones."""

import html
import re

import pytest

from propspark.llm import jobs, main_text

LONG = "Rivers carry fine sand for many miles, and drop it where the water slows down near the sea."


def page(body):
    return f"<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style></head><body>{body}</body></html>"


MENU = "<div id='main-menu'><a href='/a'>Home</a> <a href='/b'>News</a></div><ul>" + "".join(f"<li><a href='/{k}'>Section {k}</a></li>" for k in range(9)) + "</ul>"
AROUND = "<header><h2>Site name</h2></header>" + MENU + "{}<div class='sidebar'>" + LONG + "</div><section class='comments'><p>" + LONG * 3 + "</p></section><form>Mail <input></form><footer>Imprint</footer>"


@pytest.mark.parametrize(
    "body, want",
    [
        (f"<p>{LONG}</p>", LONG),
        (AROUND.format(f"<article><header><h1>Sand</h1></header><p>{LONG}<p>A&amp;B &copy; <b>bo</b>ld<br>line\n two</article>"), f"Sand {LONG} A&B © bold line two"),
        (AROUND.format(f"<div><p>{LONG}</p><div class='ad'>Buy</div><p>{LONG}</p></div>"), f"{LONG} {LONG}"),
        (f"<div class=cookie-notice>{LONG}</div><main><h1>T</h1><div><p>{LONG}</div></main><script>var x = '</p>';</script>", f"T {LONG}"),
        (f"<article><p title='a > b'>{LONG}</p><!-- <p>no</p> --><p>1 < 2 and an open <i>tag", f"{LONG} 1 < 2 and an open tag"),
        ("", ""),
    ],
)
def test_pages(body, want):
    assert main_text.main_text(page(body)) == want


def test_sections_without_an_article_element():
    first, second = (f"<p>{LONG * 5}</p>" * n for n in (3, 2))
    body = f"<div><h1>Sand</h1><div>{first}</div><h2>Sea</h2><div>{second}</div></div>"
    want = " ".join(["Sand", *[LONG * 5] * 3, "Sea", *[LONG * 5] * 2])
    assert main_text.main_text(page(body)) == want
    assert main_text.main_text(page(AROUND.format(body))) == want


@pytest.mark.parametrize(
    "body",
    [
        "<div class='site-content has-sidebar'><article>{}</article></div>",
        "<div class='content sidebar'><article>{}</article></div>",
        "<form action='/'><div>{}</div></form>",
        "<form><main>{}</main></form>",
    ],
)
def test_wrappers_keep_their_article(body):
    text = f"<h2 id='search'>Search</h2><p>{LONG}</p><section id='related-work'><p>{LONG}</p></section><section id='login'><p>{LONG}</p></section>"
    assert main_text.main_text(page(MENU + body.format(text) + f"<div class='comments'>{LONG}</div>")) == f"Search {LONG} {LONG} {LONG}"


@pytest.mark.parametrize(
    "body",
    [
        "<svg class='i'/><svg-icon></svg-icon><title-bar>Site</title-bar><article>{}</article>",
        "<article><p><svg viewBox='0 0 1 1'><title>Icon</title></svg></p>{}</article>",
        "<main>{}<article class='comment'>" + f"<p>{LONG * 4}</p>" + "</article></main>",
        "<main>{}<section><h3><a href='/1'>One</a></h3><h3><a href='/2'>Two</a></h3><h3><a href='/3'>Three</a></h3></section></main>",
        "<main><article>{}</article><section><h2>More</h2><p>Other stories</p></section></main>",
    ],
)
def test_what_stands_beside_the_article(body):
    assert main_text.main_text(page(body.format(f"<h1>Sand</h1><p>{LONG}</p><p>{LONG} See <a href='/s'>this</a>.</p>"))) == f"Sand {LONG} {LONG} See this."


def test_odd_pages(spark):
    rows = [(1, "u", None, 5), (1, "u", "", 6), (None, None, "plain &lt;text&gt;", 7), (2, "u", "<" * 5000 + "<b>" * 5000 + "x" * 100_000, 8), (3, "u", "<p>é😀</p>", 9)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r["text"] for r in got[:3]] == ["", "", "plain <text>"]
    assert got[3]["text"].endswith("x" * 100_000) and got[4]["n_chars"] == 2
    assert got[0]["n_chars"] == 0


def test_stored_pages_give_their_articles(spark, medium):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    for row in jobs.page_texts(spark, medium).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[row["page_id"]], re.DOTALL)[1]
        lines = re.sub(r"<[^>]*>", "", re.sub(r"</?(p|h1|br)>", " ", article))
        assert row["text"] == " ".join(html.unescape(lines).split())
