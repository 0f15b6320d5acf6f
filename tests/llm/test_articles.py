"""Main texts of made-up pages, whose articles are known."""

from __future__ import annotations

import random

import pytest

from tests.llm.rows import ODD, text
from tidemark.llm import articles

BEFORE = """<!DOCTYPE html><html class="no-js with-sidebar"><head><title>A title</title><style>p{margin:0}</style>
<script>if (a < b) document.write("<article><p>no</p></article>")</script></head><body class="has-comments">
<div class="cookie-notice"><p>We store cookies to serve you better, as our long and winding policy explains.</p></div>
<header><h2>The daily something</h2></header><nav><ul><li><a href="/a">One</a><li><a href='/b>c'>Two</a></ul></nav>
<div id="sidebarLeft"><p>Read these other stories, which everyone is talking about today.</p></div>
<form action="/s"><label>Search</label><input name=q><button>Go</button></form><!-- <p>old</p> -->"""
AFTER = """<section id="comments"><h3>2 comments</h3><article class="comment"><p>I liked this very much indeed, thank you.</p></article>
</section><div class="ad">Buy now, pay later, and never think about it again.</div>
<footer>&copy; The owner &middot; all rights</footer>"""


def escaped(block: str) -> str:
    return block.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&#62;").replace("é", "&eacute;")


def blocks(seed: int) -> list[str]:
    r = random.Random(seed)
    found = [text(r.choice([1, 2, 9, 60]), 50 * seed + i) for i in range(r.randint(1, 12))]
    return [*found, "R&D < 3 > é &amp; end"]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>',
                                    '<div itemprop="articleBody">{}</div>'])
@pytest.mark.parametrize("seed", range(4))
def test_finds_exactly_the_article(around, seed):
    parts = blocks(seed)
    body = "\n".join(f"<p>{escaped(b).replace(' ', '  ', 1)}</p>" if i % 2 else f"<h2><b>{escaped(b)}</b></h2>" for i, b in enumerate(parts))
    assert articles.article_text(BEFORE + around.format(body) + AFTER + "</body></html>") == "\n\n".join(parts)


@pytest.mark.parametrize("page, found", [
    ("<article><p>One<br>two<p><b>Three<p>fo<i>u</i>r<div class=ad>Buy</div>five", "One two\n\nThree\n\nfour\n\nfive"),
    ("<article><header><h1>Title</h1></header><p>a&nbsp; b&#x41;</article>", "Title\n\na bA"),
    ("<article><p>Before<form>Your name</form><p>after<nav><a>Next</a></nav></article>", "Before\n\nafter"),
    ("<form id=page><article><p>Within a form</article></form>", "Within a form"),
    ("<nav><ul><li><a>Never closed</a><article><p>Text</article>", "Text"),
    ("plain text without markup", "plain text without markup"),
    ("<p>a < b and <3</p><p>cut off <a hre", "a < b and <3\n\ncut off"),
    ("<ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul>", ""),
    ("<script>never closed <p>text</p>", ""), ("<div><div>", ""), ("", ""), (None, "")])
def test_odd_pages(page, found):
    assert articles.article_text(page) == found


def test_the_longest_stretch_is_the_article_of_an_unmarked_page():
    menu = "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(5))
    page = f"<div>Short claim</div><ul>{menu}</ul><div>{text(30, 1)}</div><div>end</div><ul>{menu}</ul><div>Imprint</div>"
    assert articles.article_text(page) == f"{text(30, 1)}\n\nend"


def test_every_row_keeps_its_columns(spark):
    rows = [(i, page, "x") for i, page in enumerate([*ODD, f"<article>{'<p>long text</p>' * 50_000}</article>", ODD[4], ODD[4]])]
    found = articles.extract_articles(spark.createDataFrame(rows, "page_id long, html string, n_chars string"), "html").collect()
    assert [r["page_id"] for r in found] == [r[0] for r in rows]
    assert all(r["text"] == articles.article_text(r["html"]) and r["n_chars"] == len(r["text"]) for r in found)
    assert found[len(ODD)]["n_chars"] == 50_000 * 11 - 2
    empty = spark.createDataFrame([], "page_id long, html string")
    assert articles.extract_articles(empty, "html").collect() == []
