"""Main texts of awkward pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from eventide.llm.html import extract_text, main_text, parse, simple_tree_matching

STORY = "<h1>Rain</h1><p>It rained all day in the valley, and the river rose.</p><p>By night it was calm.</p>"
TEXT = "Rain\nIt rained all day in the valley, and the river rose.\nBy night it was calm."
PAGE = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="sidebar-right"><div class="with-sidebar">{STORY}</div><div class="sidebar"><p>Buy now</p></div></body>',
        f'<form action="/x"><nav><a>Home</a></nav><div>{STORY}</div><footer>About</footer></form>',
        f'<form id="page"><div class="widget"><article>{STORY}</article></div><div class="ad-slot-2">Buy</div></form>',
        f'<div>{STORY}</div><aside><article><a href="/n">Next</a></article></aside>',
        f"<article>{STORY}<div id='comments'>{'<article class=comment-body><p>What a long comment this is!</p></article>' * 20}</div></article>",
        STORY.replace("<p>By", '<p class="social-history">By'),
        f"<article>{STORY}</article><footer>{'small print ' * 200}</footer>",
        f"<article>{STORY}",
    ],
    ids=["wrapper", "page-wide form", "article in a form", "teaser", "comments", "paragraph name", "long footer", "open"],
)
def test_the_article_is_kept_whole(page):
    assert main_text(page, set()) == TEXT


def test_a_teaser_article_doesnt_replace_the_story():
    page = f"<div>{STORY * 3}</div><div><article><p>More rain</p></article></div>"
    assert main_text(page, set()).startswith("\n".join([TEXT] * 3))


@pytest.mark.parametrize("part", ["<a ", "<", "<div>", "<b>", "</p>", '<a "', "<!", "<p><b>", "<li><i></b>", "<a b='"])
def test_broken_pages_are_read_in_one_pass(part):
    took = {}
    for size in (100_000, 800_000):
        start = time.process_time()
        main_text(f"<p>Hello</p>{part * (size // len(part))}", set())
        took[size] = time.process_time() - start
    assert took[800_000] < max(1, 24 * took[100_000])


def test_templates_come_from_all_different_pages(spark):
    def page(i: int) -> str:
        return f"<body><p>Welcome to our site</p><div><p>Story {i} begins</p><p>and ends {i * i}</p></div><p>Call us</p></body>"

    def second(i: int) -> str:
        return f"<body><section class=shop><p>Our shop</p><ul><li>Item {i}</li></ul></section></body>"

    # 200 copies of eight pages, and a second layout of the same host.
    pages = [page(i % 8) for i in range(1600)] + [second(i) for i in range(9)]
    rows = [(i, "http://a.test/x", p) for i, p in enumerate(pages)] + [(-1, "http://b.test", page(0)), (-2, "http://b.test", page(0))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert {got[i] for i in range(1600)} == {f"Story {i} begins\nand ends {i * i}" for i in range(8)}
    assert [got[1600 + i] for i in range(9)] == [f"Item {i}" for i in range(9)]
    assert got[-1] == got[-2] == "Welcome to our site\nStory 0 begins\nand ends 0\nCall us"


def test_pages_that_differ_only_in_menus_keep_their_text(spark):
    rows = [(i, "http://a.test", f"<nav>{i}</nav><article>{STORY}</article>") for i in range(20)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()} == {TEXT}


def test_no_pages_give_no_texts(spark):
    got = extract_text(spark.createDataFrame([], PAGE))
    assert got.columns == ["page_id", "url", "html", "text", "n_chars"] and got.count() == 0


def test_matching_aligns_around_what_is_inserted():
    a, b = parse("<div><p>1</p><ul><li>x</ul><h2>2</h2></div>"), parse("<div><p>1</p><h1>new</h1><ul><li>y</ul><h2>2</h2></div>")
    size, pairs = simple_tree_matching(a.children()[0], b.children()[0], {})
    assert size == 4 and sorted((p.tag, q.tag) for p, q in pairs) == [("h2", "h2"), ("p", "p"), ("ul", "ul")]
