"""Which page paths are spellings of one article."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans.spellings import article_path, page_aliases


@pytest.mark.parametrize(
    "page,path",
    [
        ("/News/a%2Db/ /", "/news/a-b"),
        ("/caf%C3%A9", "/café"),
        ("/caf%c3%a9%FF", "/café%ff"),  # a byte that is no character stays
        ("/%C3%28", "/%c3%28"),
        ("/%E2%82%AC%F0%9F%98%80", "/€😀"),
        ("/%ED%A0%80%C0%AF", "/%ed%a0%80%c0%af"),  # half a surrogate pair, and a character in too many bytes
        ("/a%2541", "/a%2541"),  # an escaped escape isn't one
        ("/%%34%31", "/%41"),
        ("/a%20b%2F", "/a%20b%2f"),
        ("/É?Q=A%7E\nb%", "/É?q=a~\nb%"),
        (" / ", ""),
        ("", ""),
    ],
)
def test_path_of_an_article(spark, page, path):
    assert spark.range(1).select(article_path(F.lit(page))).first()[0] == path


def test_the_most_viewed_spelling_is_the_main_one(spark):
    pages = ["/a"] * 2 + ["/A"] * 3 + ["/a/"] * 3 + ["/b"] + ["/c", "/c "]
    got = {tuple(r) for r in page_aliases(spark.createDataFrame([(p,) for p in pages], "page string")).collect()}
    assert got == {("/a", "/A", 2), ("/a/", "/A", 3), ("/c ", "/c", 1)}
