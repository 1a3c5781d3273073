"""Link changes, dead links and anchor texts on pages made up for the tests."""

from __future__ import annotations

from datetime import datetime

from linkstats.operators import page_links as P


def test_changes_compare_a_page_with_the_crawl_before_that_holds_it(spark):
    crawls = spark.createDataFrame([("new", 0), ("mid", 1), ("old", 2)], "crawl_id string, crawl_pos int")
    a, b, c = "http://a.test/x", "https://b.test/", "//c.test"
    pages = spark.createDataFrame(
        [
            ("p", "old", [a, b]), ("p", "old", [a]), ("p", "new", [b, c]),  # not held in 'mid'
            ("q", "old", [a]), ("q", "mid", []), ("q", "new", [a]),
            ("once", "new", [a]), (None, "new", [a]), (None, "old", []),
        ],
        "page_url string, crawl_id string, links array<string>",
    )
    got = {tuple(r) for r in P.page_link_changes(pages, crawls).collect()}
    assert got == {
        ("p", "new", "old", a, "a.test", "lost"),
        ("p", "new", "old", c, "", "gained"),
        ("q", "mid", "old", a, "a.test", "lost"),
        ("q", "new", "mid", a, "a.test", "gained"),
    }


def test_dead_links_compare_addresses_as_browsers_ask_for_them(spark):
    at = datetime(2026, 6, 1)
    latest = spark.createDataFrame(
        [("http://a.test/gone", "404", at), ("http://b.test/", "410", None), ("http://a.test/ok", "200", at)],
        "url string, status string, capture_time timestamp",
    )
    links = spark.createDataFrame(
        [("p", "\n http://a.test/go\tne#part"), ("p", "http://a.test/gone"), ("p", "http://A.test/gone"),
         ("p", "http://a.test/ok"), ("q", "http://b.test/"), ("q", "http://b.test/?x")],
        "page_url string, link string",
    )
    got = {tuple(r) for r in P.dead_links(links, latest).collect()}
    assert got == {("p", "http://a.test/gone", 2, "404", at), ("q", "http://b.test/", 1, "410", None)}


def test_anchor_texts(spark):
    html = (
        '<A class=x\nhref="http://Site.test/1">Best <b>Deals</b>\n here</A>'
        "<a href=http://site.test/2>best deals HERE</a>"
        '<a href="http://site.test/3"><img src=i></a>'
        "<a name=top>no link</a><abbr href=http://no.test/>no anchor</abbr>"
        '<a href="/inside">own page</a><a href=http://last.test/>open <i>end'
    )
    pages = spark.createDataFrame(
        [("f", 0, "http://page.test/", html), ("f", 9, "http://PAGE.test/", "<a href=http://site.test/>best deals here</a>"),
         ("g", 0, "http://other.test/", None), ("g", 5, None, "")],
        "filename string, offset bigint, url string, html string",
    )
    got = {tuple(r) for r in P.anchor_texts(pages).collect()}
    assert got == {
        ("site.test", "best deals here", 3, 2, 1),
        ("site.test", "", 1, 1, 1),
        ("last.test", "open end", 1, 1, 1),
    }
