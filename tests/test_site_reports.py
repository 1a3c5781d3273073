"""New addresses, likeness and search metrics of websites, against row-by-row versions."""

from __future__ import annotations

import gzip
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from linkstats.functions.addresses import reference_parts, web_address
from linkstats.operators import frontier, related, site_metrics
from linkstats.sources.warc import member_metadata

# The examples of RFC 3986, section 5.4, that stay on http.
EXAMPLES = {
    "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g/",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g",
    "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x",
    # further forms
    " \tHTTP://Host:80\n/A/../B?\x01": "http://host:80/B?", "https://x": "https://x/", "https://x?q": "https://x/?q", "//x//y/..": "http://x//",
    "g:h": None, "http:g": None, "mailto:a@b": None, "http:///x": None, "//[x/": None, "//[::1]/": "http://[::1]/", "ftp://x/": None,
}


def test_addresses_follow_the_standard(spark):
    df = spark.createDataFrame([(k,) for k in EXAMPLES], "link string")
    base = reference_parts(F.lit("http://a/b/c/d;p?q"))
    got = {r.link: r.url for r in df.select("link", web_address(reference_parts(F.col("link")), base).alias("url")).collect()}
    assert got == EXAMPLES


def test_frontier_counts_links_pages_and_hosts(spark):
    html = "<a href=/new><a href=/new#x><a href=http://b.test><a href='//seen.test/x'>"
    pages = spark.createDataFrame(
        [("http://a.test/1", html), ("http://A.test/2", html), ("http://a.test/1", html), ("http://c.test", "<a href=//A.TEST/new>"), (None, html), ("http://d.test/", None)],
        "url string, html string",
    )
    captured = spark.createDataFrame([("HTTP://seen.test/y/../x#top",), (None,), ("b.test",)], "url string")
    got = {tuple(r) for r in frontier.crawl_frontier(pages, captured).collect()}
    assert got == {("http://a.test/new", 7, 3, 2), ("http://b.test/", 3, 2, 1)}
    assert frontier.crawl_frontier(pages.limit(0), captured.limit(0)).count() == 0


def test_frontier_leaves_out_the_pages_themselves(spark):
    rows = [("http://A.test#top", "<a href=/new><a href=http://b.test/p?q>"), ("http://b.test/p?q", "<a href=//a.test><a href=/new>"), ("http://c.test/", "")]
    pages = spark.createDataFrame([*rows, (None, "<a href=http://c.test>"), ("http://d.test/", "<a href=http://c.test>")], "url string, html string")
    got = {tuple(r) for r in frontier.crawl_frontier(pages, pages.select("url").limit(0)).collect()}
    assert got == {("http://a.test/new", 1, 1, 1), ("http://b.test/new", 1, 1, 1)}


@pytest.mark.parametrize("min_shared", [1, 3])
def test_related_websites_equal_all_pairs(spark, min_shared):
    rng = random.Random(3)
    rows = [(f"s{int(rng.paretovariate(0.7)) % 25}", f"w{rng.randrange(30)}") for _ in range(400)]
    rows += [("hub", f"w{i}") for i in range(30)] + [("", "w1"), ("s1", ""), rows[0]]
    fans: dict[str, set] = {}
    for source, target in rows:
        if source and target:
            fans.setdefault(target, set()).add(source)
    want = []
    for one in fans:
        others = [(-len(fans[one] & fans[o]) / len(fans[one] | fans[o]), o, len(fans[one] & fans[o])) for o in fans if o != one]
        best = sorted(x for x in others if x[2] >= min_shared)[:4]
        want += [(one, i + 1, o, n, -s) for i, (s, o, n) in enumerate(best)]
    df = spark.createDataFrame(rows, "source string, target string")
    assert sorted(tuple(r) for r in related.related_websites(df, 4, min_shared).collect()) == sorted(want)


@pytest.mark.parametrize("busy", [2, 12])
def test_busy_sites_count_in_likeness(spark, monkeypatch, busy):
    rows = [(f"s{i}", f"w{j}") for i in range(12) for j in range(20) if (i * j + j) % (i + 2) < 2]
    df = spark.createDataFrame(rows, "source string, target string")
    want = sorted(tuple(r) for r in related.related_websites(df).collect())
    monkeypatch.setattr(related, "BUSY", busy)
    assert want and sorted(tuple(r) for r in related.related_websites(df).collect()) == want


def test_independent_links_leave_out_a_sites_own_domain(spark):
    edges = spark.createDataFrame(
        [("www.a.test", "b.test", 2), ("x.a.test", "b.test", 3), ("c.test", "b.test", 1), ("", "b.test", 9), ("www.b.test", "b.test", 5), ("a.test", "www.a.test", 4)],
        "source string, target string, n_links bigint",
    )
    registrations = spark.createDataFrame([("A.test", 0, None), ("b.test", 0, None)], "domain string, pos int, created timestamp")
    ips = spark.createDataFrame([("www.a.test", 0, "10.0.0.1"), ("x.a.test", 0, "10.9.0.1")], "host string, pos int, ip string")
    nets = spark.createDataFrame([("10.0.0.0/8", "DE"), ("10.9.0.0/16", "FR")], "cidr string, country string")
    got = [tuple(r) for r in site_metrics.independent_links(edges, registrations, ips, nets).collect()]
    assert got == [("b.test", 6, 3, 2, 2)]


def test_anchors_and_load_times(spark):
    anchors = spark.createDataFrame([("a", "", 9), ("a", "y", 3), ("a", "x", 3), ("a", "b", 1), ("c", "", 1)], "website string, anchor string, n_links bigint")
    assert [tuple(r) for r in site_metrics.top_anchors(anchors).collect()] == [("a", "x")]
    rows = [("http://A.test/1", "fetchTimeMs: 5\r\nvia: x\r\n"), ("http://a.test/2", "x: 1\r\nfetchTimeMs: 8"), ("http://a.test/2", "xfetchTimeMs: 99\r\nfetchTimeMs: none"), (None, "fetchTimeMs: 1")]
    times = spark.createDataFrame(rows, "url string, payload string")
    assert {r.host: r.load_ms for r in site_metrics.load_times(times).collect() if r.host} == {"a.test": median([5, 8])}
    ranks = spark.createDataFrame([("a", 0.6), ("z", 0.4)], "host string, rank double")
    links = spark.createDataFrame([("a", 4, 3, 2, 1)], "host string, n_links bigint, n_hosts bigint, n_domains bigint, n_countries bigint")
    report = site_metrics.website_seo_report(ranks, links, site_metrics.top_anchors(anchors), site_metrics.load_times(times))
    assert {tuple(r) for r in report.collect()} == {("a", 4, 3, 2, 1, 0.6, "x", None), ("z", 0, 0, 0, 0, 0.4, None, None)}


def test_metadata_is_read_from_whole_records_only():
    def member(kind, payload, fill=""):
        head = f"WARC/1.0\r\nX-Fill: {fill}\r\nWARC-Type: {kind}\r\nWARC-Target-URI: http://a.test/\r\nContent-Length: {len(payload)}\r\n\r\n"
        return gzip.compress(head.encode() + payload + b"\r\n\r\n")

    whole = member("metadata", b"fetchTimeMs: 5\xff\r\n")
    assert member_metadata(whole) == [("http://a.test/", "fetchTimeMs: 5\r\n")]
    assert member_metadata(member("metadata", b"x", fill="f" * 9000)) == [("http://a.test/", "x")]
    assert [member_metadata(m) for m in (member("response", b"metadata"), whole[:-9], b"junk", b"")] == [[]] * 4
