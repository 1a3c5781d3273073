"""Href extraction, link scoping and the website of a link, each checked
against a plain Python version run row by row over the same input: a set
of odd hand-made pages and the stored pages of the smallest tables.

The pages and links below are made up for the test.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from linkstats.operators import links as L
from linkstats.plans.archive import stored_pages
from tests.conftest import data_root

HREF = re.compile(r"""href=['"]?([^'" >]+)""")
AUTH = re.compile(r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)")
SITE = re.compile(r"https?://([^/]+)")


def py_authority(text):
    if text is None:
        return None
    m = AUTH.search(text.replace("\t", "").replace("\r", "").replace("\n", ""))
    return m.group(1) if m else ""


def py_scope(page_auth, link_auth):
    def lone(a):
        return ("[" in a) != ("]" in a)

    if lone(page_auth):
        return "bad_page"
    if lone(link_auth):
        return "malformed"
    if link_auth == "":
        return "no_authority"
    return "internal" if link_auth == page_auth else "external"


def py_rows(pages):
    out = []
    for filename, offset, url, html in pages:
        pa = py_authority(url if url is not None else "")
        for pos, m in enumerate(HREF.finditer(html or "")):
            link = m.group(1)
            la = py_authority(link)
            out.append((filename, offset, pos, link, pa, la, py_scope(pa, la)))
    return sorted(out)


ODD_PAGES = [
    ("f", 1, "http://www.a.example.com/x", 'href="http://www.a.example.com/1" href=\'/rel\' href=//b.example.net/p'),
    ("f", 2, "https://A.example.com:8080/", "<a HREF=http://no.example.org>x</a><a href = 'http://no2.example.org'>"
     '<a href="HTTP://A.example.com:8080/q">a</a><a href=mailto:x@y.test>m</a>'),
    ("f", 3, None, 'href="http://c.example.com" href="\thttp://d.exa\nmple.com/"'),
    ("f", 4, "http://[bad.example.com/", 'href="http://e.example.com"'),
    ("f", 5, "http://u@g.example.com/", 'href="http://[::1]/" href="http://[broken/" href="ftp://g.example.com"'),
    ("f", 6, "http://h.example.com/", 'data-href="http://i.example.com/?u=http://j.example.net/" href=&amp;x'
     ' <!-- href="http://k.example.test" --> href="http://h.example.com/again" href="http://h.example.com/again"'),
    ("f", 7, "http://z.example.com/", ""),
]


def _scoped_rows(df):
    return sorted(
        tuple(r)
        for r in df.select("filename", "offset", "pos", "link", "page_authority", "link_authority", "scope").collect()
    )


def test_odd_pages(spark):
    pages = spark.createDataFrame(ODD_PAGES, "filename string, offset bigint, url string, html string")
    got = _scoped_rows(L.link_scope(L.href_extract(pages)))
    assert got == py_rows(ODD_PAGES)
    scopes = {r[6] for r in got}
    assert scopes == {"bad_page", "malformed", "no_authority", "internal", "external"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages(spark, folder):
    pages = stored_pages(spark, os.path.join(data_root(), folder)).select("filename", "offset", "url", "html")
    pages = pages.persist()
    want = py_rows([tuple(r) for r in pages.collect()])
    got = _scoped_rows(L.link_scope(L.href_extract(pages)))
    assert want
    assert got == want
    pages.unpersist()


def test_link_website(spark):
    links = [
        "http://a.example.com/x", "HTTP://b.example.com/", "see https://c.example.net:81/p?q",
        "//d.example.org/x", "mailto:x@e.test", "http://f.example.com", "https://u:p@g.example.com/",
        "/go?to=http://h.example.net/", "http:///nohost", "",
    ]
    df = spark.createDataFrame([(x,) for x in links], "link string")
    got = {r.link: r.website for r in L.link_website(df, "link").collect()}
    want = {x: (SITE.search(x).group(1) if SITE.search(x) else "") for x in links}
    assert got == want


def test_external_only(spark):
    pages = spark.createDataFrame(ODD_PAGES, "filename string, offset bigint, url string, html string")
    ext = L.external_links_of_pages(pages).select("filename", "offset", "pos", "link")
    want = sorted((r[0], r[1], r[2], r[3]) for r in py_rows(ODD_PAGES) if r[6] == "external")
    assert sorted(tuple(r) for r in ext.collect()) == want
    assert ext.where(F.col("link").isNull()).count() == 0
