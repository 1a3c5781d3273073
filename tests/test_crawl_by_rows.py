"""Capture selection, archive reads and link extraction against a plain Python
version that goes through the stored tables row by row."""

from __future__ import annotations

import gzip
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkstats.operators.captures import captures_per_crawl_limit
from linkstats.plans import archive, jobs, links, selection
from tests.conftest import data_root
from tests.test_capture_locators import py_locator
from tests.test_link_semantics import py_authority, py_rows


def py_body(payload):
    """The decoded body of an archived HTTP reply."""
    head, _, body = payload.partition(b"\r\n\r\n")
    fields = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
    if b"chunked" in fields.get(b"transfer-encoding", b""):
        rest, body = body, b""
        while size := int(re.match(rb"[0-9A-Fa-f]+", rest)[0], 16):
            start = rest.index(b"\r\n") + 2
            body, rest = body + rest[start : start + size], rest[start + size + 2 :]
    coding = fields.get(b"content-encoding", b"").strip()
    if coding == b"gzip":
        body = gzip.decompress(body)
    elif coding == b"deflate":
        body = zlib.decompress(body)
    return body.decode("utf-8", "ignore")


def py_records(content):
    """(type, url, html) of each record up to the first damage, and whether there was any."""
    found = []
    try:
        while content:
            member = zlib.decompressobj(31)
            data, content = member.decompress(content), member.unused_data
            if not member.eof:
                raise ValueError("cut off")
            while data:
                head, _, rest = data.partition(b"\r\n\r\n")
                version, *lines = head.decode().split("\r\n")
                fields = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines)}
                size = int(fields["content-length"])
                if not version.startswith("WARC/") or rest[size : size + 4] != b"\r\n\r\n":
                    raise ValueError("no record")
                kind = fields.get("warc-type")
                found.append((kind, fields.get("warc-target-uri"), py_body(rest[:size]) if kind == "response" else None))
                data = rest[size + 4 :]
    except (ValueError, KeyError, TypeError, EOFError, OSError, zlib.error):
        return found, True
    return found, False


class Crawls:
    """The stored crawl tables as Python rows."""

    def __init__(self, folder):
        def rows(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.folder = folder
        self.catalog = sorted((r["crawl_pos"], r["crawl_id"]) for r in rows("crawl_catalog"))
        self.lines = [(r["crawl_id"], r["seq"], (r["line"] or "").strip()) for r in rows("capture_index")]
        self.lines = [r for r in self.lines if r[2]]
        self.located = [(c, s, *py_locator(line)) for c, s, line in self.lines]
        self.members = defaultdict(list)
        for r in rows("warc_members"):
            self.members[r["filename"]].append((r["offset"], r["member"]))

    def under(self, domain):
        for c, s, url, filename, offset, length, ok in self.located:
            host = re.search(r"://([^/?#]*)", url or "")
            host = re.sub(r":\d*$", "", host[1].split("@")[-1]).lower() if host else ""
            if ok and (host == domain or host.endswith("." + domain)):
                yield c, s, url, filename, offset, length

    def read(self, filename, offset, length):
        """The stored bytes of a range, or None if some are missing."""
        found, have = bytearray(length), bytearray(length)
        for at, member in self.members[filename]:
            first, end = max(at, offset), min(at + len(member), offset + length)
            if first < end:
                found[first - offset : end - offset] = member[first - at : end - at]
                have[first - offset : end - offset] = b"\1" * (end - first)
        return bytes(found) if all(have) else None


@pytest.fixture(scope="module")
def crawls():
    return Crawls(os.path.join(data_root(), "sf0.01"))


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_catalog_and_index(spark, crawls):
    d = crawls.folder
    assert counted(selection.crawl_catalog_scan(spark, d)) == Counter(crawls.catalog)
    assert counted(selection.recent_crawls(spark, d, 2)) == Counter(crawls.catalog[:2])
    assert counted(selection.capture_index_scan(spark, d)) == Counter(crawls.lines)
    newest = {c for _, c in crawls.catalog[:3]}
    assert counted(selection.crawl_union(spark, d)) == Counter(r for r in crawls.lines if r[0] in newest)


def test_captures_of_a_domain(spark, crawls):
    want = sorted(crawls.under("com"), key=lambda r: r[:2])
    assert want
    assert counted(selection.capture_domain_filter(spark, crawls.folder)) == Counter(want)
    first = defaultdict(list)
    for r in want:
        first[r[0]].append(r[1])
    got = selection.captures_per_crawl_limit(spark, crawls.folder, 3).select("crawl_id", "seq")
    assert counted(got) == Counter((c, s) for c, seqs in first.items() for s in seqs[:3])


def test_limit_above_and_below_a_crawls_size(spark):
    rows = spark.range(5000).selectExpr("if(id < 4000, 'a', 'b') crawl_id", "id seq")
    got = captures_per_crawl_limit(rows, 1500).groupBy("crawl_id").agg({"seq": "max", "*": "count"})
    assert {tuple(r[c] for c in ("crawl_id", "max(seq)", "count(1)")) for r in got.collect()} == {("a", 1499, 1500), ("b", 4999, 1000)}


def test_ranges_and_records(spark, crawls):
    fetched, records = Counter(), Counter()
    for c, s, _, filename, offset, length, ok in crawls.located:
        if not ok:
            continue
        content = crawls.read(filename, offset, length)
        fetched[c, s, filename, offset, length, 416 if content is None else 206, content] += 1
        found, damaged = py_records(content) if content is not None else ([], False)
        for i, r in enumerate([*found, *[(None, None, None)] * damaged]):
            records[(c, s, filename, offset, i, *r, damaged and i == len(found))] += 1
    got = archive.archive_range_fetch(spark, crawls.folder)
    assert Counter((*r[:6], r.content and bytes(r.content)) for r in got.collect()) == fetched
    got = archive.warc_records(spark, crawls.folder)
    assert Counter((*r[:8], r.error is not None) for r in got.collect()) == records
    got = archive.response_pages(spark, crawls.folder)
    pages = Counter()
    for r, n in records.items():
        if r[5] == "response":
            pages[(*r[:5], *r[6:8])] += n
    assert counted(got) == pages


def test_extraction(spark, crawls):
    newest = {c for _, c in crawls.catalog[:3]}
    found, stats = Counter(), {(r[0], r[1]): (0, True) for r in crawls.located if r[0] in newest and not r[6]}
    for c, s, _, filename, offset, length in crawls.under("com"):
        if c not in newest:
            continue
        content = crawls.read(filename, offset, length)
        records, failed = py_records(content) if content is not None else ([], True)
        pages = [(filename, offset, url, html) for kind, url, html in records if kind == "response"]
        external = [r[3] for r in py_rows(pages) if r[6] == "external"]
        found.update(external)
        authorities = [py_authority(p[2] or "") for p in pages]
        stats[c, s] = (len(external), failed or any(("[" in a) != ("]" in a) for a in authorities))
    assert found
    assert Counter(r.link for r in jobs.extract_job(spark, crawls.folder).collect()) == found
    got = jobs.capture_link_stats(spark, crawls.folder).collect()
    assert {(r.crawl_id, r.seq): (r.n_external, r.error is not None) for r in got} == stats
    assert len(got) == len(stats)


def test_stored_report_equals_the_ranking(spark, crawls, tmp_path):
    report = links.website_ranking(spark, crawls.folder).select("website", "n_links")
    assert counted(links.website_parquet_sink(spark, crawls.folder, str(tmp_path / "report"))) == counted(report)
