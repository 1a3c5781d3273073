"""The link table scan, enrichment, the report jobs and work units, each against a loop over rows in Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
import ipaddress
import json

import pytest
from pyspark.sql import Observation

from linkstats.plans import enrichment, jobs, links
from linkstats.sources.link_table import LinkTable
from linkstats.sources.tables import Tables
from tests.conftest import data_root

AS_OF = "2026-07-01 00:00:00"


def website(link: str) -> str:
    """What follows the first 'http://' or 'https://', up to the next slash; "" if there is none."""
    found = min(((link.find(s), len(s)) for s in ("http://", "https://") if s in link), default=None)
    return link[found[0] + found[1] :].split("/", 1)[0] if found else ""


def address(ip: str | None) -> int | None:
    parts = (ip or "").split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts):
        return None
    return int.from_bytes(bytes(map(int, parts)))


class Lookups:
    """The lookup tables read row by row."""

    def __init__(self, t: Tables) -> None:
        self.ips, self.replies, self.dates, self.nets = {}, defaultdict(list), {}, defaultdict(set)
        for r in t.host_ips.collect():
            if address(r.ip) is not None:
                key = r.host.lower()
                self.ips[key] = min(self.ips.get(key, (r.pos, address(r.ip))), (r.pos, address(r.ip)))
        for r in t.ip_networks.collect():
            try:
                net = ipaddress.ip_network(r.cidr, strict=False)
            except ValueError:
                continue
            if r.country is not None:
                self.nets[net.prefixlen, int(net.network_address)].add(r.country.strip(" ").upper())
        for r in t.site_categories.collect():
            self.replies[r.website.lower()].append(r)
        for r in t.registrations.collect():
            if r.created is not None:
                key = r.domain.lower()
                self.dates[key] = min(self.dates.get(key, (r.pos, r.created)), (r.pos, r.created))

    def country(self, site: str) -> str | None:
        if site.lower() not in self.ips:
            return None
        value = self.ips[site.lower()][1]
        for n in range(32, -1, -1):
            found = self.nets.get((n, value >> (32 - n) << (32 - n)))
            if found:
                return min(found)
        return None

    def category(self, site: str) -> str | None:
        replies = self.replies.get(site.lower(), [])
        last = max((r.fetched_at for r in replies), default=None)
        names = []
        for r in replies:
            if r.fetched_at == last and r.status == 200:
                try:
                    name = json.loads(r.body)["categories"][0]["name"]
                except (ValueError, KeyError, IndexError, TypeError):
                    continue
                if isinstance(name, str) and name:
                    names.append(name)
        return min(names, default=None)

    def age(self, site: str) -> int | None:
        name = site.lower()
        while name not in self.dates:
            if "." not in name:
                return None
            name = name.split(".", 1)[1]
        created = self.dates[name][1].astimezone(UTC)
        return (datetime(2026, 7, 1, tzinfo=UTC) - created) // timedelta(days=365)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def expected_report(t: Tables, sites: Counter) -> Counter:
    looked = Lookups(t)
    return Counter((s, n, looked.country(s), looked.category(s), looked.age(s)) for s, n in sites.items())


def rows(report) -> Counter:
    return Counter((r.website, r.n_links, r.country, r.category, r.age) for r in report.collect())


def test_reports(spark, folder):
    t = Tables(spark, folder)
    stored = [r.link for r in t.external_links.collect()]
    assert Counter(r.link for r in links.link_table_scan(spark, folder).collect()) == Counter(stored)
    want = expected_report(t, Counter(map(website, stored)))
    assert rows(enrichment.enrich_websites(spark, folder, ("country", "category", "age"), as_of=AS_OF)) == want
    report = jobs.analyze_job(spark, folder, as_of=AS_OF)
    assert rows(report) == want
    counts = [r.n_links for r in report.collect()]
    assert counts == sorted(counts, reverse=True)


def test_extraction_to_report(spark, folder):
    found = Observation("extraction")
    extracted = [r.link for r in jobs.extract_job(spark, folder, report=found).collect()]
    want = expected_report(Tables(spark, folder), Counter(map(website, extracted)))
    assert want and rows(jobs.crawl_to_report(spark, folder, as_of=AS_OF)) == want
    stats = jobs.capture_link_stats(spark, folder).collect()
    totals = found.get
    assert totals["links"] == sum(r.n_external for r in stats)
    assert totals["captures"] + totals["unusable_lines"] == len(stats)
    assert totals["failed"] + totals["unusable_lines"] == sum(r.error is not None for r in stats)


def test_units_have_about_equal_bytes(spark):
    ranges = [(i, "hot", 1000 * i, 900) for i in range(900)] + [(i, f"f{i}", 5, 900) for i in range(100)]
    captures = spark.createDataFrame(ranges, "seq long, filename string, offset long, length long")
    starts = jobs._unit_starts(captures, 5)
    bounds = [None, *starts, None]
    sizes = [captures.where(jobs._in_unit(low, high)[0]).count() for low, high in zip(bounds, bounds[1:])]
    assert len(sizes) == 5 and sum(sizes) == 1000 and max(sizes) <= 2 * sorted(sizes)[2]
    for low, high in zip(bounds, bounds[1:]):
        own, files = jobs._in_unit(low, high)
        assert captures.where(own & ~files).count() == 0
