"""The sorted sweep against a search through all ranges, with ranges that reach over many partitions."""

from __future__ import annotations

import random

import pytest

from linkstats.operators.enrich import matched_domain
from linkstats.operators.sweep import innermost


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_innermost_range(spark, partitions):
    rng = random.Random(9)
    ranges = {(0, 2**16)}
    for _ in range(400):
        size = 2 ** rng.randrange(14)
        start = rng.randrange(2**15) // size * size
        ranges.add((start, start + size))
    ranges.discard((0, 2**16))
    ranges = [(a, b, f"{a}-{b}") for a, b in sorted(ranges)] + [(0, 2**15, "all")] * ((0, 2**15) not in ranges)
    points = [(i, f"p{i}") for i in range(0, 2**15 + 50, 7)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = innermost(spark.createDataFrame(ranges, "key long, until long, value string"), spark.createDataFrame(points, "key long, point string"))
        got = {r.point: r.value for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = {}
    for key, point in points:
        around = [(b - a, value) for a, b, value in ranges if a <= key < b]
        if around:
            want[point] = min(around)[1]
    assert got == want


def test_longest_registered_domain(spark):
    domains = ["a.test", "b.a.test", "test", "x.org", "a", "é.org", "a-b.test"]
    sites = ["a.test", "www.A.test", "c.b.a.test", "ba.test", "a-b.test", "z.a-b.test", "org", "x.org:80", "x.org", "1.é.org", "", "a", ".a", "a.", "a!.test"]
    found = matched_domain(spark.createDataFrame([(s,) for s in sites], "website string"), spark.createDataFrame([(d, 1) for d in domains], "domain_key string, n int"), ["n"])
    want = {}
    for site in sites:
        labels = site.lower().split(".")
        suffixes = [".".join(labels[i:]) for i in range(len(labels))]
        want[site] = next((s for s in suffixes if s in domains), None)
    assert {r.website: r.domain_key for r in found.collect()} == want
