"""Totals of the website report and the network table check against loops over rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from linkstats.operators.quality import ip_network_table_check
from linkstats.plans import reports
from linkstats.sources.tables import Tables
from tests.conftest import data_root
from tests.test_jobs_by_rows import AS_OF, Lookups, website


def test_totals(spark):
    folder = os.path.join(data_root(), "odd")
    t = Tables(spark, folder)
    sites, looked = Counter(website(r.link) for r in t.external_links.collect()), Lookups(t)
    registered = {r.domain.lower() for r in t.registrations.collect()}

    def domain(site: str) -> str:
        name = site.lower()
        while name not in registered and "." in name:
            name = name.split(".", 1)[1]
        return name if name in registered else site.lower()

    bands = {-1: "negative", 1: "0-1", 4: "2-4", 9: "5-9", 19: "10-19"}

    def band(site: str) -> str:
        age = looked.age(site)
        return "unknown" if age is None else next((name for most, name in bands.items() if age <= most), "20+")

    for query, of in (
        (reports.country_link_totals(spark, folder), looked.country),
        (reports.category_link_totals(spark, folder), looked.category),
        (reports.age_band_link_totals(spark, folder, as_of=AS_OF), band),
        (reports.registered_domain_rollup(spark, folder), domain),
    ):
        want = defaultdict(lambda: [0, 0])
        for site, n in sites.items():
            want[of(site)][0] += 1
            want[of(site)][1] += n
        assert {r[0]: [r.n_websites, r.n_links] for r in query.collect()} == dict(want)


def test_country_codes_are_two_letters_alone(spark):
    rows = [("10.0.0.0/8", "DE"), ("11.0.0.0/8", "DE\n"), ("12.0.0.0/8", " de"), ("13.0.0.0/8", "D1"), ("14.0.0.0/8", None), ("15.0.0.1/8", "FR")]
    found = ip_network_table_check(spark.createDataFrame(rows, "cidr string, country string")).collect()
    assert {r.cidr[:2]: r.problem for r in found} == {"11": "bad_country", "12": "country_case", "13": "bad_country", "14": "no_country", "15": "host_bits"}
