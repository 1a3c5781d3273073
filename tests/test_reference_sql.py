"""Each query with reference SQL gives the same rows as DuckDB over the same
tables, at the smallest scale and over the odd-row copy of the tables."""

from __future__ import annotations

import os
from functools import partial

import pytest

from linkstats.plans import enrichment, links
from tests.conftest import data_root, duck_rows, rows_of

CASES = {
    "link_website": (links.link_website, links.LINK_WEBSITE_SQL),
    "website_link_counts": (links.website_link_counts, links.WEBSITE_LINK_COUNTS_SQL),
    "website_ranking": (links.website_ranking, links.WEBSITE_RANKING_SQL),
    "top_websites": (links.top_websites, links.TOP_WEBSITES_SQL),
    "website_ip": (enrichment.website_ip, enrichment.WEBSITE_IP_SQL),
    "website_country": (enrichment.website_country, enrichment.WEBSITE_COUNTRY_SQL),
    "website_category": (enrichment.website_category, enrichment.WEBSITE_CATEGORY_SQL),
    "website_age": (partial(enrichment.website_age, as_of="2026-07-01 00:00:00"), enrichment.WEBSITE_AGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    query, sql = CASES[name]
    got = rows_of(query(spark, d))
    want = duck_rows(d, sql)
    assert got, "query gave no rows"
    assert len(got) == len(want)
    assert got == want
