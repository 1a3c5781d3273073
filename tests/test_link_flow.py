"""Link flows between countries and categories against a loop over the link graph."""

from __future__ import annotations

import math
import os
from collections import Counter

from linkstats.plans import reports
from linkstats.sources.tables import Tables
from tests.conftest import data_root
from tests.test_jobs_by_rows import Lookups


def test_flows(spark):
    folder = os.path.join(data_root(), "odd")
    edges = [r for r in reports.host_link_edges(spark, folder).collect() if r.source]
    looked, links, pairs = Lookups(Tables(spark, folder)), Counter(), Counter()
    for dimension in ("country", "category"):
        of = getattr(looked, dimension)
        for r in edges:
            links[dimension, of(r.source), of(r.target)] += r.n_links
            pairs[dimension, of(r.source), of(r.target)] += 1
    got = reports.link_flow_report(spark, folder).collect()
    assert {(r.dimension, r.from_value, r.to_value): (r.n_links, r.n_pairs) for r in got} == {k: (n, pairs[k]) for k, n in links.items()}
    total = sum(r.n_links for r in edges)
    for r in got:
        out = sum(n for (d, a, _), n in links.items() if (d, a) == (r.dimension, r.from_value))
        into = sum(n for (d, _, b), n in links.items() if (d, b) == (r.dimension, r.to_value))
        assert math.isclose(r.lift, r.n_links * total / (out * into))
