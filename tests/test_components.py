"""Connected components against a plain union-find."""

import random

from linkstats.operators.components import component_labels


def _brute(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_paths_stars_loops_and_repeats(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges = [e for e in edges + edges[:9] if e[0] != e[1]]
    df = spark.createDataFrame([*edges, (5000, 5000), (None, 3)], "source long, target long")
    got = component_labels(df).collect()
    assert {r.node: r.component for r in got} == _brute(edges)
    assert len(got) == len(_brute(edges))


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "source string, target string")).count() == 0


def test_no_joined_table_is_sent_to_the_driver(spark):
    labels = component_labels(spark.createDataFrame([(i, i + 1) for i in range(20)], "source long, target long"))
    assert labels.count() == 21 and {r.component for r in labels.collect()} == {0}
    assert "Broadcast" not in labels._jdf.queryExecution().executedPlan().toString()
