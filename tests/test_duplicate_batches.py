"""Repeated runs of link rows: a retried append is found, a link repeated on
consecutive rows is not, and equal batches of a batch table are grouped.

The link texts here are made up for the test.
"""

from __future__ import annotations

import tempfile

from linkstats.operators.quality import batch_fingerprints, repeated_link_runs
from linkstats.sources.link_table import positioned_links


def _links(prefix, n):
    return [f"http://{prefix}{i}.example.org/p?{i}" for i in range(n)]


def test_repeated_runs(spark):
    a, b, c = _links("a", 30), _links("b", 20), _links("c", 15)
    rows = a + b + b + ["http://x.example.net/"] * 25 + c + a[:10]
    path = tempfile.mkdtemp(prefix="dup-runs-") + "/links"
    spark.createDataFrame([(x,) for x in rows], "link string").coalesce(1).write.parquet(path)
    got = repeated_link_runs(positioned_links(spark, path)).collect()
    assert [(r.start_row, r.n_rows, r.source_start_row, r.adjacent) for r in got] == [
        (50, 20, 30, True),
        (110, 10, 0, False),
    ]
    assert all(r.file == r.source_file for r in got)


def test_runs_across_files(spark):
    a = _links("a", 12)
    path = tempfile.mkdtemp(prefix="dup-files-") + "/links"
    spark.createDataFrame([(x,) for x in a], "link string").coalesce(1).write.parquet(path)
    spark.createDataFrame([(x,) for x in _links("z", 3) + a], "link string").coalesce(1).write.mode("append").parquet(path)
    got = repeated_link_runs(positioned_links(spark, path)).collect()
    assert len(got) == 1
    r = got[0]
    # Files order by their generated names, so either file may be the source.
    assert r.n_rows == 12 and not r.adjacent
    assert (r.start_row, r.source_start_row) in ((3, 0), (0, 3))
    assert r.file != r.source_file


def test_batch_fingerprints(spark):
    a, b = _links("a", 5), _links("b", 5)
    rows = [(x, "one") for x in a] + [(x, "two") for x in reversed(a)] + [(x, "three") for x in b]
    rows += [(x, "four") for x in a[:4]]
    got = batch_fingerprints(spark.createDataFrame(rows, "link string, batch string")).collect()
    assert [(r.n_rows, r.batches) for r in got] == [(5, ["one", "two"])]
