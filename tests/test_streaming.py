"""Streaming jobs end equal to their batch counterparts, whatever the
batching, and a restart from saved progress neither loses nor repeats rows.

Each test lands the table's rows in a fresh folder in two steps: half the
rows, a run, then the other half and a run that resumes from the first
run's checkpoint. Files are taken one per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkstats.operators import captures as C
from linkstats.operators import extraction as X
from linkstats.operators.websites import website_link_counts
from linkstats.sources.catalog import capture_index_scan
from linkstats.sources.link_table import LinkTable
from linkstats.sources.tables import Tables, table_path
from linkstats.streaming import jobs as SJ
from tests.conftest import data_root, rows_of


def _land(spark, rows, key, landing):
    """Write ``rows`` into ``landing`` in two halves (by a hash of ``key``)
    of three files each; yield after each half is in place."""
    half = F.pmod(F.xxhash64(key), F.lit(2))
    for h in (0, 1):
        rows.where(half == h).repartition(3).write.mode("append").parquet(landing)
        yield h


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_website_counts_resume(spark, folder):
    run = tempfile.mkdtemp(prefix="stream-counts-")
    landing, out = f"{run}/landing", f"{run}/out"
    links = spark.read.parquet(table_path(folder, "external_links"))
    for _ in _land(spark, links, "link", landing):
        got = SJ.streaming_website_counts(spark, folder, out_dir=out, source=landing, max_files_per_trigger=1)
    want = website_link_counts(links, "link")
    assert rows_of(got) == rows_of(want)
    # Every link row arrived in some batch; a rerun with nothing new changes nothing.
    again = SJ.streaming_website_counts(spark, folder, out_dir=out, source=landing)
    assert rows_of(again) == rows_of(want)


def test_crawl_day_counts_resume(spark, folder):
    run = tempfile.mkdtemp(prefix="stream-days-")
    landing, out = f"{run}/landing", f"{run}/out"
    t = Tables(spark, folder)
    index = t.capture_index
    for _ in _land(spark, index, "seq", landing):
        got = SJ.streaming_crawl_day_counts(spark, folder, out_dir=out, source=landing, max_files_per_trigger=1)
    counts, late, bad = SJ.crawl_day_batch(index, t.crawl_catalog)
    assert rows_of(got) == rows_of(counts)
    assert rows_of(SJ.committed_side_table(spark, out, "late")) == rows_of(late)
    assert rows_of(SJ.committed_side_table(spark, out, "quarantine")) == rows_of(bad)
    assert got.where(F.col("n_captures") <= 0).count() == 0


def test_crawl_day_counts_brute_force(spark, folder):
    """Day counts equal a count over the parsed rows done one by one."""
    t = Tables(spark, folder)
    counts, _, _ = SJ.crawl_day_batch(t.capture_index, t.crawl_catalog)
    parsed = C.index_rows(capture_index_scan(t.capture_index)).where("ok")
    rows = parsed.select("crawl_id", F.unix_micros("capture_time").alias("t")).collect()
    started = {r.crawl_id: r.s for r in t.crawl_catalog.select("crawl_id", F.unix_micros("started").alias("s")).collect()}
    want: dict = {}
    for r in rows:
        if r.t is None or r.crawl_id not in started or r.t < started[r.crawl_id]:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.t // 86_400_000_000)
        want[(r.crawl_id, day)] = want.get((r.crawl_id, day), 0) + 1
    assert want
    assert {(r.crawl_id, r.day): r.n_captures for r in counts.collect()} == want


def test_extract_append_resume(spark, folder):
    run = tempfile.mkdtemp(prefix="stream-extract-")
    landing, out = f"{run}/landing", f"{run}/out"
    t = Tables(spark, folder)
    index = t.capture_index
    for _ in _land(spark, index, "seq", landing):
        got = SJ.streaming_extract_append(
            spark, folder, table_dir=f"{run}/table", out_dir=out, source=landing, max_files_per_trigger=1
        )
    locators = C.capture_locators(capture_index_scan(index))
    captures = C.capture_domain_filter(locators, "com")
    want = X.link_rows(X.record_links(X.fetch_and_decode(captures, t.warc_members))).select("link")
    assert got.count() > 0
    assert rows_of(got) == rows_of(want)
    # The link table keeps its stored rows next to the appended ones.
    stored = LinkTable(spark, f"{run}/table").batch("base")
    assert rows_of(stored) == rows_of(t.external_links.where(F.col("link").isNotNull()))
