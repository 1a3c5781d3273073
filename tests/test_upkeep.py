"""Upkeep of the link table and its reports, against plain Python over the stored tables."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest

from linkstats.plans import jobs, upkeep
from linkstats.plans.common import tables
from linkstats.sources import link_table
from linkstats.sources.link_table import LinkTable


@pytest.fixture(scope="module")
def batches(spark, sf_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return [tuple(r) for r in tables(spark, sf_dir).link_batches.collect()]


def test_repair_keeps_the_last_attempt_whole(spark, sf_dir, batches, tmp_path):
    last = {}
    for batch, attempt, *_ in batches:
        last[batch] = max(attempt, last.get(batch, 0))
    kept = [tuple(r) for r in upkeep.retried_append_repair(spark, sf_dir, str(tmp_path / "out")).collect()]
    assert Counter(kept) == Counter(r for r in batches if r[1] == last[r[0]])
    side = spark.read.parquet(str(tmp_path / "out" / "part=removed")).collect()
    assert Counter(kept) + Counter(tuple(r) for r in side) == Counter(batches)


def test_history_counts_all_links_up_to_each_day(spark, sf_dir, batches, tmp_path):
    folder = str(tmp_path / "history")
    got = {}
    for r in upkeep.website_report_history(spark, sf_dir, folder).collect():
        got.setdefault(r.snapshot_date, []).append((r.rank, r.website, r.n_links))
    days = sorted({r[3].date() for r in batches})
    assert sorted(got) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        sites = Counter((re.findall(r"https?://([^/]+)", r[4]) or [""])[0] for r in batches if r[3].date() <= day)
        want = sorted(sites.items(), key=lambda x: (-x[1], x[0]))
        assert sorted(got[day]) == [(i + 1, w, n) for i, (w, n) in enumerate(want)]

    untouched = {p.name for p in Path(folder, f"snapshot_date={days[0]}").glob("*.parquet")}
    again = upkeep.website_report_history(spark, sf_dir, folder, days=[str(days[-1])])
    assert again.count() == sum(map(len, got.values()))
    assert {p.name for p in Path(folder, f"snapshot_date={days[0]}").glob("*.parquet")} == untouched


def test_worklist_names_what_the_report_lacks(spark, sf_dir):
    as_of = "2026-07-01 00:00:00"
    got = {(r.website, r.lookup): r.n_links for r in upkeep.lookup_worklist(spark, sf_dir, as_of).collect()}
    links, missing = Counter(), set()
    for r in jobs.analyze_job(spark, sf_dir, as_of=as_of).collect():
        site = r.website.lower()
        if site and not any(c.isspace() or c in ":@?#[]" for c in site):
            links[site] += r.n_links
            missing |= {(site, c) for c in ("country", "age") if r[c] is None}
    assert {k: n for k, n in got.items() if k[1] != "category"} == {k: links[k[0]] for k in missing}
    assert all(n == links[site] for (site, _), n in got.items())


def test_compaction_replaces_all_files_at_once(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path / "links"))
    for i in range(6):  # links made up for the test
        table.append(spark.createDataFrame([(f"http://s{i}.test/{k}",) for k in range(50)] * 2, "link string"), f"b{i}")
    before = Counter(r.link for r in table.scan().collect())
    after = table.compact()
    assert Counter(r.link for r in after.collect()) == before
    assert len(after.inputFiles()) == 1
    assert {f"b{i}" for i in range(6)} <= set(table.committed())
    table.append(spark.createDataFrame([("http://late.test/",)], "link string"))
    assert table.scan().count() == sum(before.values()) + 1


def test_compaction_makes_files_of_about_the_target_size(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path / "links"))
    rows = spark.range(200_000).selectExpr("concat('http://', sha2(cast(id as string), 256), '.test/') as link")
    table.append(rows.repartition(40))
    target = 2 << 20
    files = [Path(f.removeprefix("file:").replace("//", "")) for f in table.compact(target).inputFiles()]
    assert len(files) > 2
    assert sum(f.stat().st_size < target / 4 for f in files) <= 1


def test_compaction_reads_many_small_files_in_one_task(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path / "links"))
    table.append(spark.range(2_000).selectExpr("concat('http://', id, '.test/') as link").repartition(60))
    part_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    spark.sparkContext.setJobGroup("compaction", "")
    try:
        after = table.compact()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("compaction")]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 30
    assert after.distinct().count() == after.count() == 2_000


def test_compaction_keeps_all_columns_of_small_and_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(link_table, "SMALL_FILE_BYTES", 10_000)
    root = str(tmp_path / "links")
    rows = spark.range(3_000).selectExpr(
        "concat('http://', sha2(cast(id as string), 256), '.test/') as link",
        "if(id % 3 = 0, null, timestamp_micros(id * 1000003)) as at",
        "cast(id as int) as pos",
    )
    table = LinkTable(spark, root, rows.schema)
    rows.where("pos < 100").repartition(5).write.parquet(f"{root}/data/small")
    rows.where("pos >= 100").coalesce(1).write.parquet(f"{root}/data/large")
    rows.limit(7).write.parquet(str(tmp_path / "elsewhere"))
    table.commit("a", [f"{root}/data/small", f"{root}/data/large"])
    table.commit("b", [str(tmp_path / "elsewhere")])
    want = Counter(map(tuple, table.scan().collect()))
    assert want.total() == 3_007
    assert Counter(map(tuple, table.compact().collect())) == want
    monkeypatch.setattr(link_table, "SMALL_FILE_BYTES", 1 << 30)
    assert Counter(map(tuple, table.compact().collect())) == want
