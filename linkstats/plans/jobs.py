"""The extraction and analysis jobs, alone, chained, resumable and
incremental."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import captures as C
from linkstats.operators import extraction as X
from linkstats.operators import websites as W
from linkstats.operators.read_plan import equal_units
from linkstats.plans.common import DEFAULT_STEPS, out_folder, tables
from linkstats.plans.enrichment import enrich_with
from linkstats.sources.link_table import LinkTable, path_exists
from linkstats.sources.sinks import check_format, website_parquet_sink
from linkstats.sources.tables import table_path


# --- extraction ------------------------------------------------------------

def _selected(spark, data_dir, n_crawls, domain, limit):
    t = tables(spark, data_dir)
    return C.select_captures(t.crawl_catalog, t.capture_index, n_crawls, domain, limit)


def _record_links(spark, data_dir, captures):
    members = tables(spark, data_dir).warc_members
    return X.record_links(X.fetch_and_decode(captures, members))


def _stage_extraction(spark, data_dir, out, n_crawls, domain, limit, report=None) -> DataFrame:
    """Run fetch and decode once and write the per-record result (external
    link arrays and errors, no HTML) plus the quarantine and per-capture
    error tables under ``out``. Returns the staged per-record table. The
    totals for ``report`` are taken while the error table is written."""
    captures, bad = _selected(spark, data_dir, n_crawls, domain, limit)
    _record_links(spark, data_dir, captures).write.mode("overwrite").parquet(f"{out}/records")
    staged = spark.read.parquet(f"{out}/records")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    stats = X.capture_stats(staged).withColumn("usable", F.lit(True))
    stats = stats.unionByName(X.unusable_lines(bad).withColumn("usable", F.lit(False)))
    if report is not None:
        failed = F.col("usable") & F.col("error").isNotNull()
        totals = {"captures": F.count_if("usable"), "failed": F.count_if(failed), "unusable_lines": F.count_if(~F.col("usable")), "links": F.sum("n_external")}
        stats = stats.observe(report, *(total.alias(name) for name, total in totals.items()))
    stats = stats.drop("usable")
    stats.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out}/capture_errors")
    return staged


def link_provenance_extract(
    spark: SparkSession, data_dir: str, n_crawls: int = 3, domain: str = "com", limit: int | None = None
) -> DataFrame:
    """Every external link occurrence of the selected captures with where it
    came from: crawl_id, seq, filename, offset, rec_no, page_url, pos, link."""
    captures, _ = _selected(spark, data_dir, n_crawls, domain, limit)
    return X.link_rows(_record_links(spark, data_dir, captures))


def capture_link_stats(
    spark: SparkSession, data_dir: str, n_crawls: int = 3, domain: str = "com", limit: int | None = None
) -> DataFrame:
    """Per selected capture (and per unusable index line of the chosen
    crawls): external links found for one copy, and the error if any."""
    captures, bad = _selected(spark, data_dir, n_crawls, domain, limit)
    return X.capture_stats(_record_links(spark, data_dir, captures), bad)


def extract_job(
    spark: SparkSession,
    data_dir: str,
    n_crawls: int = 3,
    domain: str = "com",
    limit: int | None = None,
    table_dir: str | None = None,
    out_dir: str | None = None,
    report: Observation | None = None,
) -> DataFrame:
    """Newest crawls' captured pages under ``domain`` to external link rows,
    appended to the link table; returns the appended rows.

    The link table at ``table_dir`` is created when missing, starting with
    the stored link table's rows. Unusable index lines go to
    ``<out>/quarantine``, failed captures to ``<out>/capture_errors``. A
    ``report`` then has the numbers of captures, failed ones, unusable lines
    and links (of one copy of each capture); they take no job of their own.
    """
    out = out_folder(spark, out_dir, "extract")
    table = LinkTable(spark, out_folder(spark, table_dir, "link-table"))
    table.create(table_path(data_dir, "external_links"))
    staged = _stage_extraction(spark, data_dir, out, n_crawls, domain, limit, report)
    return table.batch(table.append(X.link_rows(staged).select("link")))


def _run_key(n_crawls, domain, limit) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", f"resume-{n_crawls}-{domain}-{limit or 0}")


def _unit_starts(captures: DataFrame, n_units: int) -> list[str]:
    """Where work units start, as 'offset filename' in file order. Units have about equal bytes to read."""
    ranges = captures.select("filename", "offset", "length").distinct()
    units = equal_units(ranges, ["filename", "offset", "length"], "length", n_units)
    starts = units.groupBy("unit").agg(F.min(F.struct("filename", "offset")).alias("start")).orderBy("unit").collect()
    return [f"{r.start.offset} {r.start.filename}" for r in starts[1:]]


def _in_unit(low: str | None, high: str | None) -> tuple[Column, Column]:
    """Whether a capture is in a unit, and whether an archive file has any of it."""
    capture = file = F.lit(True)
    place, name = F.struct("filename", "offset"), F.col("filename")
    if low is not None:
        offset, of = low.split(" ", 1)
        capture, file = capture & (place >= F.struct(F.lit(of), F.lit(int(offset)).cast("bigint"))), file & (name >= of)
    if high is not None:
        offset, of = high.split(" ", 1)
        capture, file = capture & (place < F.struct(F.lit(of), F.lit(int(offset)).cast("bigint"))), file & (name <= of)
    return capture, file


def extract_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    n_crawls: int = 3,
    domain: str = "com",
    limit: int | None = None,
    table_dir: str | None = None,
    n_units: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Extraction that can be stopped at any point and started again with
    the same parameters; the link table ends as if it had run once.

    Captures are cut into up to ``n_units`` units of about equal bytes, each a
    range of places in the archive files; the scan of the archive members can
    skip the other files. The first run records where units start in the
    table's log and later runs reuse that, whatever ``n_units`` they are given. Each unit is one batch of the link table, so
    its append is all-or-nothing; later runs skip committed units, and a run
    after completion appends nothing. ``stop_after`` ends the run after that
    many commits. Returns the whole link table.
    """
    table = LinkTable(spark, out_folder(spark, table_dir, "link-table"))
    table.create(table_path(data_dir, "external_links"))
    key = _run_key(n_crawls, domain, limit)
    captures, _ = _selected(spark, data_dir, n_crawls, domain, limit)
    done = table.committed()
    if f"{key}-plan" not in done:
        table.commit(f"{key}-plan", [], _unit_starts(captures, n_units))
        done = table.committed()
    bounds = [None, *done[f"{key}-plan"].notes, None]
    members = tables(spark, data_dir).warc_members
    todo = [i for i in range(len(bounds) - 1) if f"{key}-{i:05d}" not in done]
    for i in todo[:stop_after]:
        own, files = _in_unit(bounds[i], bounds[i + 1])
        rows = X.link_rows(X.record_links(X.fetch_and_decode(captures.where(own), members.where(files))))
        table.append(rows.select("link"), f"{key}-{i:05d}")
    return table.scan()


# --- analysis --------------------------------------------------------------

def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(*W.ranking_order())


def _report(spark, data_dir, links: DataFrame, steps, as_of) -> DataFrame:
    counts = W.website_link_counts(links, "link")
    return enrich_with(spark, data_dir, counts, steps, as_of)


def analyze_job(
    spark: SparkSession,
    data_dir: str,
    steps=DEFAULT_STEPS,
    as_of=None,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Link table to the ranked, enriched website report, written as Parquet
    (replacing earlier output); returns the rows read back, ranked.

    Links are counted before enrichment, so each lookup runs once per
    website. Any format but 'parquet' is rejected before anything is read
    or written.
    """
    check_format(fmt)
    target = out_folder(spark, output, "website-report")
    report = _report(spark, data_dir, tables(spark, data_dir).external_links, steps, as_of)
    return _ordered(website_parquet_sink(_ordered(report), target, fmt))


def crawl_to_report(
    spark: SparkSession,
    data_dir: str,
    n_crawls: int = 3,
    domain: str = "com",
    limit: int | None = None,
    steps=DEFAULT_STEPS,
    as_of=None,
    output: str | None = None,
    fmt: str = "parquet",
    staging_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Newest crawls' pages straight to the ranked, enriched website report,
    without reading or writing the link table.

    Unusable index lines and failed captures are written under ``out_dir``
    as in ``extract_job``; with ``staging_dir`` the extracted links are also
    kept there as a link table.
    """
    check_format(fmt)
    out = out_folder(spark, out_dir, "crawl-report")
    target = output.rstrip("/") if output else f"{out}/report"
    staged = _stage_extraction(spark, data_dir, out, n_crawls, domain, limit)
    links = X.link_rows(staged).select("link")
    if staging_dir:
        LinkTable(spark, staging_dir).append(links)
    report = _report(spark, data_dir, links, steps, as_of)
    return _ordered(website_parquet_sink(_ordered(report), target, fmt))


# --- incremental report ----------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            base = f"{root}/{name}"
            if path_exists(spark, f"{base}/report/_SUCCESS") and path_exists(spark, f"{base}/batches/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def incremental_report_merge(
    spark: SparkSession,
    data_dir: str,
    batch_id: str = "extract-defaults",
    report_dir: str | None = None,
    steps=DEFAULT_STEPS,
    as_of=None,
    n_crawls: int = 3,
    domain: str = "com",
    limit: int | None = None,
) -> DataFrame:
    """Upsert one extraction batch into a website report: add the batch's
    counts to websites already present and insert new websites with their
    enrichment; existing enrichment stays.

    The report lives in versions ``<report_dir>/v=N`` holding the report and
    the ids of every batch merged so far; a version counts once both are
    committed, so a stop mid-merge leaves the previous version current. A
    batch id already merged changes nothing. Without a report, the first
    version is the analysis of the stored link table.
    """
    root = out_folder(spark, report_dir, "website-report-merge")
    versions = _versions(spark, root)
    if not versions:
        first = _report(spark, data_dir, tables(spark, data_dir).external_links, steps, as_of)
        first.write.mode("overwrite").parquet(f"{root}/v=000001/report")
        spark.createDataFrame([], "batch_id string").write.mode("overwrite").parquet(f"{root}/v=000001/batches")
        versions = [1]
    cur = versions[-1]
    current = spark.read.parquet(f"{root}/v={cur:06d}/report")
    merged = spark.read.parquet(f"{root}/v={cur:06d}/batches")
    if merged.where(F.col("batch_id") == batch_id).limit(1).count() == 0:
        captures, _ = _selected(spark, data_dir, n_crawls, domain, limit)
        batch = X.link_rows(_record_links(spark, data_dir, captures)).select("link")
        add = W.website_link_counts(batch, "link").withColumnRenamed("n_links", "_add")
        updated = current.join(add, "website", "left").withColumn(
            "n_links", F.col("n_links") + F.coalesce(F.col("_add"), F.lit(0))
        ).drop("_add")
        new = add.join(current.select("website"), "website", "left_anti").withColumnRenamed("_add", "n_links")
        new = enrich_with(spark, data_dir, new, [c for c in current.columns if c not in ("website", "n_links")], as_of)
        nxt = cur + 1
        updated.unionByName(new).write.mode("overwrite").parquet(f"{root}/v={nxt:06d}/report")
        merged.unionByName(spark.createDataFrame([(batch_id,)], "batch_id string")).write.mode(
            "overwrite"
        ).parquet(f"{root}/v={nxt:06d}/batches")
        cur = nxt
    return _ordered(spark.read.parquet(f"{root}/v={cur:06d}/report"))
