"""Streaming jobs: running link counts, capture counts per crawl day, and
continuous link extraction into the link table.

Each job takes the folder (or Parquet file) it watches and an output
folder; the output folder holds the stream checkpoint and the committed
results, so calling the job again with the same folders resumes it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import captures as C
from linkstats.operators import extraction as X
from linkstats.operators.websites import website_link_counts
from linkstats.plans.common import out_folder, tables
from linkstats.sources.catalog import capture_index_scan
from linkstats.sources.link_table import LinkTable
from linkstats.sources.tables import table_path
from linkstats.streaming.runs import commit_batch, read_committed, read_stream, run_available


def _utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# --- running link counts per website ---------------------------------------

def website_counts_stream(links: DataFrame, out: str) -> None:
    """Run the stateful count of ``links`` (a stream with column ``link``)
    until the input present now is consumed.

    The per-website count lives in the state store under
    ``<out>/checkpoint``. Each micro-batch emits only the websites whose
    count changed (update mode), with their new running total, and commits
    them as one partition of ``<out>/updates``.
    """
    counts = website_link_counts(links, "link")
    updates = f"{out}/updates"

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, updates, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(commit)
    run_available(writer, f"{out}/checkpoint")


def running_website_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed total per website: website, n_links."""
    updates = read_committed(spark, f"{out}/updates", "website string, n_links bigint")
    return updates.groupBy("website").agg(
        F.max_by("n_links", "batch_id").cast("bigint").alias("n_links")
    )


def streaming_website_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep running link counts per website while link rows arrive.

    ``source`` is the folder new link files land in (default: the stored
    link table). Returns the counts after all present rows are consumed.
    """
    out = out_folder(spark, out_dir, "stream-website-counts")
    path = source or table_path(data_dir, "external_links")
    website_counts_stream(read_stream(spark, path, "external_links", max_files_per_trigger), out)
    return running_website_counts(spark, out)


# --- captures per crawl and UTC day ----------------------------------------

def crawl_day_batch(batch: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One batch of raw index rows to (counts per crawl_id and day, late
    captures, unusable lines).

    Lines that do not parse are unusable; usable rows without a capture time
    or with a crawl missing from the catalog are dropped; a capture before
    its crawl's start is late and set aside, not counted. The catalog is a
    fixed, small table of crawls and is broadcast.
    """
    rows = C.index_rows(capture_index_scan(batch))
    bad = rows.where(~F.col("ok")).select("crawl_id", "seq", "line", F.col("error").alias("reason"))
    cat = F.broadcast(catalog.select("crawl_id", "started").dropDuplicates(["crawl_id"]))
    usable = rows.where(F.col("ok") & F.col("capture_time").isNotNull()).join(cat, "crawl_id")
    is_late = F.col("capture_time") < F.col("started")
    late = usable.where(is_late).select("crawl_id", "seq", "url", "capture_time", "started")
    counts = (
        usable.where(~is_late)
        .groupBy("crawl_id", _utc_day(F.col("capture_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_captures"))
    )
    return counts, late, bad


def crawl_day_stream(index: DataFrame, catalog: DataFrame, out: str) -> None:
    """Run the per-day capture count over a stream of raw index rows until
    the input present now is consumed.

    Each micro-batch commits its partial counts to ``<out>/partials``, its
    late captures to ``<out>/late`` and its unusable lines to
    ``<out>/quarantine``, each as the batch's own partition.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts, late, bad = crawl_day_batch(batch, catalog)
            commit_batch(late, f"{out}/late", batch_id)
            commit_batch(bad, f"{out}/quarantine", batch_id)
            commit_batch(counts, f"{out}/partials", batch_id)
        finally:
            batch.unpersist()

    run_available(index.writeStream.foreachBatch(commit), f"{out}/checkpoint")


QUARANTINE_SCHEMA = "crawl_id string, seq bigint, line string, reason string"
LATE_SCHEMA = "crawl_id string, seq bigint, url string, capture_time timestamp, started timestamp"


def committed_side_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The committed rows of side table ``name`` ('late', 'quarantine')."""
    schema = {"late": LATE_SCHEMA, "quarantine": QUARANTINE_SCHEMA}[name]
    return read_committed(spark, f"{out}/{name}", schema).drop("batch_id")


def crawl_day_counts(spark: SparkSession, out: str) -> DataFrame:
    """Totals of the committed partial counts: crawl_id, day, n_captures."""
    partials = read_committed(spark, f"{out}/partials", "crawl_id string, day date, n_captures bigint")
    return partials.groupBy("crawl_id", "day").agg(F.sum("n_captures").cast("bigint").alias("n_captures"))


def streaming_crawl_day_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count captures per crawl and UTC day while index lines stream in,
    setting late captures and unusable lines aside."""
    out = out_folder(spark, out_dir, "stream-crawl-days")
    path = source or table_path(data_dir, "capture_index")
    index = read_stream(spark, path, "capture_index", max_files_per_trigger)
    crawl_day_stream(index, tables(spark, data_dir).crawl_catalog, out)
    return crawl_day_counts(spark, out)


# --- continuous extraction -------------------------------------------------

def extract_batch(batch: DataFrame, members: DataFrame, domain: str = "com"):
    """One batch of raw index rows to (external link rows, per-capture
    errors, unusable lines). Every usable line under ``domain`` is a
    capture; repeated rows give repeated links."""
    rows = C.index_rows(capture_index_scan(batch))
    bad = rows.where(~F.col("ok")).select("crawl_id", "seq", "line", F.col("error").alias("reason"))
    locators = rows.drop("line", "capture_time", "status", "mime", "language")
    captures = C.capture_domain_filter(locators, domain)
    rec = X.record_links(X.fetch_and_decode(captures, members))
    rec = rec.persist()
    links = X.link_rows(rec)
    errors = X.capture_stats(rec).where(F.col("error").isNotNull())
    return links, errors, bad, rec


def _stream_prefix(out: str) -> str:
    return f"stream-{hashlib.sha256(out.encode()).hexdigest()[:12]}-"


def extract_stream(index: DataFrame, members: DataFrame, table: LinkTable, out: str, domain: str = "com") -> None:
    """Extract the external links of a stream of raw index rows into the
    link table until the input present now is consumed.

    Each micro-batch is appended to the link table under an id made of the
    stream's output folder and the batch's number, all or nothing; a replay
    replaces it. Per-capture errors go to
    ``<out>/capture_errors``, unusable lines to ``<out>/quarantine``.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rec = None
        try:
            links, errors, bad, rec = extract_batch(batch, members, domain)
            commit_batch(bad, f"{out}/quarantine", batch_id)
            commit_batch(errors, f"{out}/capture_errors", batch_id)
            table.append(links.select("link"), f"{_stream_prefix(out)}{batch_id:08d}")
        finally:
            if rec is not None:
                rec.unpersist()
            batch.unpersist()

    run_available(index.writeStream.foreachBatch(commit), f"{out}/checkpoint")


def stream_appended(table: LinkTable, out: str) -> DataFrame:
    """The link rows that the stream with output folder ``out`` appended to ``table``."""
    return table.scan(_stream_prefix(out))


def streaming_extract_append(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    out_dir: str | None = None,
    source: str | None = None,
    domain: str = "com",
    max_files_per_trigger: int | None = 100,
) -> DataFrame:
    """Extract external links continuously as index lines arrive, appending
    to the link table (created from the stored link table when missing).

    Returns the rows the stream appended, one per external link occurrence.
    """
    out = out_folder(spark, out_dir, "stream-extract")
    table = LinkTable(spark, table_dir.rstrip("/") if table_dir else f"{out}/link-table")
    table.create(table_path(data_dir, "external_links"))
    path = source or table_path(data_dir, "capture_index")
    index = read_stream(spark, path, "capture_index", max_files_per_trigger)
    extract_stream(index, tables(spark, data_dir).warc_members, table, out, domain)
    return stream_appended(table, out)
