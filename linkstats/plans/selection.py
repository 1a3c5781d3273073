"""Crawl and capture selection over the catalog and capture index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import captures as ops
from linkstats.operators import read_plan
from linkstats.operators.read_plan import MAX_BYTES, MAX_GAP
from linkstats.plans.common import out_folder, tables
from linkstats.sources import catalog as cat
from linkstats.sources.sorted_index import BLOCK_ROWS, build_sorted_index


def crawl_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl with its recency position (0 = newest)."""
    return cat.crawl_catalog_scan(tables(spark, data_dir).crawl_catalog)


def recent_crawls(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest crawls; a negative ``n`` is rejected."""
    return cat.recent_crawls(tables(spark, data_dir).crawl_catalog, n)


def capture_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index lines trimmed of white space, empty lines dropped."""
    return cat.capture_index_scan(tables(spark, data_dir).capture_index)


def capture_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty index line parsed into its archive locator, with ok
    and the reason when it cannot be used."""
    return ops.capture_locators(capture_index_scan(spark, data_dir))


def capture_domain_filter(spark: SparkSession, data_dir: str, domain: str = "com") -> DataFrame:
    """Usable captures whose page host lies under ``domain``."""
    return ops.capture_domain_filter(capture_locators(spark, data_dir), domain)


def captures_per_crawl_limit(spark: SparkSession, data_dir: str, limit: int | None = 5, domain: str = "com") -> DataFrame:
    """Captures under ``domain``, at most ``limit`` per crawl by lowest seq."""
    return ops.captures_per_crawl_limit(capture_domain_filter(spark, data_dir, domain), limit)


def crawl_union(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Index lines of the ``n`` newest crawls, as a bag."""
    t = tables(spark, data_dir)
    return ops.crawl_union(cat.capture_index_scan(t.capture_index), cat.recent_crawls(t.crawl_catalog, n))


def capture_index_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load index lines into a typed index table partitioned by crawl_id,
    with unusable lines written to a quarantine table with their reason.

    Writes ``<out>/index`` and ``<out>/quarantine``; returns the index table
    read back.
    """
    out = out_folder(spark, out_dir, "capture-index")
    rows = ops.index_rows(capture_index_scan(spark, data_dir))
    good = rows.where("ok").select(
        "crawl_id", "seq", "url", "filename", "offset", "length", "capture_time", "status", "mime"
    )
    bad = rows.where(~F.col("ok")).select("crawl_id", "seq", "line", F.col("error").alias("reason"))
    good.write.mode("overwrite").partitionBy("crawl_id").parquet(f"{out}/index")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/index").select(
        "crawl_id", "seq", "url", "filename", "offset", "length", "capture_time", "status", "mime"
    )


def sorted_index_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Store the usable index lines sorted by reversed host name, in blocks with a
    directory, for ``sorted_index.domain_captures`` to look domains up; returns
    the stored index."""
    return build_sorted_index(typed_index(spark, data_dir), out_folder(spark, out_dir, "sorted-index"), block_rows)


def archive_read_plan(
    spark: SparkSession, data_dir: str, n_crawls: int = 3, domain: str = "com", limit: int | None = None,
    max_gap: int = MAX_GAP, max_bytes: int = MAX_BYTES, n_units: int = 8,
) -> DataFrame:
    """The archive reads of an extraction's captures: neighbours joined into one
    read, and reads dealt into units of about equal bytes."""
    t = tables(spark, data_dir)
    captures, _ = ops.select_captures(t.crawl_catalog, t.capture_index, n_crawls, domain, limit)
    captures = captures.select("crawl_id", "seq", "filename", "offset", "length")
    return read_plan.archive_read_plan(captures, max_gap, max_bytes, n_units)


def typed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable index rows with capture_time, status, mime and language
    (lazily, without writing)."""
    return ops.index_rows(capture_index_scan(spark, data_dir)).where("ok")
