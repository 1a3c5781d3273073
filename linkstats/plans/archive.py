"""Archive reads and page-level link extraction over warc_members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import links as L
from linkstats.operators import pages as P
from linkstats.plans.common import out_folder, tables
from linkstats.plans.selection import capture_locators
from linkstats.sources import archives as A


def archive_range_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable locator's byte range read from the stored members
    (status 206 with content) or the reason it could not be (status 416)."""
    loc = capture_locators(spark, data_dir).where("ok").select("crawl_id", "seq", "filename", "offset", "length")
    return A.archive_range_fetch(loc, tables(spark, data_dir).warc_members)


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARC records of every readable range, stopping at damaged records."""
    rec = P.warc_records(archive_range_fetch(spark, data_dir))
    return rec.select("crawl_id", "seq", "filename", "offset", "rec_no", "record_type", "url", "html", "error")


def response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response records of every readable range, as pages."""
    return P.response_pages(warc_records(spark, data_dir)).select(
        "crawl_id", "seq", "filename", "offset", "rec_no", "url", "html"
    )


def stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response member decoded on its own (lazily, without writing):
    filename, offset, url, http_status, html, body_bytes, text_bytes."""
    return P.member_pages(P.decoded_members(tables(spark, data_dir).warc_members))


def page_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every stored member into a page table, with undecodable
    members written to a quarantine table with the reason.

    Writes ``<out>/pages`` and ``<out>/quarantine``; returns the page table
    read back.
    """
    out = out_folder(spark, out_dir, "page-table")
    decoded = P.decoded_members(tables(spark, data_dir).warc_members)
    decoded.write.mode("overwrite").parquet(f"{out}/decoded")
    staged = spark.read.parquet(f"{out}/decoded")
    P.member_pages(staged).select("filename", "offset", "url", "http_status", "html").write.mode(
        "overwrite"
    ).parquet(f"{out}/pages")
    P.member_quarantine(staged).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/pages")


def _hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.href_extract(stored_pages(spark, data_dir).select("filename", "offset", "url", "html"))


def href_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every href value of every stored page, in order, duplicates kept."""
    return _hrefs(spark, data_dir).select("filename", "offset", "page_url", F.col("pos").cast("int"), "link")


def link_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every href of every stored page with both authorities and its scope."""
    return L.link_scope(_hrefs(spark, data_dir)).select(
        "filename", "offset", F.col("pos").cast("int"), "link", "page_authority", "link_authority", "scope"
    )


def page_external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external links of every stored page, text unchanged."""
    return L.page_external_links(L.link_scope(_hrefs(spark, data_dir))).select(
        "filename", "offset", F.col("pos").cast("int"), "link"
    )
