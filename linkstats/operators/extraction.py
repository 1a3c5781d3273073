"""From selected captures to external link occurrences and capture errors.

One pass fetches each distinct capture's range, decodes its records and
finds each response record's external links as an array; HTML never leaves
that stage. Link rows, per-capture statistics and reports derive from the
small per-record result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.operators.links import scope_of
from linkstats.sources.archives import archive_range_fetch, decode_content

CAPTURE_KEYS = ["crawl_id", "seq", "filename", "offset", "length"]


def fetch_and_decode(captures: DataFrame, members: DataFrame) -> DataFrame:
    """Records of each distinct capture row (with its ``copies`` count).

    Columns: crawl_id, seq, filename, offset, length, copies, status,
    fetch_error, rec_no, record_type, url, html, error. A capture whose range
    could not be read keeps one row with NULL record columns.
    """
    fetched = archive_range_fetch(captures.select(*CAPTURE_KEYS), members, keep_copies=True)
    fetched = fetched.withColumnRenamed("error", "fetch_error")
    return decode_content(fetched, keep_empty=True).drop("http_status", "body_bytes", "text_bytes")


def external_link_array(html, page_url):
    """Array of struct(pos, link) of the external links of one page."""
    hrefs = urls.href_values(html)
    page_auth = urls.authority(F.coalesce(page_url, F.lit("")))
    indexed = F.transform(hrefs, lambda x, i: F.struct(i.alias("pos"), x.alias("link")))
    return F.filter(indexed, lambda e: scope_of(page_auth, urls.authority(e["link"])) == "external")


def record_links(records: DataFrame) -> DataFrame:
    """Per record: capture keys, copies, rec_no, record_type, page_url, the
    external links (``ext``, array of struct(pos, link)) and ``error``.

    ``error`` is the fetch error, the decode error, or 'malformed page url'
    for a response whose target URI has a lone bracket in its authority.
    """
    is_page = F.col("record_type") == "response"
    bad_page = is_page & urls.has_lone_bracket(urls.authority(F.coalesce(F.col("url"), F.lit(""))))
    return records.select(
        *CAPTURE_KEYS,
        "copies",
        "rec_no",
        "record_type",
        F.col("url").alias("page_url"),
        F.when(is_page, external_link_array(F.col("html"), F.col("url")))
        .otherwise(F.array().cast("array<struct<pos:int,link:string>>"))
        .alias("ext"),
        F.coalesce(
            F.col("fetch_error"), F.col("error"), F.when(bad_page, F.lit("malformed page url"))
        ).alias("error"),
    )


def link_rows(rec_links: DataFrame, with_copies: bool = True) -> DataFrame:
    """One row per external link occurrence: crawl_id, seq, filename,
    offset, rec_no, page_url, pos, link. Repeated index rows give repeated
    rows unless ``with_copies`` is False."""
    rows = rec_links.where(F.size("ext") > 0).select(
        "crawl_id", "seq", "filename", "offset", "rec_no", "page_url", "copies", F.explode("ext").alias("e")
    )
    if with_copies:
        rows = rows.withColumn("_c", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(
        "crawl_id", "seq", "filename", "offset", "rec_no", "page_url",
        F.col("e.pos").cast("int").alias("pos"), F.col("e.link").alias("link"),
    )


def capture_stats(rec_links: DataFrame, bad_lines: DataFrame | None = None) -> DataFrame:
    """One row per (crawl_id, seq): n_external (for one copy of the row) and
    error (NULL when the capture was read, decoded and its page URL is
    usable). Unusable index lines, when given, get their parse reason."""
    stats = rec_links.groupBy("crawl_id", "seq").agg(
        F.sum(F.size("ext")).cast("bigint").alias("n_external"), F.max("error").alias("error")
    )
    if bad_lines is None:
        return stats
    return stats.unionByName(unusable_lines(bad_lines))


def unusable_lines(bad_lines: DataFrame) -> DataFrame:
    """Unusable index lines in the form of ``capture_stats``, with their parse reason."""
    return bad_lines.groupBy("crawl_id", "seq").agg(F.max("reason").alias("error")).select(
        "crawl_id", "seq", F.lit(0).cast("bigint").alias("n_external"), "error"
    )
