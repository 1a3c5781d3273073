"""Capture selection: index lines to archive locators of the chosen pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.functions.dates import utc_timestamp_14
from linkstats.functions.index_lines import with_parsed_line
from linkstats.sources.catalog import capture_index_scan, recent_crawls

LOCATOR_COLUMNS = ["crawl_id", "seq", "url", "filename", "offset", "length"]
LIMIT_PARTS = 256


def capture_locators(scanned: DataFrame) -> DataFrame:
    """Parse each trimmed index line into its archive locator.

    Columns: crawl_id, seq, url, filename, offset, length, range_start,
    range_end (inclusive), ok, error. Offsets are BIGINT throughout, so
    values above 2^31 survive exactly.
    """
    return with_parsed_line(scanned.select("crawl_id", "seq", "line")).select(
        "crawl_id",
        "seq",
        *[F.col(f"_p.{c}").alias(c) for c in ("url", "filename", "offset", "length", "range_start", "range_end", "ok", "error")],
    )


def index_rows(scanned: DataFrame) -> DataFrame:
    """Parsed index lines with every field jobs use: locator columns, ok,
    error, the raw line, capture_time (UTC), status, mime and the first
    detected language."""
    parsed = with_parsed_line(scanned.select("crawl_id", "seq", "line"))
    lang = F.trim(F.split(F.col("_p.languages"), ",", 2).getItem(0))
    return parsed.select(
        "crawl_id",
        "seq",
        "line",
        *[F.col(f"_p.{c}").alias(c) for c in ("url", "filename", "offset", "length", "range_start", "range_end", "ok", "error")],
        utc_timestamp_14(F.col("_p.timestamp")).alias("capture_time"),
        F.col("_p.status").alias("status"),
        F.col("_p.mime").alias("mime"),
        F.when(F.length(lang) > 0, lang).alias("language"),
    )


def capture_domain_filter(locators: DataFrame, domain: str = "com") -> DataFrame:
    """Ok locators whose page host equals ``domain`` or lies under it."""
    host = urls.page_host(F.col("url"))
    kept = locators.where(F.col("ok") & F.coalesce(urls.under_domain(host, domain), F.lit(False)))
    return kept.select(*LOCATOR_COLUMNS)


def captures_per_crawl_limit(captures: DataFrame, limit: int | None = None, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Keep at most ``limit`` captures per crawl, lowest ``order_by`` first.

    ``None`` and 0 mean no cap. Each crawl is dealt into ``LIMIT_PARTS``
    parts that are cut to ``limit`` rows first, so no task sorts a whole crawl.
    """
    if limit is None or limit == 0:
        return captures
    if limit < 0:
        raise ValueError("limit must be >= 0")
    kept = captures.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(LIMIT_PARTS)))
    for group in (["crawl_id", "_part"], ["crawl_id"]):
        w = Window.partitionBy(*group).orderBy(*order_by)
        kept = kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")
    return kept.drop("_part")


def crawl_union(scanned: DataFrame, crawls: DataFrame) -> DataFrame:
    """Index rows of the chosen crawls, as a bag (UNION ALL of the crawls).

    ``crawls`` is small (the chosen crawl ids); the semi join keeps every
    index row of those crawls, repeats included.
    """
    return scanned.join(F.broadcast(crawls.select("crawl_id").distinct()), "crawl_id", "left_semi")


def select_captures(
    catalog: DataFrame,
    index: DataFrame,
    n_crawls: int = 3,
    domain: str = "com",
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Captures of the ``n_crawls`` newest crawls whose page is under
    ``domain``, capped per crawl; and the chosen crawls' unusable index
    lines (crawl_id, seq, line, reason)."""
    crawls = recent_crawls(catalog, n_crawls)
    scanned = crawl_union(capture_index_scan(index), crawls)
    parsed = with_parsed_line(scanned.select("crawl_id", "seq", "line"))
    bad = parsed.where(~F.col("_p.ok")).select("crawl_id", "seq", "line", F.col("_p.error").alias("reason"))
    locators = parsed.select(
        "crawl_id",
        "seq",
        *[F.col(f"_p.{c}").alias(c) for c in ("url", "filename", "offset", "length", "range_start", "range_end", "ok", "error")],
    )
    captures = captures_per_crawl_limit(capture_domain_filter(locators, domain), limit)
    return captures, bad
