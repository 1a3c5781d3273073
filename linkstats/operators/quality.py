"""Checks of the input tables and of link forms that skew the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions import ipv4, urls
from linkstats.operators.enrich import latest_replies, reply_reason
from linkstats.sources.archives import range_coverage


def _copies(df: DataFrame) -> DataFrame:
    """Distinct rows with n_rows, NULLs grouping together."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_rows"))


def host_ip_table_check(host_ips: DataFrame) -> DataFrame:
    """Distinct host_ips rows with a problem: 'bad_ip', 'repeated', 'case'."""
    d = _copies(host_ips.select("host", "pos", "ip"))
    problem = (
        F.when(~ipv4.is_valid_ipv4("ip"), F.lit("bad_ip"))
        .when(F.col("n_rows") > 1, F.lit("repeated"))
        .when(F.col("host") != F.lower("host"), F.lit("case"))
    )
    return d.withColumn("problem", problem).where(F.col("problem").isNotNull())


def ip_network_table_check(ip_networks: DataFrame) -> DataFrame:
    """Distinct ip_networks rows with their first problem: 'bad_cidr',
    'host_bits', 'no_country', 'bad_country', 'country_case', 'repeated'."""
    d = _copies(ip_networks.select("cidr", "country"))
    addr = ipv4.cidr_address("cidr")
    plen = ipv4.cidr_prefix_length("cidr")
    trimmed = F.trim("country")
    problem = (
        F.when(addr.isNull(), F.lit("bad_cidr"))
        .when(ipv4.host_bits_set(addr, plen), F.lit("host_bits"))
        .when(F.col("country").isNull() | (trimmed == ""), F.lit("no_country"))
        .when(~trimmed.rlike(r"^[A-Za-z]{2}\z"), F.lit("bad_country"))
        .when(~F.col("country").rlike(r"^[A-Z]{2}\z"), F.lit("country_case"))
        .when(F.col("n_rows") > 1, F.lit("repeated"))
    )
    return d.withColumn("problem", problem).where(F.col("problem").isNotNull())


def registration_date_conflicts(registrations: DataFrame) -> DataFrame:
    """Domains whose first listed creation date is not their earliest."""
    r = registrations.where(F.col("created").isNotNull()).select(
        F.lower("domain").alias("domain"), "pos", "created"
    )
    g = r.groupBy("domain").agg(
        F.min(F.struct("pos", "created"))["created"].alias("first_created"),
        F.min("created").alias("earliest_created"),
        F.countDistinct("created").alias("n_dates"),
    )
    return g.where(F.col("first_created") != F.col("earliest_created"))


def category_reply_failures(site_categories: DataFrame) -> DataFrame:
    """Websites whose latest reply gives no category, with its status and
    the reason; a website appears only if all its tied latest replies fail."""
    latest = latest_replies(site_categories).withColumn(
        "reason", reply_reason(F.col("status"), F.col("body"))
    )
    g = latest.groupBy("site_key").agg(
        F.count("category").alias("_n_ok"),
        F.min(F.struct("status", "reason")).alias("_r"),
    )
    return g.where(F.col("_n_ok") == 0).select(
        F.col("site_key").alias("website"), F.col("_r.status").alias("status"), F.col("_r.reason").alias("reason")
    )


def embedded_url_links(links: DataFrame) -> DataFrame:
    """Links whose counted website comes from a URL embedded after the
    start, such as a redirect parameter."""
    w = urls.website(F.col("link"))
    t = F.regexp_replace(urls.strip_tab_cr_lf(F.col("link")), r"^[\x00-\x20]+", "")
    first = F.regexp_extract(t, r"(?s)^(.*?)https?://", 1)
    return links.select("link", urls.authority(F.col("link")).alias("own"), w.alias("website")).where(
        (F.col("website") != "") & (F.length(first) > 0)
    )


def unjoinable_websites(counts: DataFrame) -> DataFrame:
    """Counted websites whose key carries a port, user name, query or upper
    case, with the first reason that applies."""
    w = F.col("website")
    reason = (
        F.when(F.instr(w, ":") > 0, F.lit("port"))
        .when(F.instr(w, "@") > 0, F.lit("user"))
        .when(F.instr(w, "?") > 0, F.lit("query"))
        .when(F.lower(w) != w, F.lit("case"))
    )
    return counts.where(w != "").withColumn("reason", reason).where(F.col("reason").isNotNull())


def long_links(links: DataFrame, min_chars: int = 2048) -> DataFrame:
    """Distinct links of at least ``min_chars`` code points, with n_chars,
    n_rows and website."""
    long_ = links.where(F.char_length("link") >= min_chars)
    g = long_.groupBy("link").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select(
        "link", F.char_length("link").cast("int").alias("n_chars"), "n_rows", urls.website(F.col("link")).alias("website")
    )


def link_form_profile(links: DataFrame) -> DataFrame:
    """Link rows per scheme form, and how many of them get no website."""
    s = links.select(urls.link_scheme(F.col("link")).alias("scheme"), urls.website(F.col("link")).alias("w"))
    return s.groupBy("scheme").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_if(F.col("w") == "").alias("n_no_website")
    )


def late_captures(index_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Captures timed outside their crawl's window (or of unknown crawls)."""
    c = catalog.select("crawl_id", "started", "ended")
    j = index_rows.where(F.col("capture_time").isNotNull()).join(c, "crawl_id", "left")
    t = F.col("capture_time")
    early = t < F.col("started")
    after = t > F.col("ended")
    secs = (
        F.when(early, F.floor((F.unix_micros("started") - F.unix_micros(t)) / 1_000_000))
        .when(after, F.floor((F.unix_micros(t) - F.unix_micros("ended")) / 1_000_000))
    ).cast("bigint")
    return j.where(early | after | F.col("started").isNull()).select(
        "crawl_id", "seq", "url", "capture_time", "started", "ended", secs.alias("seconds_outside")
    )


def duplicate_captures(locators: DataFrame) -> DataFrame:
    """Captures listed more than once in a crawl's index."""
    g = locators.where("ok").groupBy("crawl_id", "filename", "offset", "length").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("seq").alias("n_seqs")
    )
    return g.where(F.col("n_rows") > 1)


def index_archive_mismatch(locators: DataFrame, members: DataFrame) -> DataFrame:
    """Usable locators that do not name exactly one stored member, with the
    first reason: 'no_file', 'outside', 'misaligned', 'length'. Repeated
    locator rows give repeated rows. No member bytes are read."""
    loc = locators.where("ok").select("crawl_id", "seq", "filename", "offset", "length")
    meta = members.select("filename", "offset", "length")
    cov = range_coverage(loc, meta)
    starts = meta.groupBy("filename", "offset").agg(F.collect_set("length").alias("_lens"))
    j = cov.join(starts, ["filename", "offset"], "left")
    reason = (
        F.when(F.array_contains(F.coalesce(F.col("_lens"), F.array().cast("array<bigint>")), F.col("length")), F.lit(None))
        .when(~F.col("has_file"), F.lit("no_file"))
        .when(~F.col("stored"), F.lit("outside"))
        .when(F.col("_lens").isNull(), F.lit("misaligned"))
        .otherwise(F.lit("length"))
    )
    out = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    out = out.withColumn("_c", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return out.select("crawl_id", "seq", "filename", "offset", "length", "reason")


def corrupt_archive_members(checked: DataFrame) -> DataFrame:
    """Members that are not one complete, well-formed WARC record."""
    return checked.where(~F.col("well_formed")).select("filename", "offset", "length", "record_type")


def invalid_utf8_pages(pages: DataFrame) -> DataFrame:
    """Pages whose HTTP body has invalid UTF-8, with the dropped byte count."""
    return pages.where(F.col("body_bytes") != F.col("text_bytes")).select(
        "filename", "offset", "url", (F.col("body_bytes") - F.col("text_bytes")).alias("n_dropped")
    )


def malformed_page_urls(pages: DataFrame) -> DataFrame:
    """Pages whose target URI is missing or has a malformed authority."""
    problem = F.when(F.col("url").isNull(), F.lit("missing")).when(
        urls.has_lone_bracket(urls.authority(F.col("url"))), F.lit("malformed")
    )
    return pages.select("filename", "offset", "url", problem.alias("problem")).where(F.col("problem").isNotNull())


def crawl_capture_summary(catalog: DataFrame, index_rows: DataFrame, domain: str = "com") -> DataFrame:
    """Per catalog crawl: index lines, unusable lines, captures under
    ``domain``, late captures and stored bytes, zero for crawls without
    lines."""
    host = urls.page_host(F.col("url"))
    under = F.coalesce(urls.under_domain(host, domain), F.lit(False))
    c = catalog.select("crawl_id", "started", "ended")
    r = index_rows.join(F.broadcast(c), "crawl_id", "left")
    t = F.col("capture_time")
    late = F.col("ok") & t.isNotNull() & (
        (t < F.col("started")) | (t > F.col("ended")) | F.col("started").isNull()
    )
    g = r.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("ok")).alias("n_bad"),
        F.count_if(F.col("ok") & under).alias("n_com"),
        F.count_if(late).alias("n_late"),
        F.sum(F.when(F.col("ok"), F.col("length"))).alias("bytes"),
    )
    out = catalog.select("crawl_pos", "crawl_id").join(g, "crawl_id", "left")
    return out.select(
        "crawl_pos",
        "crawl_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_bad", "n_com", "n_late", "bytes")],
    )


def status_language_profile(index_rows: DataFrame) -> DataFrame:
    """Usable captures per crawl, archived HTTP status and first language."""
    return index_rows.where("ok").groupBy("crawl_id", "status", "language").agg(
        F.count(F.lit(1)).alias("n_captures")
    )


def cross_crawl_repeat_pages(locators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Page URLs captured in at least two crawls."""
    pos = catalog.select("crawl_id", "crawl_pos")
    r = locators.where(F.col("ok") & F.col("url").isNotNull()).join(F.broadcast(pos), "crawl_id", "left")
    g = r.groupBy("url").agg(
        F.countDistinct("crawl_id").alias("n_crawls"),
        F.count(F.lit(1)).alias("n_captures"),
        F.min_by("crawl_id", F.col("crawl_pos")).alias("newest_crawl"),
    )
    return g.where(F.col("n_crawls") >= 2)


def latest_capture_per_url(index_rows: DataFrame, crawls: DataFrame, also: list[str] | None = None) -> DataFrame:
    """The newest capture of each page URL among the chosen crawls, with the
    columns ``also`` besides its place and time."""
    kept = ["crawl_id", "seq", "filename", "offset", "length", "capture_time", *(also or [])]
    r = index_rows.where(F.col("ok") & F.col("url").isNotNull()).join(
        F.broadcast(crawls.select("crawl_id", "crawl_pos")), "crawl_id"
    )
    order = F.struct(
        F.col("capture_time").isNull().alias("a"),
        F.negative(F.unix_micros("capture_time")).alias("b"),
        F.col("crawl_pos").alias("c"),
        F.col("seq").alias("d"),
    )
    g = r.groupBy("url").agg(
        F.min_by(F.struct(*kept), order).alias("m")
    )
    return g.select("url", *[F.col(f"m.{c}").alias(c) for c in kept])


# Rows per block when finding each shingle's previous occurrence: the
# occurrences of one shingle are ordered within blocks of this many rows of a
# file, and only one row per shingle and block goes into the ordering across
# blocks, so a shingle that repeats on a large share of all rows is split
# over many tasks.
RUN_BLOCK_ROWS = 1 << 20


def _previous_occurrence(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows (file, row, h) that repeat an earlier row's shingle ``h``, with
    that last earlier occurrence: prev_file, prev_row."""
    rows = rows.withColumn("_blk", F.floor(F.col("row") / F.lit(block_rows)))
    in_block = Window.partitionBy("h", "file", "_blk").orderBy("row")
    with_prev = rows.withColumn("_prev", F.lag("row").over(in_block))
    inside = with_prev.where(F.col("_prev").isNotNull()).select(
        "file", "row", "h", F.col("file").alias("prev_file"), F.col("_prev").alias("prev_row")
    )
    blocks = rows.groupBy("h", "file", "_blk").agg(F.min("row").alias("_first"), F.max("row").alias("_last"))
    across = Window.partitionBy("h").orderBy("file", "_blk")
    first_rows = blocks.select(
        "h", "file", F.col("_first").alias("row"), F.lag(F.struct("file", "_last")).over(across).alias("_p")
    ).where(F.col("_p").isNotNull())
    crossing = first_rows.select(
        "file", "row", "h", F.col("_p.file").alias("prev_file"), F.col("_p._last").alias("prev_row")
    )
    return inside.unionByName(crossing)


def repeated_link_runs(positioned: DataFrame, width: int = 8, block_rows: int = RUN_BLOCK_ROWS) -> DataFrame:
    """Runs of link rows that repeat an earlier run of the table, row for
    row and in order, as a retried append leaves them.

    ``positioned`` holds ``link``, ``file`` and ``row`` (the row's position
    in its file); files order by name, rows by position. Every row with at
    least ``width - 1`` rows after it in its file starts a shingle of the
    ``width`` rows from it on, and a row whose shingle was
    seen before points to the shingle's last earlier occurrence.
    Consecutive rows pointing at the same file and the same distance back
    form a run. Runs that overlap their own source (a link repeated on
    consecutive rows) are not copies and are left out.

    Columns: file, start_row, n_rows, source_file, source_start_row,
    adjacent (the copy starts right after its source ends).
    """
    if width < 1:
        raise ValueError("width must be >= 1")
    in_file = Window.partitionBy("file").orderBy("row")
    full = F.lead(F.lit(1), width - 1).over(in_file).isNotNull()
    shingle = F.when(full, F.xxhash64(F.array(*[F.lead("link", i).over(in_file) for i in range(width)])))
    rows = positioned.select("file", "row", shingle.alias("h")).where(F.col("h").isNotNull())
    later = _previous_occurrence(rows, block_rows).select(
        "file", "row", F.col("prev_file").alias("source_file"), (F.col("row") - F.col("prev_row")).alias("back")
    )
    prev_row, prev_src, prev_back = (F.lag(c).over(in_file) for c in ("row", "source_file", "back"))
    starts = F.when(
        (prev_row == F.col("row") - 1) & (prev_src == F.col("source_file")) & (prev_back == F.col("back")), 0
    ).otherwise(1)
    runs = later.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(in_file))
    segs = runs.groupBy("file", "_run", "source_file", "back").agg(
        F.min("row").alias("start_row"), F.count(F.lit(1)).alias("_n")
    )
    n_rows = F.col("_n") + F.lit(width - 1)
    out = segs.select(
        "file",
        "start_row",
        n_rows.cast("bigint").alias("n_rows"),
        "source_file",
        (F.col("start_row") - F.col("back")).alias("source_start_row"),
        ((F.col("file") == F.col("source_file")) & (F.col("back") == n_rows)).alias("adjacent"),
    )
    overlapping = (F.col("file") == F.col("source_file")) & (F.col("n_rows") > F.col("start_row") - F.col("source_start_row"))
    return out.where(~overlapping).orderBy("file", "start_row")


def batch_fingerprints(table: DataFrame) -> DataFrame:
    """Batches of a batch-partitioned link table with equal contents: per
    batch the row count and an order-free sum of row hashes; batches sharing
    both are listed with the group's batch ids.

    Columns: n_rows, batches (array, sorted), n_batches.
    """
    fp = table.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.xxhash64("link").cast("decimal(38,0)")).alias("_h"),
    )
    groups = fp.groupBy("n_rows", "_h").agg(F.sort_array(F.collect_list("batch")).alias("batches"))
    return groups.where(F.size("batches") > 1).select(
        "n_rows", "batches", F.size("batches").alias("n_batches")
    )
