"""Roll-ups of the website report and of link occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.operators.enrich import matched_domain, registered_domains

AGE_BANDS = ("negative", "0-1", "2-4", "5-9", "10-19", "20+", "unknown")


def totals_by(report: DataFrame, column: str) -> DataFrame:
    """Websites and summed links per value of ``column`` (NULL a group)."""
    return report.groupBy(column).agg(
        F.count(F.lit(1)).alias("n_websites"), F.sum("n_links").cast("bigint").alias("n_links")
    )


def age_band(age) -> "F.Column":
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 0, F.lit("negative"))
        .when(age <= 1, F.lit("0-1"))
        .when(age <= 4, F.lit("2-4"))
        .when(age <= 9, F.lit("5-9"))
        .when(age <= 19, F.lit("10-19"))
        .otherwise(F.lit("20+"))
    )


def age_band_link_totals(report: DataFrame) -> DataFrame:
    return totals_by(report.withColumn("band", age_band(F.col("age"))), "band")


def lookup_coverage_report(report: DataFrame, steps=("country", "category", "age")) -> DataFrame:
    """Per enrichment step: websites, websites filled, links filled and the
    share of all links filled. One aggregate pass over the report."""
    aggs = [F.count(F.lit(1)).alias("n_websites"), F.sum("n_links").alias("total")]
    for s in steps:
        aggs += [F.count(s).alias(f"{s}__n"), F.sum(F.when(F.col(s).isNotNull(), F.col("n_links"))).alias(f"{s}__l")]
    one = report.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("step"),
                    F.col(f"{s}__n").alias("n_filled"),
                    F.coalesce(F.col(f"{s}__l"), F.lit(0)).alias("links_filled"),
                )
                for s in steps
            ]
        )
    )
    return one.select("n_websites", "total", rows.alias("r")).select(
        F.col("r.step").alias("step"),
        F.col("n_websites").cast("bigint").alias("n_websites"),
        F.col("r.n_filled").cast("bigint").alias("n_filled"),
        F.col("r.links_filled").cast("bigint").alias("links_filled"),
        (F.col("r.links_filled") / F.col("total")).cast("double").alias("link_share"),
    )


def registered_domain_rollup(counts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Websites rolled up to their longest registered-domain suffix (or the
    lower-cased website itself), with websites and summed links."""
    m = matched_domain(counts, registered_domains(registrations, dated=False), [])
    d = m.withColumn("domain", F.coalesce(F.col("domain_key"), F.lower("website")))
    return d.groupBy("domain").agg(
        F.countDistinct("website").alias("n_websites"), F.sum("n_links").cast("bigint").alias("n_links")
    )


def website_counts_by_crawl(link_rows: DataFrame) -> DataFrame:
    """External links per (crawl_id, website)."""
    return link_rows.select("crawl_id", urls.website(F.col("link")).alias("website")).groupBy(
        "crawl_id", "website"
    ).agg(F.count(F.lit(1)).alias("n_links"))


def _crawl_ranks(by_crawl: DataFrame) -> DataFrame:
    """rank = 1 + websites with a larger count in the same crawl.

    Computed from the count histogram of each crawl (distinct counts are
    few), so no window holds all websites of a crawl.
    """
    hist = by_crawl.groupBy("crawl_id", "n_links").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("crawl_id").orderBy(F.col("n_links").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.withColumn("rank", (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int"))
    return by_crawl.join(ranks.select("crawl_id", "n_links", "rank"), ["crawl_id", "n_links"])


def website_rank_change(by_crawl: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts and ranks of each website in the newest crawl and the one
    before it, and the change in rank."""
    pos = catalog.select("crawl_id", "crawl_pos").where(F.col("crawl_pos").isin(0, 1))
    r = _crawl_ranks(by_crawl.join(F.broadcast(pos), "crawl_id"))
    new = r.where(F.col("crawl_pos") == 0).select("website", F.col("n_links").alias("n_new"), F.col("rank").alias("rank_new"))
    old = r.where(F.col("crawl_pos") == 1).select("website", F.col("n_links").alias("n_old"), F.col("rank").alias("rank_old"))
    j = new.join(old, "website", "full")
    return j.select(
        "website",
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.coalesce("n_old", F.lit(0)).cast("bigint").alias("n_old"),
        "rank_new",
        "rank_old",
        (F.col("rank_old") - F.col("rank_new")).cast("int").alias("rank_delta"),
    )


def new_websites_per_crawl(link_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog crawl: distinct target websites and those seen for the
    first time in the crawl history (oldest crawl = highest crawl_pos)."""
    pos = catalog.select("crawl_id", "crawl_pos")
    seen = (
        link_rows.select("crawl_id", urls.website(F.col("link")).alias("website"))
        .distinct()
        .join(F.broadcast(pos), "crawl_id")
    )
    first = seen.groupBy("website").agg(F.max("crawl_pos").alias("_first"))
    j = seen.join(first, "website")
    g = j.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_websites"), F.count_if(F.col("crawl_pos") == F.col("_first")).alias("n_new")
    )
    out = catalog.select("crawl_pos", "crawl_id").join(g, "crawl_id", "left")
    return out.select(
        "crawl_pos", "crawl_id",
        F.coalesce("n_websites", F.lit(0)).cast("bigint").alias("n_websites"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
    )


def page_host_outlinks(pages: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per page authority: pages, href values, external links and distinct
    target websites of those links."""
    pa_ = urls.authority(F.coalesce(F.col("url"), F.lit("")))
    per_page = pages.select(pa_.alias("page_authority")).groupBy("page_authority").agg(
        F.count(F.lit(1)).alias("n_pages")
    )
    per_link = scoped.groupBy("page_authority").agg(
        F.count(F.lit(1)).alias("n_hrefs"),
        F.count_if(F.col("scope") == "external").alias("n_external"),
        F.count_distinct(F.when(F.col("scope") == "external", urls.website(F.col("link")))).alias("n_websites"),
    )
    j = per_page.join(per_link, "page_authority", "left")
    return j.select(
        "page_authority",
        "n_pages",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_hrefs", "n_external", "n_websites")],
    )


def host_link_edges(external: DataFrame) -> DataFrame:
    """Weighted site graph: (source page authority, target website), both
    lower-cased, with links and distinct linking pages; target '' dropped."""
    e = external.select(
        F.lower("page_authority").alias("source"),
        F.lower(urls.website(F.col("link"))).alias("target"),
        "filename",
        "offset",
    ).where(F.col("target") != "")
    return e.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("filename", "offset").alias("n_pages")
    )
