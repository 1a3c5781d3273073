"""Search-ranking and loading-speed metrics of websites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.operators.enrich import matched_domain, registered_domains, website_country

_FETCH_TIME = r"(?m)^fetchTimeMs: ([0-9]+)[ \t]*$"


def independent_links(edges: DataFrame, registrations: DataFrame, host_ips: DataFrame, ip_networks: DataFrame) -> DataFrame:
    """Links to each host from other registered domains.

    ``edges`` has source, target and n_links, one row per pair. Returns host,
    n_links, and how many hosts, registered domains and countries they come
    from; unknown countries do not count. Hosts without such links are left out.
    """
    hosts = edges.select(F.explode(F.array("source", "target")).alias("website")).where("website != ''").distinct().checkpoint()
    owned = matched_domain(hosts, registered_domains(registrations, dated=False), [])
    owned = owned.select("website", F.coalesce("domain_key", F.lower("website")).alias("domain")).checkpoint()
    sources = owned.join(website_country(hosts, host_ips, ip_networks), "website").toDF("source", "domain", "country")
    links = (
        edges.join(sources, "source")
        .join(owned.toDF("target", "own_domain"), "target")
        .where("domain != own_domain")
        .groupBy("target", "domain", "country")
        .agg(F.sum("n_links").alias("n"), F.count("*").alias("hosts"))
    )
    return links.groupBy(F.col("target").alias("host")).agg(
        F.sum("n").alias("n_links"), F.sum("hosts").alias("n_hosts"),
        F.count_distinct("domain").alias("n_domains"), F.count_distinct("country").alias("n_countries"),
    )


def top_anchors(anchors: DataFrame) -> DataFrame:
    """The text under which most links lead to each website, the smallest of equal ones: host, top_anchor."""
    best = F.min(F.struct(-F.col("n_links"), "anchor"))["anchor"]
    return anchors.where("anchor != ''").groupBy(F.col("website").alias("host")).agg(best.alias("top_anchor"))


def load_times(metadata: DataFrame) -> DataFrame:
    """Median fetch time of each host's pages, from metadata records (url, payload): host, load_ms."""
    times = metadata.select(
        F.lower(urls.authority("url")).alias("host"), F.explode(F.regexp_extract_all("payload", F.lit(_FETCH_TIME), F.lit(1))).alias("ms")
    )
    return times.groupBy("host").agg(F.median(F.col("ms").cast("double")).alias("load_ms"))


def website_seo_report(ranks: DataFrame, links: DataFrame, anchors: DataFrame, times: DataFrame) -> DataFrame:
    """One row per host of ``ranks`` (host, rank) with the metrics found for it; counts are 0 without links."""
    counts = ["n_links", "n_hosts", "n_domains", "n_countries"]
    found = ranks.join(links, "host", "left").join(anchors, "host", "left").join(times, "host", "left")
    return found.select("host", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.col("rank").alias("pagerank"), "top_anchor", "load_ms")
