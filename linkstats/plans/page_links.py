"""Reports on the links of captured pages over all crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import captures as C
from linkstats.operators import extraction as X
from linkstats.operators import frontier, graph, related, site_metrics
from linkstats.operators import page_links as P
from linkstats.operators import quality as Q
from linkstats.plans.archive import stored_pages
from linkstats.plans.common import tables
from linkstats.plans.reports import host_link_edges
from linkstats.plans.selection import capture_locators, typed_index
from linkstats.sources.archives import metadata_records
from linkstats.sources.workspace import fresh_dir


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, so that later steps read it instead of repeating it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def page_link_changes(spark: SparkSession, data_dir: str, domain: str = "com") -> DataFrame:
    """The external links that each page under ``domain`` gained or lost
    between its successive crawls."""
    t = tables(spark, data_dir)
    captures, _ = C.select_captures(t.crawl_catalog, t.capture_index, t.crawl_catalog.count(), domain)
    records = X.record_links(X.fetch_and_decode(captures, t.warc_members))
    pages = records.where((F.col("record_type") == "response") & F.col("page_url").isNotNull()).select(
        "page_url", "crawl_id", F.array_distinct(F.col("ext.link")).alias("links")
    )
    return P.page_link_changes(_stored(pages, "page-links"), t.crawl_catalog)


def dead_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """External links on the newest captures of pages that lead to pages last
    captured as gone."""
    t = tables(spark, data_dir)
    latest = _stored(Q.latest_capture_per_url(typed_index(spark, data_dir), t.crawl_catalog, ["status"]), "latest-captures")
    links = X.link_rows(X.record_links(X.fetch_and_decode(latest, t.warc_members))).drop("page_url")
    place = ["crawl_id", "seq", "filename", "offset"]
    of_page = links.join(latest.select(*place, F.col("url").alias("page_url")), place)
    return P.dead_links(of_page, latest)


def website_anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor texts under which stored pages link to each website."""
    return P.anchor_texts(stored_pages(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds for the next crawl: addresses that stored pages link to but that
    neither the archives nor the capture index hold, with how widely each is
    linked."""
    captured = capture_locators(spark, data_dir).where("ok").select("url")
    return frontier.crawl_frontier(stored_pages(spark, data_dir).select("url", "html"), captured)


def website_seo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent links, PageRank, main anchor text and page fetch time of
    every site of the site link graph."""
    t, edges = tables(spark, data_dir), host_link_edges(spark, data_dir).checkpoint()
    links = site_metrics.independent_links(edges, t.registrations, t.host_ips, t.ip_networks)
    anchors = site_metrics.top_anchors(website_anchor_texts(spark, data_dir))
    times = site_metrics.load_times(metadata_records(t.warc_members))
    return site_metrics.website_seo_report(graph.pagerank(edges), links, anchors, times)


def related_websites(spark: SparkSession, data_dir: str, k: int = 10, min_shared: int = 3) -> DataFrame:
    """The websites most like each one, by the sites that link to both."""
    return related.related_websites(host_link_edges(spark, data_dir), k, min_shared)
