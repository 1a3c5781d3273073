"""Reports, checks, graphs and estimates over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import graph as G
from linkstats.operators import link_flow
from linkstats.operators import links as L
from linkstats.operators import quality as Q
from linkstats.operators import rollups as R
from linkstats.operators import sketches as S
from linkstats.operators.enrich import enrich_websites
from linkstats.operators.link_flow import DIMENSIONS
from linkstats.plans.archive import stored_pages
from linkstats.plans.common import DEFAULT_STEPS, tables
from linkstats.plans.enrichment import enrich_with
from linkstats.plans.jobs import link_provenance_extract
from linkstats.plans.links import link_table_scan, website_link_counts
from linkstats.plans.selection import capture_locators, typed_index
from linkstats.operators.captures import index_rows
from linkstats.sources import archives as A
from linkstats.sources.catalog import capture_index_scan, recent_crawls
from linkstats.sources.link_table import positioned_links
from linkstats.sources.tables import table_path


# --- report roll-ups -------------------------------------------------------

def website_report(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS, as_of=None) -> DataFrame:
    """The enriched website counts of the link table (not written)."""
    return enrich_with(spark, data_dir, website_link_counts(spark, data_dir), steps, as_of)


def country_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites and links per registration country."""
    return R.totals_by(website_report(spark, data_dir), "country")


def category_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites and links per website category."""
    return R.totals_by(website_report(spark, data_dir), "category")


def age_band_link_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Websites and links per band of domain age."""
    return R.age_band_link_totals(website_report(spark, data_dir, as_of=as_of))


def lookup_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many websites and links each enrichment step fills."""
    return R.lookup_coverage_report(website_report(spark, data_dir))


def registered_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites rolled up to their registered domain."""
    return R.registered_domain_rollup(website_link_counts(spark, data_dir), tables(spark, data_dir).registrations)


# --- per-crawl link counts -------------------------------------------------

def website_counts_by_crawl(spark: SparkSession, data_dir: str, n_crawls: int = 3) -> DataFrame:
    """External links per target website, per crawl of the newest crawls."""
    return R.website_counts_by_crawl(link_provenance_extract(spark, data_dir, n_crawls))


def website_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each website's count and rank in the newest crawl and the one before."""
    by_crawl = R.website_counts_by_crawl(link_provenance_extract(spark, data_dir, 2))
    return R.website_rank_change(by_crawl, tables(spark, data_dir).crawl_catalog)


def new_websites_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog crawl, target websites linked for the first time."""
    catalog = tables(spark, data_dir).crawl_catalog
    n = catalog.count()
    return R.new_websites_per_crawl(link_provenance_extract(spark, data_dir, n), catalog)


# --- page graph ------------------------------------------------------------

def _scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = stored_pages(spark, data_dir).select("filename", "offset", "url", "html")
    return L.link_scope(L.href_extract(pages))


def page_host_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page authority: pages, hrefs, external links, target websites."""
    return R.page_host_outlinks(stored_pages(spark, data_dir).select("url"), _scoped(spark, data_dir))


def host_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted site graph from page authority to target website."""
    return R.host_link_edges(L.page_external_links(_scoped(spark, data_dir)))


def link_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between registration countries and between categories of websites."""
    edges = host_link_edges(spark, data_dir).checkpoint()
    t, sites = tables(spark, data_dir), G.graph_nodes(edges).withColumnRenamed("node", "website")
    sites = enrich_websites(sites, DIMENSIONS, host_ips=t.host_ips, ip_networks=t.ip_networks, site_categories=t.site_categories)
    return link_flow.link_flow_report(edges, sites)


def host_pagerank(spark: SparkSession, data_dir: str, tol: float = 1e-12) -> DataFrame:
    """PageRank of every site of the site link graph."""
    edges = host_link_edges(spark, data_dir).checkpoint(eager=True)
    return G.pagerank(edges, tol=tol)


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected site link graph."""
    edges = host_link_edges(spark, data_dir).checkpoint(eager=True)
    return G.connected_components(edges)


# --- estimates and samples -------------------------------------------------

def approx_distinct_links_per_website(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_links_per_website(link_table_scan(spark, data_dir))


def approx_heavy_websites(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return S.approx_heavy_websites(link_table_scan(spark, data_dir), share)


def approx_capture_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_capture_size_quantiles(capture_locators(spark, data_dir))


def sampled_capture_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return S.sampled_capture_audit(capture_locators(spark, data_dir), fraction, seed)


# --- table checks ----------------------------------------------------------

def host_ip_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.host_ip_table_check(tables(spark, data_dir).host_ips)


def ip_network_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ip_network_table_check(tables(spark, data_dir).ip_networks)


def registration_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.registration_date_conflicts(tables(spark, data_dir).registrations)


def category_reply_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_reply_failures(tables(spark, data_dir).site_categories)


def embedded_url_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.embedded_url_links(link_table_scan(spark, data_dir))


def unjoinable_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unjoinable_websites(website_link_counts(spark, data_dir))


def long_links(spark: SparkSession, data_dir: str, min_chars: int = 2048) -> DataFrame:
    return Q.long_links(link_table_scan(spark, data_dir), min_chars)


def duplicate_link_batches(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Runs of stored link rows that repeat an earlier run row for row, as
    a retried append writes them; ``adjacent`` marks copies written right
    after their source."""
    path = table_path(data_dir, "external_links")
    return Q.repeated_link_runs(positioned_links(spark, path), width)


def link_form_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.link_form_profile(link_table_scan(spark, data_dir))


def late_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_captures(typed_index(spark, data_dir), tables(spark, data_dir).crawl_catalog)


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_captures(capture_locators(spark, data_dir))


def index_archive_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.index_archive_mismatch(capture_locators(spark, data_dir), tables(spark, data_dir).warc_members)


def corrupt_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.corrupt_archive_members(A.check_members(tables(spark, data_dir).warc_members))


def invalid_utf8_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_utf8_pages(stored_pages(spark, data_dir))


def malformed_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.malformed_page_urls(stored_pages(spark, data_dir))


def crawl_capture_summary(spark: SparkSession, data_dir: str, domain: str = "com") -> DataFrame:
    t = tables(spark, data_dir)
    return Q.crawl_capture_summary(t.crawl_catalog, index_rows(capture_index_scan(t.capture_index)), domain)


def status_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.status_language_profile(typed_index(spark, data_dir))


def cross_crawl_repeat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cross_crawl_repeat_pages(capture_locators(spark, data_dir), tables(spark, data_dir).crawl_catalog)


def latest_capture_per_url(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    t = tables(spark, data_dir)
    return Q.latest_capture_per_url(typed_index(spark, data_dir), recent_crawls(t.crawl_catalog, n))
