"""Link table queries: websites, counts, rankings, storage round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import links as L
from linkstats.operators import websites as W
from linkstats.plans.archive import page_external_links
from linkstats.plans.common import out_folder, tables
from linkstats.sources import link_table as LT
from linkstats.sources.sinks import website_parquet_sink as _sink
from linkstats.sources.tables import table_path


def link_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole link table, every row, column link."""
    return LT.link_table_scan(tables(spark, data_dir).external_links)


def link_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored link with the website it counts for."""
    return L.link_website(link_table_scan(spark, data_dir), "link")


def website_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occurrences per website, '' included."""
    return W.website_link_counts(link_table_scan(spark, data_dir), "link")


def website_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All websites ranked by incoming links (ties by website)."""
    return W.website_ranking(website_link_counts(spark, data_dir))


def top_websites(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` websites with the most incoming links."""
    return W.top_websites(website_link_counts(spark, data_dir), k)


def link_table_append(spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Append the stored pages' external links to a link table that starts
    as the stored link table (created when missing); return the table."""
    table = LT.LinkTable(spark, out_folder(spark, table_dir, "link-table"))
    table.create(table_path(data_dir, "external_links"))
    table.append(page_external_links(spark, data_dir), batch_id, "link")
    return table.scan()


def website_parquet_sink(spark: SparkSession, data_dir: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the website ranking's (website, n_links) rows as Parquet,
    replacing earlier output; return the rows read back."""
    target = out_folder(spark, path, "website-report")
    report = W.website_ranking(website_link_counts(spark, data_dir)).select("website", "n_links")
    return _sink(report, target, fmt)


# Reference SQL (DuckDB dialect) over the tables registered as views, used
# by the tests to check the queries above.

LINK_WEBSITE_SQL = """
SELECT link, regexp_extract(link, 'https?://([^/]+)', 1) AS website
FROM external_links
"""

WEBSITE_LINK_COUNTS_SQL = """
SELECT regexp_extract(link, 'https?://([^/]+)', 1) AS website, count(link) AS n_links
FROM external_links
GROUP BY 1
"""

WEBSITE_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY n_links DESC, website) AS rank, website, n_links
FROM (""" + WEBSITE_LINK_COUNTS_SQL + """) c
"""

TOP_WEBSITES_SQL = """
SELECT * FROM (""" + WEBSITE_RANKING_SQL + """) r WHERE rank <= 100
"""
