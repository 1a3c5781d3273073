"""Website enrichment over the link table and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import enrich as E
from linkstats.plans.common import tables
from linkstats.plans.links import website_link_counts


def website_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each website's IPv4 address from the host table, or NULL."""
    t = tables(spark, data_dir)
    return E.website_ip(website_link_counts(spark, data_dir), t.host_ips).select("website", "n_links", "ip")


def website_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each website's registration country by longest-prefix network match."""
    t = tables(spark, data_dir)
    return E.website_country(website_link_counts(spark, data_dir), t.host_ips, t.ip_networks)


def website_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each website's first category in its latest categorization reply."""
    t = tables(spark, data_dir)
    return E.website_category(website_link_counts(spark, data_dir), t.site_categories)


def website_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each website's domain age in 365-day years at ``as_of``."""
    t = tables(spark, data_dir)
    return E.website_age(website_link_counts(spark, data_dir), t.registrations, as_of)


def enrich_with(spark: SparkSession, data_dir: str, counts: DataFrame, steps, as_of) -> DataFrame:
    t = tables(spark, data_dir)
    return E.enrich_websites(
        counts,
        steps,
        host_ips=t.host_ips,
        ip_networks=t.ip_networks,
        site_categories=t.site_categories,
        registrations=t.registrations,
        as_of=as_of,
    )


def enrich_websites(spark: SparkSession, data_dir: str, steps=("age", "bogus", "country"), as_of=None) -> DataFrame:
    """Website counts with one column per chosen step, in order. The default
    steps show that an unknown step ('bogus') is skipped with a warning."""
    return enrich_with(spark, data_dir, website_link_counts(spark, data_dir), steps, as_of)


# Reference SQL (DuckDB dialect) over the tables registered as views, used
# by the tests to check the queries above.

_COUNTS = """
counts AS (
  SELECT regexp_extract(link, 'https?://([^/]+)', 1) AS website, count(link) AS n_links
  FROM external_links GROUP BY 1
)"""

_ADDRESSES = """
cand AS (
  SELECT lower(host) AS host_key, pos, ip,
         CAST(split_part(ip, '.', 1) AS BIGINT) AS o1, CAST(split_part(ip, '.', 2) AS BIGINT) AS o2,
         CAST(split_part(ip, '.', 3) AS BIGINT) AS o3, CAST(split_part(ip, '.', 4) AS BIGINT) AS o4
  FROM host_ips
  WHERE regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
),
addr AS (
  SELECT host_key, ip, v FROM (
    SELECT host_key, ip, o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS v,
           row_number() OVER (PARTITION BY host_key ORDER BY pos, o1 * 16777216 + o2 * 65536 + o3 * 256 + o4) AS rn
    FROM cand WHERE o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255
  ) WHERE rn = 1
)"""

WEBSITE_IP_SQL = "WITH" + _COUNTS + "," + _ADDRESSES + """
SELECT c.website, c.n_links, a.ip
FROM counts c LEFT JOIN addr a ON lower(c.website) = a.host_key
"""

WEBSITE_COUNTRY_SQL = "WITH" + _COUNTS + "," + _ADDRESSES + """,
nets AS (
  SELECT CAST(split_part(cidr, '/', 2) AS BIGINT) AS plen,
         CAST(split_part(cidr, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(cidr, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(cidr, '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(cidr, '.', 4), '/', 1) AS BIGINT) AS a,
         upper(trim(country)) AS country
  FROM ip_networks
  WHERE regexp_full_match(cidr, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}/[0-9]{1,2}')
    AND country IS NOT NULL
    AND CAST(split_part(cidr, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(cidr, '.', 2) AS BIGINT) <= 255
    AND CAST(split_part(cidr, '.', 3) AS BIGINT) <= 255
    AND CAST(split_part(split_part(cidr, '.', 4), '/', 1) AS BIGINT) <= 255
),
netkeys AS (
  SELECT plen, a >> (32 - plen) AS prefix, min(country) AS country
  FROM nets WHERE plen <= 32 GROUP BY 1, 2
),
hit AS (
  SELECT a.v, arg_max(n.country, n.plen) AS country
  FROM (SELECT DISTINCT v FROM addr) a JOIN netkeys n ON (a.v >> (32 - n.plen)) = n.prefix
  GROUP BY a.v
)
SELECT c.website, c.n_links, h.country
FROM counts c LEFT JOIN addr a ON lower(c.website) = a.host_key LEFT JOIN hit h ON a.v = h.v
"""

WEBSITE_CATEGORY_SQL = "WITH" + _COUNTS + """,
replies AS (
  SELECT lower(website) AS site_key, fetched_at,
         CASE WHEN status = 200 AND json_valid(body)
               AND json_type(body, '$.categories') = 'ARRAY'
               AND json_type(body, '$.categories[0].name') = 'VARCHAR'
               AND length(json_extract_string(body, '$.categories[0].name')) > 0
              THEN json_extract_string(body, '$.categories[0].name') END AS category
  FROM site_categories
),
latest AS (
  SELECT site_key, min(category) AS category FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY site_key) AS last_at FROM replies
  ) WHERE fetched_at = last_at GROUP BY 1
)
SELECT c.website, c.n_links, l.category
FROM counts c LEFT JOIN latest l ON lower(c.website) = l.site_key
"""

WEBSITE_AGE_SQL = "WITH" + _COUNTS + """,
dated AS (
  SELECT domain_key, created FROM (
    SELECT lower(domain) AS domain_key, created,
           row_number() OVER (PARTITION BY lower(domain) ORDER BY pos, created) AS rn
    FROM registrations WHERE created IS NOT NULL
  ) WHERE rn = 1
),
matched AS (
  SELECT c.website, arg_max(d.created, length(d.domain_key)) AS created
  FROM counts c JOIN dated d
    ON lower(c.website) = d.domain_key OR suffix(lower(c.website), '.' || d.domain_key)
  GROUP BY c.website
)
SELECT c.website, c.n_links,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(m.created)) / 31536000000000.0) AS INTEGER) AS age
FROM counts c LEFT JOIN matched m ON c.website = m.website
"""
