"""Addresses that pages link to but no crawl holds yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.functions.addresses import reference_parts, web_address
from linkstats.operators.links import href_extract


def _once(value: Column) -> Column:
    """``value`` behind a generator of one row, so that later steps read it instead of repeating its patterns."""
    return F.explode(F.array(value))


def linked_addresses(pages: DataFrame) -> DataFrame:
    """How widely each web address is linked from ``pages`` (url, html): url,
    n_links, n_pages (distinct page URLs), n_hosts (distinct page authorities,
    in lower case) and held (a page has this address itself). Pages without a
    URL are left out.

    Links are summed per page first and per host next, so an address that every
    page links to reaches the last step with one row per host and task. A page's
    own address comes along with its first link, so the pages are read once.
    """
    known = pages.where(F.col("url").isNotNull()).select("url", "html", _once(reference_parts(F.col("url"))).alias("page"))
    links = href_extract(known, keep_empty=True).select("page_url", "page", "pos", _once(reference_parts(F.col("link"))).alias("parts"))
    leads = F.array(F.struct(F.col("parts").alias("to"), F.lit(1).alias("n")))
    own = F.array(F.struct(F.col("page").alias("to"), F.lit(0).alias("n")))
    ends = links.select("page_url", "page", F.inline(F.when(F.coalesce("pos", F.lit(0)) == 0, F.concat(own, leads)).otherwise(leads)))
    found = ends.select("page_url", "n", _once(web_address(F.col("to"), F.col("page"))).alias("url")).where("url is not null")
    per_page = found.groupBy("url", "page_url").agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("held"))
    host = F.lower(urls.authority("page_url"))
    per_host = per_page.groupBy("url", host.alias("host")).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("pages"), F.max("held").alias("held")
    )
    return per_host.groupBy("url").agg(
        F.sum("n").alias("n_links"), F.sum("pages").alias("n_pages"), F.count_if(F.col("pages") > 0).alias("n_hosts"), F.max("held").alias("held")
    )


def crawl_frontier(pages: DataFrame, captured: DataFrame) -> DataFrame:
    """The linked addresses of ``pages`` that neither their own ``url`` nor one of ``captured`` leads to."""
    parts = captured.select("url").distinct().select(_once(reference_parts(F.col("url"))).alias("parts"))
    held = parts.select(_once(web_address(F.col("parts"), F.col("parts"))).alias("url")).where("url is not null")
    return linked_addresses(pages).where(~F.col("held")).drop("held").join(held, "url", "left_anti")
