"""Link extraction and classification, all in built-in expressions.

A page's links are its href values; a link is external when its authority
differs (as text) from the page's authority. The website of a stored link
is the text after http:// or https:// up to the next slash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls

SCOPES = ("bad_page", "malformed", "no_authority", "internal", "external")


def href_extract(pages: DataFrame, html_col: str = "html", url_col: str = "url", keep_empty: bool = False) -> DataFrame:
    """One row per href value of each page, in order, duplicates included.

    All page columns but the HTML are passed through; ``url`` is renamed
    ``page_url``; ``pos`` numbers the matches of a page from 0. Pages
    without a match give no row, or with ``keep_empty`` one without pos and link.
    """
    keep = [c for c in pages.columns if c not in (html_col, url_col)]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return pages.select(
        *keep,
        F.col(url_col).alias("page_url"),
        explode(urls.href_values(F.col(html_col))).alias("pos", "link"),
    )


def scope_of(page_authority, link_authority):
    """The scope class of a link, given both authorities."""
    return (
        F.when(urls.has_lone_bracket(page_authority), F.lit("bad_page"))
        .when(urls.has_lone_bracket(link_authority), F.lit("malformed"))
        .when(link_authority == "", F.lit("no_authority"))
        .when(link_authority == page_authority, F.lit("internal"))
        .otherwise(F.lit("external"))
    )


def link_scope(hrefs: DataFrame) -> DataFrame:
    """Add page_authority, link_authority and scope to href rows.

    A NULL page URL has authority ''. Authorities compare as exact text, so
    letter case, port or user name make a link external; the scheme does
    not.
    """
    pa_ = urls.authority(F.coalesce(F.col("page_url"), F.lit("")))
    both = F.struct(pa_.alias("page_authority"), urls.authority(F.col("link")).alias("link_authority"))
    # Behind a generator of one row, so that the scope and filters on it read the authorities instead of repeating their patterns.
    return hrefs.select("*", F.inline(F.array(both))).withColumn("scope", scope_of(F.col("page_authority"), F.col("link_authority")))


def page_external_links(scoped: DataFrame) -> DataFrame:
    """Links whose scope is external, text unchanged."""
    return scoped.where(F.col("scope") == "external")


def external_links_of_pages(pages: DataFrame) -> DataFrame:
    """Pages to their external link rows (href extraction, scoping, filter)."""
    return page_external_links(link_scope(href_extract(pages)))


def link_website(links: DataFrame, link_col: str | None = None) -> DataFrame:
    """Add ``website`` to each link row ('' when no http(s) URL occurs).

    The link column defaults to the first column.
    """
    name = link_col or links.columns[0]
    return links.withColumn("website", urls.website(F.col(name)))
