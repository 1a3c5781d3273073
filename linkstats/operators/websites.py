"""Per-website link counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.operators.links import link_website
from linkstats.operators.ordering import numbered_in_order


def website_link_counts(links: DataFrame, link_col: str | None = None) -> DataFrame:
    """One row per website with n_links, the number of link rows naming it.

    Repeats count; the '' website (no http(s) URL) is a normal group. The
    aggregate is partial per task before the shuffle, so a website holding a
    large share of all links costs one row per task, not one per link.
    """
    name = link_col or links.columns[0]
    return (
        link_website(links.select(name), name)
        .groupBy("website")
        .agg(F.count(F.col(name)).alias("n_links"))
    )


def ranking_order():
    return [F.col("n_links").desc(), F.col("website").asc()]


def website_ranking(counts: DataFrame) -> DataFrame:
    """All websites ordered by n_links descending, then website ascending by
    code point, with a 1-based ``rank`` in that order. No limit."""
    ranked = numbered_in_order(counts, ranking_order(), "rank")
    return ranked.select("rank", "website", "n_links").orderBy("rank")


def top_websites(counts: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` rows of the ranking, with rank 1 to k."""
    if k < 0:
        raise ValueError("k must be >= 0")
    top = counts.orderBy(*ranking_order()).limit(k)
    w = Window.orderBy(*ranking_order())
    return top.select(F.row_number().over(w).alias("rank"), "website", "n_links").orderBy("rank")
