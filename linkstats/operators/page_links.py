"""What pages say about the sites they link to: links gained and lost between
crawls, links to pages that are gone, and anchor texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.operators.links import scope_of

#: HTTP statuses of pages that were taken down.
GONE = ("404", "410")

# An anchor tag, and behind it the text up to the next closing tag or the end.
_ANCHOR = r"<[aA][ \t\r\n\f]([^>]*)>(?=([\s\S]*?)(?:</[aA]|\z))"


def page_link_changes(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """External links that a page gained or lost since the crawl before.

    ``pages`` has one or more rows per page and crawl: page_url, crawl_id and
    ``links``, an array of link texts. ``crawls`` gives crawl_pos (0 = newest)
    of each crawl_id. A crawl without a row of the page is skipped, so nothing
    counts as lost there. A page or a link has at most one entry per crawl in
    the arrays built here, however often it repeats.
    """
    placed = pages.join(crawls.select("crawl_id", "crawl_pos"), "crawl_id").where(F.col("page_url").isNotNull())
    history = placed.groupBy("page_url").agg(
        F.sort_array(F.collect_set(F.struct("crawl_pos", "crawl_id")), asc=False).alias("history")
    )
    held = (
        placed.select("page_url", "crawl_id", F.explode("links").alias("link"))
        .groupBy("page_url", "link")
        .agg(F.collect_set("crawl_id").alias("held_in"))
    )
    both = held.join(history.where(F.size("history") > 1), "page_url")

    def step(i):
        new, old = (F.element_at("history", j)["crawl_id"] for j in (i, i - 1))
        return F.struct(
            new.alias("crawl_id"), old.alias("prev_crawl_id"),
            F.array_contains("held_in", new).alias("now"), F.array_contains("held_in", old).alias("before"),
        )

    steps = F.transform(F.sequence(F.lit(2), F.size("history")), step)
    changes = both.select("page_url", "link", F.inline(F.filter(steps, lambda s: s["now"] != s["before"])))
    return changes.select(
        "page_url", "crawl_id", "prev_crawl_id", "link", urls.website("link").alias("website"),
        F.when(F.col("now"), "gained").otherwise("lost").alias("change"),
    )


def link_address(link):
    """The URL a link asks for: no tab, CR or LF, no leading control
    characters or spaces, no fragment."""
    return F.substring_index(F.regexp_replace(urls.strip_tab_cr_lf(link), r"^[\x00-\x20]+", ""), "#", 1)


def dead_links(links: DataFrame, latest: DataFrame) -> DataFrame:
    """Links to URLs whose newest capture says that the page is gone.

    ``links`` has page_url and link, one row per occurrence; ``latest`` has
    url, status and capture_time of the newest capture of each URL. Returns
    one row per page and dead URL with the number of links.
    """
    gone = latest.where(F.col("status").isin(*GONE)).select(
        F.col("url").alias("dead_url"), "status", F.col("capture_time").alias("gone_at")
    )
    counted = links.groupBy("page_url", link_address("link").alias("dead_url")).agg(F.count("*").alias("n_links"))
    return counted.join(gone, "dead_url").select("page_url", "dead_url", "n_links", "status", "gone_at")


def anchor_texts(pages: DataFrame) -> DataFrame:
    """Texts under which pages link to each website.

    ``pages`` has filename, offset, url and html. Only external links count.
    Tags inside an anchor become spaces; white space is made single and letters
    lower case. Images give an empty text. Returns per website and anchor the
    links, the distinct pages and the distinct page authorities.
    """
    html = F.col("html")
    tags = F.regexp_extract_all(html, F.lit(_ANCHOR), 1)
    texts = F.regexp_extract_all(html, F.lit(_ANCHOR), 2)
    host = urls.authority(F.coalesce("url", F.lit("")))
    found = pages.select("filename", "offset", host.alias("host"), F.inline(F.arrays_zip(tags.alias("tag"), texts.alias("text"))))
    link = F.regexp_extract("tag", urls.HREF_PATTERN, 1)
    external = found.withColumn("link", link).where(
        (F.col("link") != "") & (scope_of(F.col("host"), urls.authority("link")) == "external")
    )
    plain = F.regexp_replace(F.regexp_replace("text", "<[^>]*>", " "), r"[ \t\r\n\f]+", " ")
    per_page = (
        external.select(
            "filename", "offset", F.lower("host").alias("host"),
            F.lower(urls.website("link")).alias("website"), F.lower(F.trim(plain)).alias("anchor"),
        )
        .where(F.col("website") != "")
        .groupBy("website", "anchor", "host", "filename", "offset")
        .agg(F.count("*").alias("n"))
    )
    per_host = per_page.groupBy("website", "anchor", "host").agg(F.sum("n").alias("n"), F.count("*").alias("pages"))
    return per_host.groupBy("website", "anchor").agg(
        F.sum("n").alias("n_links"), F.sum("pages").alias("n_pages"), F.count("*").alias("n_hosts")
    )
