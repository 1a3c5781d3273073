"""Crawl catalog and capture index readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.index_lines import trim_white_space


def crawl_catalog_scan(catalog: DataFrame) -> DataFrame:
    """crawl_pos (0 = newest) and crawl_id of every catalog row."""
    return catalog.select("crawl_pos", "crawl_id")


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a crawl catalog stored as one JSON array of {"id": ...} objects,
    newest first; the array position becomes crawl_pos."""
    text = spark.read.text(path, wholetext=True)
    items = F.from_json(F.col("value"), "array<struct<id:string>>")
    return text.select(F.posexplode(items).alias("crawl_pos", "item")).select(
        F.col("crawl_pos").cast("int").alias("crawl_pos"), F.col("item.id").alias("crawl_id")
    )


def recent_crawls(catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest crawls (lowest crawl_pos); all if there are fewer."""
    if n is None or n < 0:
        raise ValueError("n must be a non-negative number of crawls")
    return crawl_catalog_scan(catalog).orderBy("crawl_pos").limit(n)


def capture_index_scan(index: DataFrame) -> DataFrame:
    """Index lines trimmed of leading and trailing white space; lines empty
    after trimming are dropped. Repeated rows stay repeated."""
    trimmed = index.select("crawl_id", "seq", trim_white_space(F.col("line")).alias("line"))
    return trimmed.where(F.length("line") > 0)
