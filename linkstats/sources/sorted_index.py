"""The capture index sorted by reversed host name, so that a domain's captures lie together.

``<folder>/blocks`` holds the rows in blocks of equal length. Each block is a
row group of its own, many of them to a file, and each file has a folder named
for its ``part``. ``<folder>/directory`` says which host keys each block spans.
A lookup reads the directory, then only the blocks that can hold the domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.operators.captures import LOCATOR_COLUMNS
from linkstats.operators.ordering import numbered_in_order

COLUMNS = ["pos", "block", "host_key", "url", "capture_time", "crawl_id", "seq", "filename", "offset", "length"]
BLOCK_ROWS = 3_000
PART_BLOCKS = 1_000


def build_sorted_index(rows: DataFrame, folder: str, block_rows: int = BLOCK_ROWS, part_blocks: int = PART_BLOCKS) -> DataFrame:
    """Write usable index rows in sorted blocks with their directory; return the stored index.

    ``rows`` has url, capture_time, crawl_id, seq, filename, offset and length.
    They are sorted by host key, url, capture time, crawl and position in its
    index, nulls first; ``pos`` is a row's place from 0. Copies stay.
    """
    order = [F.asc(c) for c in ("host_key", "url", "capture_time", "crawl_id", "seq")]
    placed = numbered_in_order(rows.withColumn("host_key", urls.host_key("url")), order, "pos", kind="bigint")
    placed = placed.withColumn("pos", F.col("pos") - 1).withColumn("block", F.floor(F.col("pos") / block_rows))
    placed = placed.select(*COLUMNS, F.floor(F.col("block") / part_blocks).alias("part"))
    placed = placed.repartition("part").sortWithinPartitions("part", "pos")
    placed.write.option("parquet.block.row.count.limit", block_rows).partitionBy("part").parquet(f"{folder}/blocks")
    stored = rows.sparkSession.read.parquet(f"{folder}/blocks")
    spans = stored.groupBy("part", "block").agg(F.min("host_key").alias("first"), F.max("host_key").alias("last"), F.count("*").alias("n_rows"))
    spans.write.parquet(f"{folder}/directory")
    return stored.select(*COLUMNS)


def blocks_of_domain(spark: SparkSession, folder: str, domain: str) -> tuple[int, int, int, int] | None:
    """First and last part and block that can hold captures of the domain; they lie together. None if there are none."""
    key = ",".join(reversed(domain.lower().split(".")))
    after = key + "-"  # the character after ','
    found = spark.read.parquet(f"{folder}/directory").where((F.col("last") >= key) & (F.col("first") < after))
    span = found.agg(F.min("part"), F.max("part"), F.min("block"), F.max("block")).first()
    return None if span[0] is None else tuple(span)


def domain_captures(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    """Locators of the captures whose page host is ``domain`` or lies under it, read from their blocks alone."""
    stored, span = spark.read.parquet(f"{folder}/blocks"), blocks_of_domain(spark, folder, domain)
    if span is None:
        return stored.select(*LOCATOR_COLUMNS).limit(0)
    near = stored.where(F.col("part").between(*span[:2]) & F.col("block").between(*span[2:]))
    return near.where(urls.under_domain(urls.page_host("url"), domain)).select(*LOCATOR_COLUMNS)
