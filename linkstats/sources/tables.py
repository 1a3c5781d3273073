"""Declared schemas and readers for the crawl, archive, link and lookup tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading
with a declared schema skips inference, and Catalyst prunes unread columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    # Crawls, newest first by crawl_pos (0 = newest), with their time window.
    "crawl_catalog": _schema(
        ("crawl_pos", IntegerType()),
        ("crawl_id", StringType()),
        ("crawl_name", StringType()),
        ("index_api", StringType()),
        ("started", TimestampType()),
        ("ended", TimestampType()),
    ),
    # Raw capture index lines (JSON) per crawl, with their index position.
    "capture_index": _schema(
        ("crawl_id", StringType()), ("seq", LongType()), ("line", StringType())
    ),
    # Stored gzip members of the archive files, at their byte offsets.
    "warc_members": _schema(
        ("filename", StringType()),
        ("offset", LongType()),
        ("length", LongType()),
        ("member", BinaryType()),
    ),
    # The link table: one external link occurrence per row.
    "external_links": StructType([StructField("link", StringType(), True)]),
    # Dated appends of links; a retried one is there again under the next attempt.
    "link_batches": _schema(
        ("batch_id", LongType()),
        ("attempt", IntegerType()),
        ("pos", IntegerType()),
        ("appended_at", TimestampType()),
        ("link", StringType()),
    ),
    # Websites with the words of their home page, the sites linking to them, and known labels.
    "site_profiles": _schema(
        ("site_id", LongType()),
        ("website", StringType()),
        ("text", StringType()),
        ("linked_from", ArrayType(StringType())),
        ("category", StringType()),
        ("country", StringType()),
    ),
    # Host name to IPv4 answers, in answer order.
    "host_ips": _schema(("host", StringType()), ("pos", IntegerType()), ("ip", StringType())),
    # Network registry: CIDR block to registering country.
    "ip_networks": _schema(("cidr", StringType()), ("country", StringType())),
    # Categorization service replies per website.
    "site_categories": _schema(
        ("website", StringType()),
        ("status", IntegerType()),
        ("body", StringType()),
        ("fetched_at", TimestampType()),
    ),
    # Domain registration records: creation dates in listed order.
    "registrations": _schema(
        ("domain", StringType()), ("pos", IntegerType()), ("created", TimestampType())
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).capture_index``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
