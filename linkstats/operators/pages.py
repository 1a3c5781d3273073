"""Pages: response records of the archives, as (url, html) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.sources.archives import decode_content, decode_members


def warc_records(fetched: DataFrame) -> DataFrame:
    """WARC records of fetched ranges with status 206, stopping at the first
    damaged record of each range (records before it are kept, followed by
    one error row). An index ``url`` column is dropped: ``url`` becomes the
    record's WARC-Target-URI."""
    ok = fetched.where(F.col("status") == 206).drop("status", "error", "url")
    return decode_content(ok, "content", partial=True).drop("http_status", "body_bytes", "text_bytes")


def response_pages(records: DataFrame) -> DataFrame:
    """Response records only, whatever their MIME type or archived status."""
    return records.where(F.col("record_type") == "response").drop("record_type", "error")


def decoded_members(members: DataFrame) -> DataFrame:
    """Every stored member decoded on its own (records or one error row)."""
    return decode_members(members)


def member_pages(decoded: DataFrame) -> DataFrame:
    """Page table rows from ``decoded_members``: one per response record of a
    member that decodes, keyed by the member's filename and offset."""
    return decoded.where(F.col("error").isNull() & (F.col("record_type") == "response")).select(
        "filename", "offset", "url", "http_status", "html", "body_bytes", "text_bytes"
    )


def member_quarantine(decoded: DataFrame) -> DataFrame:
    """Members that failed to decode, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "filename", "offset", F.col("error").alias("reason")
    )
