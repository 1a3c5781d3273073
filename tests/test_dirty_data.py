"""Damaged pages and lookup rows are reported and never stop a job. All damaged input is made up for the test."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from linkstats.functions import ipv4
from linkstats.functions.dates import utc_timestamp_14
from linkstats.functions.index_lines import with_parsed_line
from linkstats.operators.sketches import approx_distinct_links_per_website, heavy_hitters
from linkstats.sources import warc
from linkstats.sources.archives import archive_range_fetch


def test_networks_and_addresses(spark):
    cidrs = [("10.0.0.0/8", 8), ("10.0.0.0/33", None), ("n/a", None), ("", None), (None, None), ("10.0.0/8", None), ("10.0.0.0/8\n", None), ("999.0.0.0/8", None)]
    df = spark.createDataFrame(cidrs, "cidr string, want int")
    assert all(r.got == r.want for r in df.select("want", ipv4.cidr_prefix_length("cidr").alias("got")).collect())
    ips = spark.createDataFrame([("10.1.1.1", True), ("10.1.1.1\n", False), (" 10.1.1.1", False), ("10.1.1", False), (None, False)], "ip string, want boolean")
    assert all(r.got == r.want for r in ips.select("want", ipv4.is_valid_ipv4("ip").alias("got")).collect())


def test_numbers_with_a_line_feed(spark):
    line = '{"filename": "f", "offset": "12\\n", "length": "5"}'
    row = with_parsed_line(spark.createDataFrame([(line,)], "line string")).first()
    assert not row["_p"].ok and row["_p"].error == "bad_offset"
    assert spark.createDataFrame([("20260101000000\n",)], "t string").select(utc_timestamp_14("t")).first()[0] is None


def _reply(head: bytes, body: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body


@pytest.mark.parametrize("size", [b"-6", b"+6", b"0x6", b"6_0", b"", b"zz"])
def test_bad_chunk_sizes_end_in_an_error(size):
    with pytest.raises(warc.DecodeError):
        warc.http_body(_reply(b"Transfer-Encoding: chunked", size + b"\r\nabcdef\r\n0\r\n\r\n"))


def test_odd_http_header_lines_are_skipped():
    head = b"Server: x\r\nno colon here\r\nX-Long: a\r\n  folded: b\r\nTransfer-Encoding: chunked"
    assert warc.http_body(_reply(head, b"3\r\nabc\r\n0\r\n\r\n")) == (200, b"abc")


def test_record_type_of_a_corrupt_member():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4000\r\n\r\n" + bytes(i * i % 251 for i in range(4000)) + b"\r\n\r\n"
    member = bytearray(gzip.compress(record))
    assert warc.member_check(bytes(member)) == (True, "response")
    for i in range(len(member) // 2, len(member)):
        member[i] ^= 0x5A
    assert warc.member_check(bytes(member)) == (False, "response")


def test_ranges_of_whole_part_and_several_members(spark):
    members = spark.createDataFrame(
        [("f", 10, 4, bytearray(b"abcd")), ("f", 14, 3, bytearray(b"efg")), ("g", 0, 2, bytearray(b"xy"))], "filename string, offset long, length long, member binary"
    )
    want = {("f", 10, 4): b"abcd", ("f", 12, 4): b"cdef", ("f", 11, 2): b"bc", ("f", 10, 7): b"abcdefg", ("f", 14, 4): None, ("h", 0, 1): None, ("g", 0, 2): b"xy"}
    locators = spark.createDataFrame([*want, ("f", 10, 4)], "filename string, offset long, length long")
    got = archive_range_fetch(locators, members).collect()
    assert len(got) == len(want) + 1
    assert all((r.content and bytes(r.content)) == want[r.filename, r.offset, r.length] for r in got)
    assert all((r.status == 206) == (r.content is not None) and (r.error is None) == (r.status == 206) for r in got)


def test_estimates_for_many_small_websites(spark):
    links = spark.range(160_000).select(F.concat(F.lit("http://w"), F.col("id") % 20_000, F.lit(".test/"), F.col("id")).alias("link"))
    assert approx_distinct_links_per_website(links).where("abs(n_distinct_est - 8) > 0.4").count() == 0


def test_few_heavy_hitters_for_a_small_share(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 300, F.lit("big")).otherwise(F.col("id").cast("string")).alias("w"))
    assert [r.w for r in heavy_hitters(rows, 0.002).collect()] == ["big"]
