"""Index line parsing checked against Python's json module, line by line,
over hand-made odd lines and the stored index of the smallest tables.

The index lines below are made up for the test.
"""

from __future__ import annotations

import json
import os
import re

import pytest

from linkstats.operators.captures import capture_locators
from linkstats.sources.catalog import capture_index_scan
from linkstats.sources.tables import Tables
from tests.conftest import data_root

INT = re.compile(r"^-?[0-9]+$")


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        text = str(v)
    elif isinstance(v, str):
        text = v
    else:
        return None
    if not INT.match(text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def py_locator(line):
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None, False)
    fn = obj.get("filename")
    fn = fn if isinstance(fn, str) and fn else None
    off, ln = _int(obj.get("offset")), _int(obj.get("length"))
    off = off if off is not None and off >= 0 else None
    ln = ln if ln is not None and ln >= 1 else None
    url = obj.get("url") if isinstance(obj.get("url"), str) else None
    ok = fn is not None and off is not None and ln is not None and off + ln - 1 < 2**63
    return (url, fn, off, ln, ok)


ODD_LINES = [
    '{"url": "http://a.example.com/", "filename": "f.warc.gz", "offset": "3000000000", "length": "512"}',
    '{"url": "http://a.example.com/", "filename": "f.warc.gz", "offset": 12, "length": 7}',
    '{"url": "http://a.example.com/", "filename": "f.warc.gz", "offset": "12", "length": "0"}',
    '{"url": "http://a.example.com/", "filename": "", "offset": "1", "length": "1"}',
    '{"url": 5, "filename": "f", "offset": "-1", "length": "1"}',
    '{"url": "u", "filename": "f", "offset": 1.5, "length": "1"}',
    '{"url": "u", "filename": "f", "offset": 12.0, "length": "1"}',
    '{"url": "u", "filename": "f", "offset": "1", "length": 1e2}',
    '{"url": "u", "filename": "f", "offset": "1", "length": true}',
    '{"url": "u", "filename": "f", "offset": "99999999999999999999", "length": "1"}',
    '{"url": "u", "filename": ["f"], "offset": "1", "length": "1"}',
    '{"url": "u", "filename": "f", "offset": " 1", "length": "1"}',
    '{"url": "http://cut.example.com/", "filename": "f", "off',
    '["not", "an", "object"]',
    "null",
    '"text"',
]


def _rows(spark, df):
    return sorted(
        (r.line, r.url, r.filename, r.offset, r.length, r.ok)
        for r in capture_locators(df).join(df, ["crawl_id", "seq"]).collect()
    )


def test_odd_lines(spark):
    df = spark.createDataFrame(
        [("c", i, x) for i, x in enumerate(ODD_LINES)], "crawl_id string, seq bigint, line string"
    )
    got = _rows(spark, df)
    assert got == sorted((x, *py_locator(x)) for x in ODD_LINES)
    assert sum(r[-1] for r in got) == 2
    big = [r for r in got if r[3] == 3_000_000_000]
    assert big and big[0][-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_index(spark, folder):
    scanned = capture_index_scan(Tables(spark, os.path.join(data_root(), folder)).capture_index)
    scanned = scanned.dropDuplicates(["crawl_id", "seq"])
    lines = [r.line for r in scanned.collect()]
    got = _rows(spark, scanned)
    assert got == sorted((x, *py_locator(x)) for x in lines)
    assert got
