"""Archive folders without an index, cut at every size, against reading each file in one go."""

from __future__ import annotations

import gzip
import random
import zlib

import pytest

from linkstats.sources.archive_source import archive_folder_scan


def record(payload: bytes, kind: str = "response") -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: http://a.test/\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def page(body: bytes) -> bytes:
    return record(b"HTTP/1.1 200 OK\r\n\r\n" + body)


def stored(content: bytes) -> bytes:
    """A gzip member that holds its content as it is, so that its bytes show up in the file."""
    pack = zlib.compressobj(0, zlib.DEFLATED, 31)
    return pack.compress(content) + pack.flush()


def archive(rng: random.Random) -> tuple[bytes, list[tuple]]:
    """Made-up archive bytes with members inside pages, damage and rubbish, and the rows that they give."""
    data, rows = b"", []
    for i in range(60):
        text = f"page {i} " * rng.randrange(1, 60)
        inner = gzip.compress(page(b"inner " * 30))
        kind = rng.choice(["plain", "plain", "nested", "nested", "broken", "rubbish", "metadata"])
        if kind == "plain":
            member = gzip.compress(page(text.encode()))
            rows.append((len(data), len(member), "response", text))
        elif kind == "metadata":
            member = gzip.compress(record(b"x: 1", "metadata"))
            rows.append((len(data), len(member), "metadata", None))
        elif kind == "nested":  # the page itself holds whole archive members
            body = text.encode() + inner * 3
            member = stored(page(body))
            rows.append((len(data), len(member), "response", body.decode("utf-8", "ignore")))
        else:
            member = b"\x1f\x8b\x08rubbish" if kind == "rubbish" else gzip.compress(page(random.Random(i).randbytes(300)))[:-9] + b"123456789"
            if not rows or rows[-1][1] is not None or kind == "broken":
                rows.append((len(data), None, None, None))
        data += member
    return data, rows


@pytest.mark.parametrize("part_bytes", [700, 5_000, 1 << 30])
def test_each_record_comes_once(spark, tmp_path, part_bytes):
    rng, want = random.Random(8), set()
    for name in ("one.warc.gz", "sub/two.warc.gz"):
        data, rows = archive(rng)
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
        want |= {(name, *row) for row in rows}
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    (tmp_path / "text.txt").write_bytes(b"no archive")
    want.add(("text.txt", 0, None, None, None))
    found = archive_folder_scan(spark, str(tmp_path), part_bytes)
    rows = found.collect()
    got = {(r.filename, r.offset, r.length, r.record_type, r.html) for r in rows}
    assert len(rows) == len(got) and got == want
    assert all((r.error is None) == (r.length is not None) for r in rows)


def test_filter_leaves_other_files_unread(spark, tmp_path):
    for name in ("a", "b", "c"):
        (tmp_path / name).write_bytes(gzip.compress(page(name.encode())) * 2)
    found = archive_folder_scan(spark, str(tmp_path))
    chosen = found.where("filename = 'b'"), found.where("filename in ('b', 'x')")
    (tmp_path / "a").unlink()
    (tmp_path / "c").unlink()
    for rows in chosen:
        assert [r.html for r in rows.collect()] == ["b", "b"]
    assert found.where("filename = 'z'").count() == 0
