"""Decoding of gzip-compressed WARC/1.0 records with the standard library.

These helpers run inside Arrow-batched Spark tasks (see ``archives``); they
handle one byte string at a time and hold nothing between calls.

A stored archive member is one gzip member holding one WARC record::

    WARC/1.0 CRLF
    Name: value CRLF ...
    CRLF
    <Content-Length payload bytes> CRLF CRLF

A response record's payload is an HTTP reply; its body is returned decoded
(chunked transfer and gzip/deflate content encodings undone) as UTF-8 with
invalid bytes dropped.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"[0-9A-Fa-f]+")
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")


class DecodeError(Exception):
    """A gzip member or WARC record that cannot be decoded."""


@dataclass
class Record:
    record_type: str | None
    url: str | None
    http_status: int | None
    html: str | None
    body_bytes: int | None
    text_bytes: int | None


def gunzip_members(data: bytes):
    """Yield the decompressed bytes of each consecutive gzip member.

    Raises DecodeError on the first member that is damaged, truncated or
    fails its CRC check; members before it have been yielded.
    """
    view = memoryview(data)
    pos = 0
    n = len(view)
    while pos < n:
        d = zlib.decompressobj(31)
        try:
            out = d.decompress(view[pos:])
        except zlib.error as e:
            raise DecodeError(f"gzip: {e}") from None
        if not d.eof:
            raise DecodeError("gzip: truncated member")
        yield out
        pos = n - len(d.unused_data)


def _header_fields(block: bytes, strict: bool = True) -> dict[str, str]:
    """Header values by lower-case name, the first of repeated ones. Lines
    without ':' are errors if ``strict`` and are skipped otherwise."""
    fields: dict[str, str] = {}
    for raw in block.split(CRLF):
        if not raw:
            continue
        name, sep, value = raw.partition(b":")
        if not sep or (not strict and raw[:1] in b" \t"):
            if strict:
                raise DecodeError("warc: header line without ':'")
            continue
        key = name.decode("latin-1").strip().lower()
        fields.setdefault(key, value.decode("utf-8", "replace").strip())
    return fields


def _dechunk(body: bytes) -> bytes:
    out = bytearray()
    pos = 0
    while True:
        eol = body.find(CRLF, pos)
        if eol < 0:
            raise DecodeError("http: bad chunk header")
        size_text = body[pos:eol].split(b";", 1)[0].strip()
        if not _CHUNK_SIZE.fullmatch(size_text):
            raise DecodeError("http: bad chunk size")
        size = int(size_text, 16)
        pos = eol + 2
        if size == 0:
            return bytes(out)
        if pos + size > len(body):
            raise DecodeError("http: truncated chunk")
        out += body[pos : pos + size]
        pos += size + 2


def _decompress_body(body: bytes, encoding: str) -> bytes:
    enc = encoding.strip().lower()
    if enc in ("", "identity"):
        return body
    try:
        if enc in ("gzip", "x-gzip"):
            return zlib.decompress(body, 47)
        if enc == "deflate":
            try:
                return zlib.decompress(body)
            except zlib.error:
                return zlib.decompress(body, -15)
    except zlib.error as e:
        raise DecodeError(f"http: {enc} body: {e}") from None
    raise DecodeError(f"http: unsupported content encoding {enc}")


def http_body(payload: bytes) -> tuple[int | None, bytes]:
    """Status code and decoded body of an archived HTTP reply."""
    end = payload.find(b"\r\n\r\n")
    if end < 0:
        raise DecodeError("http: no end of header block")
    head = payload[:end].split(CRLF)
    body = payload[end + 4 :]
    parts = head[0].split(None, 2)
    status = None
    if len(parts) >= 2 and parts[0].startswith(b"HTTP/") and parts[1].isdigit():
        status = int(parts[1])
    else:
        raise DecodeError("http: bad status line")
    fields = _header_fields(CRLF.join(head[1:]), strict=False)
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _dechunk(body)
    encoding = fields.get("content-encoding", "")
    if encoding:
        for enc in reversed(encoding.split(",")):
            body = _decompress_body(body, enc)
    return status, body


def warc_records(content: bytes):
    """Yield (record_type, url, payload) for each WARC record in ``content``.

    Raises DecodeError at the first record that is not well formed.
    """
    pos = 0
    n = len(content)
    while pos < n:
        eol = content.find(CRLF, pos)
        if eol < 0 or content[pos:eol] not in _VERSIONS:
            raise DecodeError("warc: no version line")
        end = content.find(b"\r\n\r\n", eol)
        if end < 0:
            raise DecodeError("warc: no end of header block")
        fields = _header_fields(content[eol + 2 : end])
        try:
            size = int(fields["content-length"])
        except (KeyError, ValueError):
            raise DecodeError("warc: bad Content-Length") from None
        start = end + 4
        if size < 0 or start + size > n:
            raise DecodeError("warc: truncated payload")
        payload = content[start : start + size]
        if content[start + size : start + size + 4] != b"\r\n\r\n":
            raise DecodeError("warc: record not closed by CRLF CRLF")
        yield fields.get("warc-type"), fields.get("warc-target-uri"), payload
        pos = start + size + 4


def decode_record(record_type: str | None, url: str | None, payload: bytes) -> Record:
    """Turn one WARC record into a Record; response bodies are decoded."""
    if record_type != "response":
        return Record(record_type, url, None, None, None, None)
    status, body = http_body(payload)
    text = body.decode("utf-8", "ignore")
    kept = len(text.encode("utf-8")) if len(text) != len(body) else len(body)
    return Record(record_type, url, status, text, len(body), kept)


def decode_content(content: bytes):
    """Yield Records of ``content`` (consecutive gzip members of WARC records),
    then, if decoding failed, the DecodeError as the last item."""
    try:
        for member in gunzip_members(content):
            for rtype, url, payload in warc_records(member):
                yield decode_record(rtype, url, payload)
    except DecodeError as e:
        yield e


def member_metadata(data: bytes) -> list[tuple[str | None, str]]:
    """Target URI and payload of the metadata records of a stored member; none
    if it does not decode. Other records are told by their first bytes alone."""
    try:
        head = zlib.decompressobj(31).decompress(data, 4096)
        end = head.find(b"\r\n\r\n")
        if end >= 0 and b"metadata" not in head[:end].lower():
            return []
        records = [r for member in gunzip_members(data) for r in warc_records(member)]
    except (DecodeError, zlib.error):
        return []
    return [(url, payload.decode("utf-8", "ignore")) for kind, url, payload in records if kind == "metadata"]


def _gunzip_prefix(data: bytes) -> tuple[bytes, bool]:
    """Decompress as much of one gzip member as possible.

    Returns the output and whether the data was exactly one complete member
    with a correct checksum. Output decoded before an error is kept.
    """
    d = zlib.decompressobj(31)
    out = bytearray()
    view = memoryview(data)
    fed, step = 0, 8192
    while fed < len(view) and not d.eof:
        before = d.copy()
        try:
            out += d.decompress(view[fed : fed + step])
        except zlib.error:
            if step == 1:
                return bytes(out), False
            d, step = before, 1  # an error loses the output of its step: go on byte by byte
            continue
        fed = min(fed + step, len(view))
    return bytes(out), d.eof and not d.unused_data and fed == len(view)


def one_record(content: bytes) -> tuple[bool, str | None]:
    """Whether the content is exactly one well-formed WARC/1.0 record, and its
    type whenever the header block could be read."""
    eol = content.find(CRLF)
    end = content.find(b"\r\n\r\n")
    if not (eol >= 0 and content[:eol] == b"WARC/1.0" and end >= eol):
        return False, None
    try:
        fields = _header_fields(content[eol + 2 : end])
    except DecodeError:
        return False, None
    record_type = fields.get("warc-type")
    try:
        size = int(fields["content-length"])
    except (KeyError, ValueError):
        return False, record_type
    start = end + 4
    closed = content[start + size :] == b"\r\n\r\n"
    return size >= 0 and len(content) == start + size + 4 and closed, record_type


def member_check(data: bytes) -> tuple[bool, str | None]:
    """Check one stored member: exactly one complete gzip member with a
    correct checksum, holding exactly one well-formed WARC/1.0 record.

    Returns (ok, record_type); record_type is set whenever the WARC header
    block could be read.
    """
    content, gzip_ok = _gunzip_prefix(data)
    record_ok, record_type = one_record(content)
    return gzip_ok and record_ok, record_type
