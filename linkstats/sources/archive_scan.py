"""Whole archive files without an index: finding where their gzip members start, also in the middle of a file.

An archive file is read from its first byte. Where a sound member starts
(one complete gzip member that holds one well-formed WARC record), reading
goes on right after it. Elsewhere there is damage, and reading goes on at the
next byte where a gzip member starts whose content begins like a WARC record.

These helpers read through an open file and hold one member at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from linkstats.sources import warc

GZIP_START = b"\x1f\x8b\x08"
RECORD_START = b"WARC/1.0"
_WINDOW = 1 << 20
_STEP = 1 << 15


class ArchiveFile:
    """Members of one open archive file, by their place."""

    def __init__(self, file) -> None:
        self.file, self.base, self.window = file, 0, b""

    def bytes_at(self, place: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``place`` on; empty at the end of the file."""
        if not self.base <= place <= self.base + len(self.window) - n:
            self.file.seek(place)
            self.base, self.window = place, self.file.read(max(n, _WINDOW))
        return self.window[place - self.base : place - self.base + n]

    def _inflate(self, place: int) -> tuple[bytes, int] | None:
        """Content and stored length of the gzip member at ``place``, or None if it is damaged."""
        inflate, parts, at = zlib.decompressobj(31), [], place
        while not inflate.eof:
            data = self.bytes_at(at, _STEP)
            if not data:
                return None
            try:
                parts.append(inflate.decompress(data))
            except zlib.error:
                return None
            at += len(data)
        return b"".join(parts), at - len(inflate.unused_data) - place

    def _begins_record(self, place: int) -> bool:
        """Whether a gzip member at ``place`` begins like a record, whatever follows."""
        inflate, content, data = zlib.decompressobj(31), b"", b""
        while len(content) < len(RECORD_START) and not inflate.eof:
            data = inflate.unconsumed_tail or self.bytes_at(place, 512)
            place += 0 if inflate.unconsumed_tail else len(data)
            if not data:
                return False
            try:
                content += inflate.decompress(data, len(RECORD_START) - len(content))
            except zlib.error:
                return False
        return content == RECORD_START

    def member(self, place: int) -> tuple[int, warc.Record] | None:
        """Stored length and record of the sound member that starts at ``place``, or None."""
        found = self._inflate(place) if self._begins_record(place) else None
        if found is None or not warc.one_record(found[0])[0]:
            return None
        try:
            (record,) = (warc.decode_record(*parts) for parts in warc.warc_records(found[0]))
        except warc.DecodeError:
            return None
        return found[1], record

    def next_start(self, place: int, end: int) -> int | None:
        """The first byte from ``place`` to before ``end`` where a gzip member begins like a record."""
        while place < end:
            data = self.bytes_at(place, _WINDOW)
            at = data.find(GZIP_START)
            if at < 0:
                if len(data) < _WINDOW:
                    return None
                place += len(data) - len(GZIP_START) + 1
                continue
            place += at
            if place >= end:
                return None
            if self._begins_record(place):
                return place
            place += 1
        return None

    def walk(self, place: int | None, end: int) -> Iterator[tuple[int, int | None, warc.Record | None]]:
        """Every place before ``end`` that reading comes to, with the sound member there, or None for damage."""
        while place is not None and place < end:
            found = self.member(place)
            if found:
                yield place, *found
                place += found[0]
            else:
                yield place, None, None
                place = self.next_start(place + 1, end)
