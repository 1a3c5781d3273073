"""Word and shingle hashes of whole Arrow text columns, without per-row Python.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit and depend only on the word's
bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_ROWS = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Gaps between words of letters alone: every ASCII character but a-z and A-Z.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, row offsets into the bytes). Null
    texts are empty. A row longer than the limit is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), first + SLICE_ROWS, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each row's first word (with a closing entry)."""
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | cut))
    ends = np.flatnonzero(before & (~word | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def _power(name: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES), factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, read off one running sum over all bytes."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, n)[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", _INVERSE, n)[starts])


def shingles(words: np.ndarray, first_word: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row index and hash of every run of ``size`` words in a row.

    A row of fewer words has one shingle of all its words; a row without
    words has none.
    """
    n, counts = len(words), np.diff(first_word)
    padded = np.zeros(n + size, np.uint64)
    padded[:n] = words
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - first_word[:-1][row]
    left = counts[row] - place
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = padded[k : k + n] * np.uint64((2 * k + 1) * _BASE % (1 << 64))
        total += np.where(left > k, part, np.uint64(0))
    keep = (left >= size) | (place == 0)
    return row[keep], mix(total[keep])
