"""Joined reads and equal units against a loop over all ranges."""

from __future__ import annotations

import random
from collections import defaultdict

from linkstats.operators.read_plan import archive_read_plan


def expected_reads(ranges, max_gap, max_bytes):
    """The read (first and last byte) of each (file, first, last)."""
    reads, current = [], None
    for name, first, last in sorted(ranges):
        if current and current[0] == name and first - current[2] - 1 <= max_gap and max(current[2], last) - current[1] + 1 <= max_bytes:
            current[2] = max(current[2], last)
        else:
            current = [name, first, last, []]
            reads.append(current)
        current[3].append((name, first, last))
    return {one: (read[1], read[2]) for read in reads for one in read[3]}


def test_equals_a_loop(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):  # one file has most of the captures, and some ranges are longer than a read may be
        name = rng.choice(["hot"] * 6 + ["a", "b", "c"])
        first = 2**32 + rng.randrange(400_000)
        rows.append((i % 900, name, first, rng.choice([10, 300, 300, 2_000, 9_000])))
    rows += [(1, "z", 0, 100), (1, "z", 0, 9_000), (1, "z", 0, 100)]
    captures = spark.createDataFrame(rows, "seq long, filename string, offset long, length long")
    got = archive_read_plan(captures, max_gap=50, max_bytes=5_000, n_units=7).collect()
    want = expected_reads({(name, first, first + n - 1) for _, name, first, n in rows}, 50, 5_000)
    assert sorted(r[:4] for r in map(tuple, got)) == sorted(rows)
    units, sizes = defaultdict(set), defaultdict(int)
    for r in got:
        assert (r.read_start, r.read_end) == want[r.filename, r.offset, r.offset + r.length - 1]
        units[r.filename, r.read_start, r.read_end].add(r.unit)
    assert all(len(u) == 1 for u in units.values())
    for (_, first, last), (unit,) in units.items():
        sizes[unit] += last - first + 1
    longest = max(last - first + 1 for _, first, last in units)
    assert set(sizes) == set(range(7)) and max(sizes.values()) <= sum(sizes.values()) / 7 + longest
    assert max(sizes.values()) <= 2 * sorted(sizes.values())[3]


def test_no_captures(spark):
    assert archive_read_plan(spark.createDataFrame([], "seq long, filename string, offset long, length long")).count() == 0
