"""Planning archive reads: neighbouring byte ranges become one read, and reads become units of equal work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.operators.ordering import summed_in_order

MAX_GAP = 4_096
MAX_BYTES = 65_536


def _merger(max_gap: int, max_bytes: int) -> Callable:
    """Number the reads, and give each range its read's number and first byte; ranges come sorted by file and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, number, read_start, read_end = None, 0, 0, 0
        for batch in batches:
            numbers, starts = [], []
            for of, first, last in zip(*(batch[c].to_pylist() for c in ("filename", "first", "last"))):
                joined = max(read_end, last)
                if of == name and first - read_end - 1 <= max_gap and joined - read_start < max_bytes:
                    read_end = joined
                else:
                    name, number, read_start, read_end = of, number + 1, first, last
                numbers.append(number)
                starts.append(read_start)
            found = [pa.array(numbers, pa.int64()), pa.array(starts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "number", "read_start"])

    return run


def merged_reads(captures: DataFrame, max_gap: int = MAX_GAP, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The distinct byte ranges (filename, offset, length) of captures with the read that each is part of.

    A range joins the read before it if at most ``max_gap`` bytes lie between
    them and the read does not get longer than ``max_bytes``. Adds read_start
    and read_end, the first and last byte of the read.
    """
    ranges = captures.select("filename", F.col("offset").alias("first"), (F.col("offset") + F.col("length") - 1).alias("last")).distinct()
    sorted_ranges = ranges.repartition("filename").sortWithinPartitions("filename", "first", "last")
    joined = sorted_ranges.mapInArrow(_merger(max_gap, max_bytes), "filename string, first bigint, last bigint, number bigint, read_start bigint")
    reads = joined.groupBy("filename", "number", "read_start").agg(F.max("last").alias("read_end"), F.collect_set(F.struct("first", "last")).alias("ranges"))
    return reads.select("filename", "read_start", "read_end", F.inline("ranges")).select(
        "filename", F.col("first").alias("offset"), (F.col("last") - F.col("first") + 1).alias("length"), "read_start", "read_end"
    )


def equal_units(pieces: DataFrame, order: list[str], n_bytes: str, n_units: int) -> DataFrame:
    """Add ``unit``, from 0 to ``n_units`` - 1: neighbouring pieces in ``order`` with about the same bytes each.

    No unit has more than its equal share and the longest piece.
    """
    summed = summed_in_order(pieces, [F.asc(c) for c in order], n_bytes, "bytes_before")
    total = summed.agg(F.max(F.col("bytes_before") + F.col(n_bytes))).first()[0] or 1
    unit = F.floor(F.col("bytes_before").cast("decimal(38,0)") * n_units / F.lit(total)).cast("int")
    return summed.withColumn("unit", F.least(unit, F.lit(n_units - 1))).drop("bytes_before")


def archive_read_plan(captures: DataFrame, max_gap: int = MAX_GAP, max_bytes: int = MAX_BYTES, n_units: int = 8) -> DataFrame:
    """Every capture with its read's first and last byte, and the work unit that makes the read."""
    ranges = merged_reads(captures, max_gap, max_bytes).checkpoint()
    reads = ranges.select("filename", "read_start", "read_end").distinct().withColumn("n_bytes", F.col("read_end") - F.col("read_start") + 1)
    units = equal_units(reads, ["filename", "read_start", "read_end"], "n_bytes", n_units).drop("n_bytes")
    planned = ranges.join(units, ["filename", "read_start", "read_end"])
    return captures.join(planned, ["filename", "offset", "length"]).select(*captures.columns, "read_start", "read_end", "unit")
