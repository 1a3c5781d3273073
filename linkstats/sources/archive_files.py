"""Captures read straight from archive files in a folder, by byte range.

Tasks open the files through pyarrow's file systems, so the folder may be a
shared mount, HDFS or an object store. Only the named ranges are read.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from linkstats.sources.archives import decode_content

#: Spark holds no longer value than this.
MAX_RANGE_BYTES = (1 << 31) - (1 << 20)
_BATCH_BYTES = 16 << 20


def folder_uri(folder: str) -> str:
    """A folder name as pyarrow reads it; Hadoop writes local ones as 'file:/x'."""
    return re.sub(r"^file:/+", "/", folder)


def _reader(folder: str, with_bytes: bool):
    longest, batch_bytes = MAX_RANGE_BYTES, _BATCH_BYTES

    def run(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        name = file = None
        size = -1
        for batch in batches:
            rows, values, held = [], [], 0

            def part():
                kind = pa.binary() if with_bytes else pa.string()
                taken = batch.take(pa.array(rows, pa.int64()))
                return pa.RecordBatch.from_arrays([*taken.columns, pa.array(values, kind)], [*batch.schema.names, "found"])

            places = zip(*(batch.column(c).to_pylist() for c in ("filename", "start", "length")))
            for i, (wanted, start, length) in enumerate(places):
                if wanted != name:
                    if file is not None:
                        file.close()
                    name, file, size = wanted, None, -1
                    inside = not wanted.startswith("/") and ".." not in wanted.split("/")
                    if inside:
                        info = store.get_file_info(f"{root}/{wanted}")
                        size = info.size if info.type == fs.FileType.File else -1
                error = (
                    "no archive file" if size < 0
                    else "range outside the archive file" if start < 0 or start + length > size
                    else "range too long" if length > longest
                    else None
                )
                if (error is None) != with_bytes:
                    continue
                if with_bytes:
                    file = file or store.open_input_file(f"{root}/{name}")
                    file.seek(start)
                    error = file.read(length)
                    held += length
                rows.append(i)
                values.append(error)
                if held >= batch_bytes:
                    yield part()
                    rows, values, held = [], [], 0
            if rows:
                yield part()
        if file is not None:
            file.close()

    return run


def archive_file_records(captures: DataFrame, folder: str) -> DataFrame:
    """WARC records of captures, read from the archive files in ``folder``.

    ``captures`` has crawl_id, seq, filename (relative to the folder), offset
    (passed through), ``start`` (where the capture begins in the file) and
    length. A capture without a file, or with a range that is not wholly in
    it, gives one row with an error; the others give their records, and an
    error row where decoding stops. Captures are sorted by place, so a file's
    ranges are read in order, and a much-used file is split over tasks.
    """
    keys = ["crawl_id", "seq", "filename", "offset"]
    placed = captures.select(*keys, "start", "length").repartitionByRange("filename", "start")
    placed = placed.sortWithinPartitions("filename", "start")

    def found(with_bytes):
        kind = BinaryType() if with_bytes else StringType()
        schema = StructType([*placed.schema.fields, StructField("found", kind)])
        return placed.mapInArrow(_reader(folder_uri(folder), with_bytes), schema)

    columns = [*keys, "rec_no", "record_type", "url", "html", "error"]
    records = decode_content(found(True).select(*keys, "found"), "found").select(*columns)
    unread = found(False).select(*keys, F.col("found").alias("error"))
    return records.unionByName(unread, allowMissingColumns=True)
