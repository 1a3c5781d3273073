"""Archive byte-range fetch and WARC record decoding as Spark operators.

``archive_range_fetch`` reads each capture's byte range out of the stored
archive members with joins, never on the driver: members and ranges are cut
into fixed-size offset buckets so the join is an equi-join on
(filename, bucket) instead of a per-file range scan, and each range's pieces
are reassembled with built-in array functions.

Decoding gzip and WARC framing has no Spark expression, so
``decode_content`` and ``decode_members`` run the standard-library decoder of
``warc`` inside ``mapInArrow``: one Python pass per Arrow batch on the
executors, output batches bounded in bytes. The helper module is pickled by
value, so executors need not have this package installed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from linkstats.sources import warc as _warc

cloudpickle.register_pickle_by_value(_warc)

# Offset bucket size for the range join. Ranges and members usually lie in
# one bucket; a member or range is repeated once per extra bucket it spans.
BUCKET_BYTES = 1 << 16

# Target bytes of HTML per Arrow output batch of the decoder.
_OUT_BATCH_BYTES = 16 << 20

RECORD_FIELDS = [
    StructField("rec_no", IntegerType(), True),
    StructField("record_type", StringType(), True),
    StructField("url", StringType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("html", StringType(), True),
    StructField("body_bytes", LongType(), True),
    StructField("text_bytes", LongType(), True),
    StructField("error", StringType(), True),
]

_RECORD_ARROW = pa.schema(
    [
        ("rec_no", pa.int32()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("http_status", pa.int32()),
        ("html", pa.string()),
        ("body_bytes", pa.int64()),
        ("text_bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


def _bucket_span(start, end):
    b = F.lit(BUCKET_BYTES)
    return F.sequence(F.floor(start / b).cast("bigint"), F.floor(end / b).cast("bigint"))


def member_extents(members: DataFrame) -> DataFrame:
    """First and last stored byte per archive file (one small row per file)."""
    return members.groupBy("filename").agg(
        F.min("offset").alias("_first"),
        F.max(F.col("offset") + F.col("length") - 1).alias("_last"),
    )


def _counted(locators: DataFrame) -> DataFrame:
    """Distinct locator rows with how often each occurs, as ``copies``."""
    return locators.groupBy(*locators.columns).agg(F.count(F.lit(1)).alias("copies"))


def _assemble(loc: DataFrame, members: DataFrame, with_bytes: bool) -> DataFrame:
    """Find the stored pieces of the range of each counted locator row and
    check that they cover it.

    Returns the locator columns, ``copies``, ``stored`` (every byte of the
    range is stored), ``has_file`` and, with ``with_bytes``, ``content``.
    """
    cols = [c for c in loc.columns if c != "copies"]
    files = loc.select("filename").distinct()
    loc = loc.withColumn("_rs", F.col("offset")).withColumn("_re", F.col("offset") + F.col("length") - 1)
    loc = loc.join(member_extents(members), "filename", "left")
    in_extent = F.coalesce((F.col("_rs") >= F.col("_first")) & (F.col("_re") <= F.col("_last")), F.lit(False))
    has_file = F.col("_first").isNotNull()

    outside = loc.where(~in_extent).select(
        *cols, "copies", F.lit(False).alias("stored"), has_file.alias("has_file"),
        *([F.lit(None).cast("binary").alias("content")] if with_bytes else []),
    )
    cand = loc.where(in_extent).select(
        *cols, "copies", "_rs", "_re", F.explode(_bucket_span(F.col("_rs"), F.col("_re"))).alias("_bucket")
    )
    m_end = F.col("offset") + F.col("length") - 1
    if with_bytes:  # leave members of other files out before their bytes move
        members = members.join(files, "filename", "left_semi")
    mem = members.where(F.col("length") > 0).select(
        F.col("filename").alias("_m_file"),
        F.col("offset").alias("_m_off"),
        m_end.alias("_m_end"),
        *([F.col("member").alias("_m_bytes")] if with_bytes else []),
        F.explode(_bucket_span(F.col("offset"), m_end)).alias("_m_bucket"),
    )
    b = F.lit(BUCKET_BYTES)
    first_common_bucket = F.greatest(F.floor(F.col("_rs") / b), F.floor(F.col("_m_off") / b)).cast("bigint")
    on = (
        (F.col("filename") == F.col("_m_file"))
        & (F.col("_bucket") == F.col("_m_bucket"))
        & (F.col("_m_off") <= F.col("_re"))
        & (F.col("_m_end") >= F.col("_rs"))
        & (F.col("_bucket") == first_common_bucket)
    )
    pairs = cand.join(mem, on, "left")
    ps = F.greatest(F.col("_rs"), F.col("_m_off"))
    pe = F.least(F.col("_re"), F.col("_m_end"))
    fields = [ps.alias("ps"), pe.alias("pe")]
    if with_bytes:
        fields.append(
            F.substring(
                F.col("_m_bytes"), (ps - F.col("_m_off") + 1).cast("int"), (pe - ps + 1).cast("int")
            ).alias("bytes")
        )
    piece = F.when(F.col("_m_off").isNotNull(), F.struct(*fields))
    grouped = pairs.groupBy(*cols, "copies", "_rs", "_re").agg(F.array_sort(F.collect_list(piece)).alias("_pieces"))
    p = F.col("_pieces")
    n = F.size(p)
    contiguous = F.forall(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i >= n) | (p[i]["ps"] == p[i - 1]["pe"] + 1),
    )
    covered = F.coalesce(
        (n > 0)
        & (F.element_at(p, 1)["ps"] == F.col("_rs"))
        & (F.element_at(p, -1)["pe"] == F.col("_re"))
        & contiguous,
        F.lit(False),
    )
    extra = []
    if with_bytes:
        content = F.aggregate(p, F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["bytes"]))
        extra = [F.when(covered, content).alias("content")]
    inside = grouped.select(*cols, "copies", covered.alias("stored"), F.lit(True).alias("has_file"), *extra)
    return inside.unionByName(outside)


def range_coverage(locators: DataFrame, members: DataFrame) -> DataFrame:
    """Per distinct locator row (with ``copies``): ``stored`` when every byte
    of its range is stored, and ``has_file`` when its file has any stored
    member. Reads no member bytes."""
    return _assemble(_counted(locators), members.select("filename", "offset", "length"), with_bytes=False)


def archive_range_fetch(locators: DataFrame, members: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Read each locator's byte range [offset, offset + length - 1] from the
    stored members of its file.

    ``locators`` needs filename, offset and length; all its columns are passed
    through. ``members`` is the warc_members table. A range whose every byte
    is stored gets status 206 and its bytes as ``content``; otherwise status
    416, NULL content and an ``error``. Exact repeated locator rows are
    fetched once; with ``keep_copies`` they come back as one row with a
    ``copies`` count, else as repeated rows.

    Members of other files are left out before any bytes move. Members and
    ranges are cut into offset buckets of ``BUCKET_BYTES`` so the join is an
    equi-join on (filename, bucket); a pair meets once, in the first bucket
    both span. Ranges outside a file's stored extent never enter the join, so
    a bogus length cannot multiply rows. The members' bytes are read once.
    """
    cols = locators.columns
    loc = _counted(locators)
    a = _assemble(loc, members, with_bytes=True)
    out = a.select(
        *cols,
        "copies",
        F.when(F.col("stored"), F.lit(206)).otherwise(F.lit(416)).alias("status"),
        "content",
        F.when(~F.col("has_file"), F.lit("no stored bytes for file"))
        .when(~F.col("stored"), F.lit("range not fully stored"))
        .alias("error"),
    )
    if keep_copies:
        return out
    return out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop(
        "_copy", "copies"
    )


def _decoder(pass_cols: list[str], content_col: str, partial: bool, keep_empty: bool):
    """Build the per-batch decode function for ``mapInArrow``."""
    warc = _warc
    out_schema_fields = list(_RECORD_ARROW)

    def run(batches):
        for batch in batches:
            contents = batch.column(content_col)
            passthrough = batch.select(pass_cols) if pass_cols else None
            idx: list[int] = []
            cols: dict[str, list] = {f.name: [] for f in out_schema_fields}
            size = 0

            def flush():
                arrays = [pa.array(cols[f.name], type=f.type) for f in out_schema_fields]
                names = [f.name for f in out_schema_fields]
                if passthrough is not None:
                    taken = passthrough.take(pa.array(idx, type=pa.int64()))
                    arrays = list(taken.columns) + arrays
                    names = list(pass_cols) + names
                return pa.RecordBatch.from_arrays(arrays, names=names)

            for i in range(len(contents)):
                data = contents[i].as_py()  # one at a time, as a batch may hold thousands of long ones
                if data is None:
                    if keep_empty:
                        idx.append(i)
                        for column in cols.values():
                            column.append(None)
                    continue
                rows = []
                failed = None
                for item in warc.decode_content(data):
                    if isinstance(item, Exception):
                        failed = str(item)
                    else:
                        rows.append(item)
                if failed is not None and not partial:
                    rows = []
                for rec_no, r in enumerate(rows):
                    idx.append(i)
                    cols["rec_no"].append(rec_no)
                    cols["record_type"].append(r.record_type)
                    cols["url"].append(r.url)
                    cols["http_status"].append(r.http_status)
                    cols["html"].append(r.html)
                    cols["body_bytes"].append(r.body_bytes)
                    cols["text_bytes"].append(r.text_bytes)
                    cols["error"].append(None)
                    size += r.body_bytes or 0
                if failed is not None:
                    idx.append(i)
                    cols["rec_no"].append(len(rows))
                    for name in ("record_type", "url", "http_status", "html", "body_bytes", "text_bytes"):
                        cols[name].append(None)
                    cols["error"].append(failed)
                if size >= _OUT_BATCH_BYTES:
                    yield flush()
                    idx = []
                    cols = {f.name: [] for f in out_schema_fields}
                    size = 0
            if idx:
                yield flush()

    return run


def decode_content(df: DataFrame, content_col: str = "content", partial: bool = True, keep_empty: bool = False) -> DataFrame:
    """One row per WARC record of each row's ``content`` bytes.

    ``content`` is read as consecutive gzip members of WARC records. Every
    other column is passed through; added are rec_no (from 0), record_type,
    url, http_status, html (response bodies only), body_bytes, text_bytes
    and error. Decoding stops at the first failure: with ``partial`` the
    records before it are kept and one error row follows; without, a failed
    row gives only its error row. Rows with NULL content give no rows, or with
    ``keep_empty`` one row without a record.
    """
    pass_cols = [c for c in df.columns if c != content_col]
    clash = {f.name for f in RECORD_FIELDS} & set(pass_cols)
    if clash:
        raise ValueError(f"columns {sorted(clash)} clash with decoded record columns")
    schema = StructType([df.schema[c] for c in pass_cols] + RECORD_FIELDS)
    return df.mapInArrow(_decoder(pass_cols, content_col, partial, keep_empty), schema)


def decode_members(members: DataFrame) -> DataFrame:
    """Decode each stored member on its own, without partial results.

    One row per record of members that decode, or one error row (rec_no 0,
    ``error`` set) per member that does not. Keys: filename, offset.
    """
    return decode_content(members.select("filename", "offset", "member"), "member", partial=False)


def _checker():
    warc = _warc

    def run(batches):
        for batch in batches:
            oks, types = [], []
            for data in batch.column("member").to_pylist():
                ok, rtype = warc.member_check(data or b"")
                oks.append(ok)
                types.append(rtype)
            rest = batch.select(["filename", "offset", "length"])
            yield pa.RecordBatch.from_arrays(
                list(rest.columns) + [pa.array(oks, pa.bool_()), pa.array(types, pa.string())],
                names=["filename", "offset", "length", "well_formed", "record_type"],
            )

    return run


def check_members(members: DataFrame) -> DataFrame:
    """Per stored member: filename, offset, length, well_formed (exactly one
    complete gzip member holding exactly one well-formed WARC/1.0 record) and
    record_type (when the header block was readable)."""
    schema = StructType(
        [
            StructField("filename", StringType(), True),
            StructField("offset", LongType(), True),
            StructField("length", LongType(), True),
            StructField("well_formed", BooleanType(), True),
            StructField("record_type", StringType(), True),
        ]
    )
    return members.select("filename", "offset", "length", "member").mapInArrow(_checker(), schema)


def metadata_records(members: DataFrame) -> DataFrame:
    """The metadata records of members that decode: filename, offset, url and
    payload, as text with invalid bytes dropped."""
    warc = _warc

    def run(batches):
        for batch in batches:
            at, url, payload = [], [], []
            for i, data in enumerate(batch.column("member").to_pylist()):
                for target, text in warc.member_metadata(data or b""):
                    at.append(i)
                    url.append(target)
                    payload.append(text)
            keys = batch.select(["filename", "offset"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(url, pa.string()), pa.array(payload, pa.string())], ["filename", "offset", "url", "payload"])

    return members.select("filename", "offset", "member").mapInArrow(run, "filename string, offset bigint, url string, payload string")
