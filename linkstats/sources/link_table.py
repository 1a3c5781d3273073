"""The link table: one text column ``link``, append only, never deduplicated.

Two storages are offered:

* ``LinkTable`` - Parquet data folders and a log of commit records. A batch
  counts once its record is written, after all of its data, so an append is
  all-or-nothing on any storage. The table may refer to rows that are stored
  elsewhere instead of copying them.
* JDBC (``jdbc_link_table_scan`` / ``jdbc_link_table_append``) - an existing
  database table read in parallel through explicit predicates, since a lone
  text column cannot serve as a numeric partition column.
"""

from __future__ import annotations

import re
import time
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

LINK_SCHEMA = StructType([StructField("link", StringType(), False)])
_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def _links_only(df: DataFrame, link_col: str | None) -> DataFrame:
    name = link_col or df.columns[0]
    return df.select(F.col(name).cast("string").alias("link")).where(F.col("link").isNotNull())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _stored(spark: SparkSession, paths: list[str]) -> tuple[int, int]:
    """How many bytes and files lie in the folders."""
    sums = [fs.getContentSummary(p) for fs, p in (_fs(spark, path) for path in paths)]
    return sum(s.getLength() for s in sums), sum(s.getFileCount() for s in sums)


#: Opening a smaller Parquet file with Spark's reader takes longer than reading it.
SMALL_FILE_BYTES = 1 << 20
SMALL_FILES_PER_TASK = 500


def _parquet_rows(schema: pa.Schema):
    """Turns whole Parquet files, given as ``content``, into their rows."""

    def run(batches):
        from pyarrow import parquet

        for batch in batches:
            for content in batch["content"]:
                file = parquet.ParquetFile(pa.BufferReader(content.as_buffer()), coerce_int96_timestamp_unit="us")
                yield from file.read(schema.names, use_threads=False).cast(schema).to_batches()

    return run


COMMIT_SCHEMA = "batch string, at bigint, paths array<string>, notes array<string>"


class LinkTable:
    """A link table made of committed batches.

    ``<root>/commits`` holds one record per commit: the batch id, the time,
    the folders with its rows, and notes of the job that wrote it. The
    latest record of a batch id counts, so writing an id again replaces
    that batch. Data without a record is left over from a stopped write and
    is never read. A ``schema`` with further columns than ``link`` may be given.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType = LINK_SCHEMA):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")

    def committed(self) -> dict[str, Row]:
        """The current commit record of each batch."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return {}
        records = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits").where("batch is not null")
        return {r.batch: r for r in sorted(records.collect(), key=lambda r: r["at"])}

    def commit(self, batch_id: str, paths: list[str], notes: list[str] | None = None) -> None:
        """Record that ``paths`` hold the rows of a batch."""
        self._commit([(batch_id, paths, notes or [])])

    def _commit(self, batches: list[tuple[str, list[str], list[str]]]) -> None:
        """Record several batches in one file, so that all of them count at once."""
        for batch_id, *_ in batches:
            if not _BATCH_ID.match(batch_id):
                raise ValueError(f"invalid batch id {batch_id!r}")
        at = time.time_ns()
        record = self.spark.createDataFrame([(b, at, paths, notes) for b, paths, notes in batches], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")

    def create(self, stored: str | None = None) -> "LinkTable":
        """Create the table if it is missing. It starts with the rows of the
        Parquet table at ``stored``, which stay where they are."""
        if "base" not in self.committed():
            self.commit("base", [stored] if stored else [])
        return self

    def append(self, df: DataFrame, batch_id: str | None = None, link_col: str | None = None) -> str:
        """Append the link column of ``df`` and return the batch's id.

        Rows are never deduplicated, and each call adds a batch of its own.
        A job that may repeat a write after a stop names its ``batch_id``:
        the same id again replaces that batch.
        """
        self.create()
        unique = uuid.uuid4().hex
        batch_id = batch_id or f"append-{unique}"
        path = f"{self.root}/data/{batch_id}-{unique[:12]}"
        _links_only(df, link_col).write.parquet(path)
        self.commit(batch_id, [path])
        return batch_id

    def compact(self, target_bytes: int = 128 << 20) -> DataFrame:
        """Rewrite the table into files of about ``target_bytes`` and return it.

        The new files replace the old ones in one commit: readers see the table
        before or after it, and a stop before it changes nothing. Batches keep
        their ids, so a resumed job still skips them, but their rows can no
        longer be read alone. Old files stay for readers that still use them.
        Run one compaction at a time.
        """
        old = {b: r for b, r in self.committed().items() if r.paths}
        if not old:
            return self.scan()
        paths = [p for r in old.values() for p in r.paths]
        size, n_files = _stored(self.spark, paths)
        rows = self._read_many(paths, n_files)
        while True:  # many small files take more bytes than large ones, so the first size may be too high
            files = max(1, round(size / target_bytes))
            name = f"compacted-{uuid.uuid4().hex}"
            path = f"{self.root}/data/{name}"
            rows.repartition(files).write.parquet(path)
            rows, (size, _) = self._read([path]), _stored(self.spark, [path])
            if files == 1 or size >= files * target_bytes / 2:
                break
        self._commit([(name, [path], []), *((b, [], list(r.notes or [])) for b, r in old.items())])
        return self.scan()

    def scan(self, prefix: str = "") -> DataFrame:
        """All committed rows, repeats kept, of the batches whose id starts with ``prefix``."""
        return self._read([p for b, r in self.committed().items() if b.startswith(prefix) for p in r.paths])

    def batch(self, batch_id: str) -> DataFrame:
        """The rows of one committed batch."""
        return self._read(self.committed()[batch_id].paths)

    def _read(self, paths: list[str], files: Column | None = None) -> DataFrame:
        """The rows in ``paths``, or only those in the ``files`` that meet a condition."""
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        rows = rows if files is None else rows.where(files)
        return rows.select(*self.schema.names).where(F.col("link").isNotNull())

    def _read_many(self, paths: list[str], n_files: int) -> DataFrame:
        """The rows in ``paths``, which may hold very many small files.

        Spark's Parquet reader sets itself up anew for each file and takes few files to a task. Here tasks load many small
        files as bytes and decode them with pyarrow. Larger files, and rows stored outside the table, are read as usual.
        """
        own = [p for p in paths if p.startswith(f"{self.root}/data/")]
        rest = self._read([p for p in paths if p not in set(own)])
        if not own:
            return rest
        small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        contents = self.spark.read.format("binaryFile").load(own).where(small).select("content")
        schema = StructType([StructField(f.name, f.dataType) for f in self.schema])
        dealt = contents.coalesce(max(1, n_files // SMALL_FILES_PER_TASK))
        rows = dealt.mapInArrow(_parquet_rows(to_arrow_schema(schema)), schema)
        return rows.where(F.col("link").isNotNull()).union(self._read(own, ~small)).union(rest)


def link_table_scan(links: DataFrame) -> DataFrame:
    """The whole link table, one row per stored row, column ``link``."""
    return links.select("link")


def jdbc_predicates(num_partitions: int, column: str = "link") -> list[str]:
    """Disjoint predicates that split a text-keyed table into parallel reads
    (every row satisfies exactly one; NULL lengths go to the first)."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be >= 1")
    preds = [f"MOD(LENGTH({column}), {num_partitions}) = {i}" for i in range(num_partitions)]
    preds[0] = f"({preds[0]} OR {column} IS NULL)"
    return preds


def _check_table_name(table: str) -> None:
    if not _TABLE_NAME.match(table):
        raise ValueError(f"invalid table name {table!r}")


def jdbc_link_table_scan(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, num_partitions: int = 8
) -> DataFrame:
    """Read a JDBC link table in ``num_partitions`` parallel queries."""
    _check_table_name(table)
    df = spark.read.jdbc(url, table, predicates=jdbc_predicates(num_partitions), properties=properties or {})
    first = df.columns[0]
    return df.select(F.col(first).alias("link"))


def jdbc_link_table_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    link_col: str | None = None,
    column_type: str | None = None,
) -> None:
    """Append links to a JDBC table, creating it (one NOT NULL text column)
    if missing. ``column_type`` overrides the created column's SQL type."""
    _check_table_name(table)
    links = _links_only(df, link_col)
    writer = links.write.mode("append")
    if column_type:
        writer = writer.option("createTableColumnTypes", f"link {column_type}")
    writer.jdbc(url, table, properties=properties or {})


def positioned_links(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet link table with where each is stored: ``file``
    (the data file's path) and ``row`` (its position in that file)."""
    df = spark.read.schema(LINK_SCHEMA).parquet(path)
    return df.select(
        "link",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
