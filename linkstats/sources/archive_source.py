"""A folder of archive files as a Spark data source.

    register(spark)
    records = spark.read.format("warc_folder").load("s3://bucket/archives")
    records.where("filename = 'a/b.warc.gz'")  # reads that file alone

Each file is one task's work unless the option ``parts`` names a table that
says where files can be cut. ``archive_parts`` makes that table, and
``archive_folder_scan`` does both.

A file can only be cut where reading it from the start would come by, and a
page may hold bytes that look like the start of a member. So every part is
first walked from the first start in it. Where the part before it leads to
another place, the part is walked again from there. After that all parts start
where they would if the file were read in one go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from linkstats.sources.archive_files import folder_uri
from linkstats.sources.archive_scan import ArchiveFile
from linkstats.sources.workspace import checkpoint_root, fresh_dir

PART_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20
_COLUMNS = pa.schema(
    [("filename", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *((c, pa.string()) for c in ("record_type", "url", "html", "error"))]
)


def archive_files(folder: str) -> list[tuple[str, int]]:
    """Relative path and size of every file under the folder."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder_uri(folder))
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    names = ((f.path.removeprefix(root).lstrip("/"), f.size) for f in found if f.type == fs.FileType.File)
    return sorted((name, size) for name, size in names if not any(part[0] in "._" for part in name.split("/")))


@dataclass
class Pieces(InputPartition):
    """Files, or parts of them, that one task reads: name, first and end byte."""

    pieces: list[tuple[str, int, int]]


class ArchiveFolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder, self.parts = folder_uri(options["path"]), options.get("parts")
        self.names: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Note which files are asked for. Spark still applies all filters itself."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("filename",):
                wanted = set(f.value) if isinstance(f, In) else {f.value}
                self.names = wanted if self.names is None else self.names & wanted
            yield f

    def partitions(self) -> list[Pieces]:
        pieces = [(name, 0, size) for name, size in archive_files(self.folder)]
        if self.parts:
            from pyarrow import dataset

            cut = dataset.dataset(folder_uri(self.parts), format="parquet").to_table(columns=["filename", "start", "until"])
            cut = list(zip(*(column.to_pylist() for column in cut.columns)))
            names = {name for name, _, _ in cut}
            pieces = sorted([p for p in pieces if p[0] not in names] + cut)
        tasks, held = [], PART_BYTES
        for name, start, until in pieces:
            if until > start and (self.names is None or name in self.names):
                if held + until - start > PART_BYTES or self.parts and start:
                    tasks.append(Pieces([]))
                    held = 0
                tasks[-1].pieces.append((name, start, until))
                held += until - start
        return tasks or [Pieces([])]

    def read(self, partition: Pieces) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(self.folder)
        rows, held = [], 0
        for name, start, until in partition.pieces:
            with store.open_input_file(f"{root}/{name}") as file:
                for place, length, record in ArchiveFile(file).walk(start, until):
                    found = (record.record_type, record.url, record.html, None) if record else (None, None, None, "no sound WARC member starts here")
                    rows.append((name, place, length, *found))
                    held += 200 + len(found[2] or "")
                    if held >= _BATCH_BYTES:
                        yield _batch(rows, _COLUMNS)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, _COLUMNS)


class ArchiveFolder(DataSource):
    """Records of archive files: filename, offset, length, record_type, url, html and error."""

    @classmethod
    def name(cls) -> str:
        return "warc_folder"

    def schema(self) -> str:
        return "filename string, offset bigint, length bigint, record_type string, url string, html string, error string"

    def reader(self, schema) -> ArchiveFolderReader:
        return ArchiveFolderReader(dict(self.options))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def register(spark: SparkSession) -> None:
    """Make ``warc_folder`` known to the session, and let it see filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveFolder)


def _walker(folder: str):
    schema = pa.schema([("filename", pa.string()), ("start", pa.int64()), ("until", pa.int64()), ("places", pa.list_(pa.int64())), ("next", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, until, entry in zip(*(batch[c].to_pylist() for c in ("filename", "start", "until", "entry"))):
                with store.open_input_file(f"{root}/{name}") as file:
                    archive, places, after = ArchiveFile(file), [], entry
                    for place, length, _ in archive.walk(archive.next_start(start, until) if entry is None else entry, until):
                        places.append(place)
                        after = None if length is None else place + length
                yield _batch([(name, start, until, places, after)], schema)

    return run


def _join_parts(parts: pa.Table) -> pa.Table:
    """Follow a file through its parts: where reading enters each one, or from where a part has to be walked again."""
    place, rows = 0, []
    for part in parts.sort_by("start").to_pylist():
        entry = again = None
        if place is None or place in part["places"]:
            entry = place if place is not None else next(iter(part["places"]), None)
            place = part["next"] if part["places"] else None
        elif place < part["until"]:
            again = place
        rows.append((part["filename"], part["start"], part["until"], entry, again))
        if again is not None:
            break
    kinds = pa.schema([("filename", pa.string()), *((c, pa.int64()) for c in ("start", "until", "entry", "again"))])
    return pa.Table.from_batches([_batch(rows, kinds)])


def archive_parts(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame | None:
    """Parts of about ``part_bytes`` in which the larger files can be read: filename, start, until.

    None if no file is larger. Each part starts where reading the file from
    its first byte comes by.
    """
    large = [(name, size) for name, size in archive_files(folder) if size > part_bytes]
    if not large:
        return None
    checkpoint_root(spark)
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(part_bytes).cast("bigint"))).alias("start")
    todo = spark.createDataFrame(large, "filename string, size bigint").select("filename", "size", starts)
    todo = todo.select("filename", "start", F.least(F.col("start") + part_bytes, "size").alias("until"), F.when(F.col("start") == 0, 0).cast("bigint").alias("entry"))
    walked = None
    while True:
        n_parts = todo.count()
        new = todo.repartition(n_parts, "filename", "start").mapInArrow(_walker(folder_uri(folder)), "filename string, start bigint, until bigint, places array<bigint>, next bigint")
        walked = (new if walked is None else walked.join(todo, ["filename", "start"], "left_anti").select(new.columns).union(new)).checkpoint()
        joined = walked.groupBy("filename").applyInArrow(_join_parts, "filename string, start bigint, until bigint, entry bigint, again bigint").checkpoint()
        todo = joined.where("again is not null").select("filename", "start", "until", F.col("again").alias("entry"))
        if todo.isEmpty():
            break
    sizes = walked.groupBy("filename").agg(F.max("until").alias("size"))
    following = F.lead("entry").over(Window.partitionBy("filename").orderBy("entry"))
    found = joined.where("entry is not null").withColumn("following", following).join(sizes, "filename")
    return found.select("filename", F.col("entry").alias("start"), F.coalesce("following", "size").alias("until"))


def archive_folder_scan(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every record of the archive files in ``folder``, once each, and one row with an error where a file is damaged.

    Columns: filename (relative to the folder), offset, length (stored bytes),
    record_type, url, html (response bodies) and error. Files larger than
    ``part_bytes`` are read in parts at once; the result is the same however
    they are cut. A filter on filename leaves other files unread.
    """
    register(spark)
    reader, parts = spark.read.format("warc_folder"), archive_parts(spark, folder, part_bytes)
    if parts is not None:
        where = fresh_dir(spark, "archive-parts")
        parts.write.parquet(where)
        reader = reader.option("parts", where)
    return reader.load(folder)
