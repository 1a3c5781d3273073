"""Stream sources, per-batch commits and the run-to-end driver of the jobs.

Every streaming job here keeps its progress in a Structured Streaming
checkpoint folder and commits each micro-batch's output with dynamic
partition overwrite into a partition named for the batch id. Spark records
a batch's input files before running it and replays exactly that batch
after a stop, so the replay replaces the partition the stopped run may have
left instead of adding to it: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.sources.link_table import _fs, path_exists
from linkstats.sources.tables import SCHEMAS, table_path


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is watched as it is. A single Parquet file is given as a
    one-file glob, since the file source wants a folder or a pattern.
    """
    path = path.rstrip("/")
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of table ``name`` (schema as in ``SCHEMAS``) from a
    Parquet file or a folder that new files are added to."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name, max_files_per_trigger)


def commit_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of the Parquet folder
    ``path``, replacing that partition if a stopped run left one."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batches of a folder written by ``commit_batch``; no
    rows (with ``schema`` plus batch_id) when nothing was committed yet."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer on ``checkpoint`` and process what is there.

    The query runs with the available-now trigger: it ends once every file
    present at its start is processed, in as many micro-batches as the
    source's rate limit gives. A later call with the same checkpoint goes on
    with the files added since, or replays a batch a stop cut short.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
