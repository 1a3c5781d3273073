"""Mixing document sources to target weights by repeating documents.

Words are summed per source and every source gets a target number of words.
Its repetition rate is target over size: each document is taken floor(rate)
times, plus once more when a coin seeded by a hash of the document says so,
with the fraction of the rate as its probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.sources.workspace import checkpoint_root

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Source rates are sent to all tasks up to this many sources, and joined by source beyond it.
BROADCAST_SOURCES = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Target words of each source: columns source, source_size, target.

    ``sizes`` has one row per source: source, source_size. In order of
    their names (code points, null last) sources weigh ``weights``,
    repeating, and share the sum of all sizes. No target exceeds ``most``
    times the source's size; what is cut off is shared by the others by
    weight. Sources that meet the limit are those with the least limit per
    weight, so running sums in that order find them without iteration.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    rows = (
        rows.withColumn("all", F.sum("source_size").over(every))
        .withColumn("left", F.col("all") - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
        .withColumn("weights", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("weight") * F.col("left") / F.col("weights") >= F.col("limit"))
    )
    rest = F.col("all") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("weight") * rest / open_weight, "limit"))
    return rows.select("source", "source_size", target.alias("target"))


def _with_copies(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], most: float, seed: int) -> DataFrame:
    """Columns row (all of a document's), size, source_size, target and copies."""
    checkpoint_root(docs.sparkSession)
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long")
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, most).checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("of"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("hash"),
    )
    rate = F.when(F.col("source_size") == 0, 1.0).otherwise(F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    coin = F.shiftrightunsigned("hash", 11) * F.lit(2.0**-53)
    return (
        rows.join(targets, rows["of"].eqNullSafe(targets["source"]))
        .withColumn("rate", rate)
        .withColumn("copies", (F.floor("rate") + (coin < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mix_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``id_col``, size (its words), source_size
    and target (words of its source, there and in the mix), copies, and
    taken (size times copies). Null texts have no words. Null is a source
    like any other. Documents of a source without words are taken once.
    Rows that repeat id and text share their coin. The same rows, weights
    and seed always give the same mix.
    """
    rows = _with_copies(docs.select(id_col, text_col, source_col), id_col, text_col, source_col, weights, most, seed)
    return rows.select(
        F.col("row")[id_col].alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17,
) -> DataFrame:
    """The mix itself: each document as often as ``mix_plan`` says, all columns unchanged."""
    rows = _with_copies(docs, id_col, text_col, source_col, weights, most, seed).where("copies > 0")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each of the ``documents``."""
    return mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
