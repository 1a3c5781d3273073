"""Finding the innermost of nested ranges around each point, by one sorted sweep."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.sources.workspace import checkpoint_root


def _sweeper(opened: dict[int, list[tuple]], value_type: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            points, values = [], []
            for i, (part, key, until, value) in enumerate(zip(*(batch[c].to_pylist() for c in ("part", "key", "until", "value")))):
                if stack is None:
                    stack = list(opened.get(part, []))
                while stack and stack[-1][0] <= key:
                    stack.pop()
                if until is not None:
                    stack.append((until, value))
                elif stack:
                    points.append(i)
                    values.append(stack[-1][1])
            yield pa.RecordBatch.from_arrays([batch["point"].take(pa.array(points, pa.int64())), pa.array(values, value_type)], ["point", "value"])

    return run


def innermost(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """The value of the innermost range that holds each point: point, value. Points in no range are left out.

    ``ranges`` has key, until (the first key after the range) and value, a
    text. Two ranges may nest but not overlap otherwise. ``points`` has key and
    point, which is passed through.

    Ranges and points are sorted together and dealt by key, so each task keeps
    only the ranges that are open at its place. Those that reach into later
    partitions are handed on to them: as many as ranges nest, for each partition.
    """
    checkpoint_root(ranges.sparkSession)
    rows = ranges.select("key", "until", "value").unionByName(points.select("key", "point"), allowMissingColumns=True)
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", F.desc_nulls_last("until"))
    rows = rows.withColumn("part", F.spark_partition_id()).checkpoint()
    firsts = rows.groupBy("part").agg(F.min("key").alias("first"))
    following = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("following"))
    reaching = rows.join(F.broadcast(following), "part").where(F.col("until") > F.col("following")).select("part", "key", "until", "value")
    later = F.broadcast(firsts.withColumnRenamed("part", "into"))
    handed = reaching.join(later, (F.col("into") > F.col("part")) & (F.col("until") > F.col("first")))
    opened = defaultdict(list)
    for r in handed.orderBy("into", "key", F.desc("until")).collect():
        opened[r.into].append((r.until, r.value))
    return rows.mapInArrow(_sweeper(dict(opened), pa.string()), f"point {points.schema['point'].dataType.simpleString()}, value string")
