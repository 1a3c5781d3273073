"""Global ordering helpers that never funnel all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.sources.workspace import checkpoint_root


def numbered_in_order(df: DataFrame, order: list[Column], name: str = "rank", within: str | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based row number in the global ``order`` (ties by the given
    columns only), without an unpartitioned window. With ``within``, each
    value of that column, which may not be NULL, has numbers of its own.
    ``kind`` is the number's type.

    The rows are range-partitioned and sorted, then checkpointed so the
    partitions are fixed; each partition numbers its own rows and adds the
    row counts of the partitions before it (one small row per partition and
    group, broadcast). The checkpoint goes to the session's checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group = [within] if within else []
    fixed = df.orderBy(*group, *order).checkpoint(eager=True)
    with_pid = fixed.withColumn("_pid", F.spark_partition_id())
    sizes = with_pid.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    numbered = with_pid.withColumn("_local", F.row_number().over(local))
    out = numbered.join(F.broadcast(offsets), ["_pid", *group]).withColumn(
        name, (F.col("_before") + F.col("_local")).cast(kind)
    )
    return out.drop("_pid", "_local", "_before")


def summed_in_order(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of the whole-number column ``value`` over all rows before each row in the global ``order``.

    Works like ``numbered_in_order``: every partition sums its own rows and
    adds the totals of the partitions before it.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = fixed.groupBy("_pid").agg(F.sum(value).alias("_sum")).select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = fixed.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    return summed.join(F.broadcast(totals), "_pid").withColumn(name, F.col("_before") + F.col("_local")).drop("_pid", "_local", "_before")
