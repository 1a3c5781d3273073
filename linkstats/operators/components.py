"""Connected components by repeated contraction of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.sources.workspace import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has source and target of one orderable type; direction, loops,
    repeats and edges with a null end do not matter. Returns node, component
    (the smallest node of the component). Nodes without another neighbour
    are not returned.

    Each round every node moves to the neighbour (or itself) of the lowest
    hash, and the edges are rewritten between the nodes moved to. That
    removes a constant share of the nodes, so the number of rounds grows
    with the logarithm of the graph's size and not with its longest path.
    Nodes with very many neighbours only meet partial aggregates and joins
    that adaptive execution splits. Rounds are checkpointed. Later rounds are
    small; their joins merge sorted rows all the same, as each broadcast table
    would stay in the driver's memory for a while.
    """
    checkpoint_root(edges.sparkSession)
    left = (
        edges.select("source", "target")
        .where(F.col("source") != F.col("target"))
        .select(F.least("source", "target").alias("source"), F.greatest("source", "target").alias("target"))
        .distinct()
        .checkpoint()
    )
    moves, turn = [], 0
    while left.take(1):
        both = left.union(left.select("target", "source"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn // 2), c).alias("h"), F.col(c).alias("n"))
        move = (
            both.groupBy("source")
            .agg(F.min(rank("target")).alias("best"))
            .select(F.col("source").alias("node"), F.least("best", rank("source"))["n"].alias("to"))
            .checkpoint()
        )
        moves.append(move)
        left = (
            left.join(move.select(F.col("node").alias("source"), F.col("to").alias("a")).hint("merge"), "source")
            .join(move.select(F.col("node").alias("target"), F.col("to").alias("b")).hint("merge"), "target")
            .where("a != b")
            .select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"))
            .distinct()
            .checkpoint()
        )
        turn += 1
    if not moves:
        return left.select(F.col("source").alias("node"), F.col("target").alias("component"))
    labels = moves.pop()
    while moves:
        last = labels.select(F.col("node").alias("to"), F.col("to").alias("end"))
        labels = moves.pop().join(last.hint("merge"), "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    labels = labels.checkpoint()
    least = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(least.hint("merge"), "to").select("node", "component")
