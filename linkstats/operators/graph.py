"""Iterative graph algorithms over the site link graph, as DataFrame loops.

Each iteration is a join of the edges with the current node values and an
aggregation per node. Every few iterations the values are checkpointed to
the session's checkpoint folder (reliably, so a lost executor does not lose
progress) and convergence is tested with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.operators.components import component_labels
from linkstats.sources.workspace import checkpoint_root


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("source").alias("node"))
        .union(edges.select(F.col("target").alias("node")))
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` has source and target; self loops are dropped and repeated
    edges count once. Iterates until no rank changes by more than ``tol``
    relative, and raises an error if that takes more than ``max_iter``
    iterations. Returns host, rank.

    Each iteration joins the out-edges with the current ranks and sums the
    contributions per target (one shuffle on target). The ranks are
    checkpointed every iteration, so the plan stays one iteration deep and
    a lost executor costs at most one iteration. The dangling mass and the
    largest relative change come back to the driver as one two-number
    aggregate per iteration.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("source", "target").where(F.col("source") != F.col("target")).distinct()
    nodes = graph_nodes(edges.select("source", "target")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "host string, rank double")
    outdeg = e.groupBy("source").agg(F.count(F.lit(1)).alias("outdeg"))
    links = (
        e.join(outdeg, "source")
        .select("source", "target", (F.lit(1.0) / F.col("outdeg")).alias("w"))
        .checkpoint(eager=True)
    )
    ranks = (
        nodes.join(outdeg.withColumnRenamed("source", "node"), "node", "left")
        .select(
            "node",
            F.col("outdeg").isNull().alias("dangling"),
            F.lit(1.0 / n).alias("rank"),
            F.lit(None).cast("double").alias("prev"),
        )
        .checkpoint(eager=True)
    )
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        stats = ranks.agg(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm"),
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")).alias("delta"),
        ).first()
        if stats["delta"] is not None and stats["delta"] <= tol:
            break
        spread = base + damping * stats["dm"] / n
        contrib = (
            links.join(ranks.select(F.col("node").alias("source"), "rank"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("_in"))
        )
        ranks = (
            ranks.join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                (F.lit(spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("prev"),
            )
            .checkpoint(eager=True)
        )
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} within {max_iter} iterations")
    return ranks.select(F.col("node").alias("host"), "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components: each host's component is the smallest host
    name (code point order) in it; size is the component's host count."""
    labels = component_labels(edges)
    hosts = graph_nodes(edges.select("source", "target")).join(labels, "node", "left")
    hosts = hosts.select("node", F.coalesce("component", "node").alias("component"))
    sizes = hosts.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return hosts.join(sizes, "component").select(F.col("node").alias("host"), "component", "size")
