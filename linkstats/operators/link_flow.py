"""Which kinds of websites link to which, and how far that exceeds chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("country", "category")


def link_flow_report(edges: DataFrame, sites: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Links between the values of each dimension.

    ``edges`` has source, target and n_links; ``sites`` has one row per website
    with the dimensions as columns. Returns dimension, from_value, to_value,
    n_links, n_pairs (pairs of websites) and lift: n_links over what it would be
    if every link chose its target regardless of where it comes from. NULL is a
    value of its own. Edges without a source are left out.
    """

    def end(side: str) -> DataFrame:
        return sites.select(F.col("website").alias(side), F.struct(*dimensions).alias(f"{side}_is"))

    known = edges.where("source != ''").join(end("source"), "source", "left").join(end("target"), "target", "left")
    pairs = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(f"source_is.{d}").alias("from_value"), F.col(f"target_is.{d}").alias("to_value")) for d in dimensions))
    flows = known.select("n_links", F.inline(pairs)).groupBy("dimension", "from_value", "to_value").agg(F.sum("n_links").alias("n_links"), F.count("*").alias("n_pairs"))

    def total(*by: str):
        return F.sum("n_links").over(Window.partitionBy("dimension", *by)).cast("double")

    return flows.withColumn("lift", F.col("n_links") * total() / (total("from_value") * total("to_value")))
