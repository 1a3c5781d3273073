"""Websites that are alike, judged by the sites that link to both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.sources.workspace import checkpoint_root

#: Sites that link to more websites than this are busy.
BUSY = 1_000


def related_websites(edges: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """The ``k`` websites most like each one: website, rank, related, n_shared, similarity.

    ``edges`` has source and target; repeats count once and '' is no site. Two
    websites are related if at least ``min_shared`` sites link to both;
    similarity is the share of those among all sites that link to either. Ties
    go to the smaller name.

    Pairs are counted over the sites that are not busy. They travel as one list
    per website and linking site, and are only told apart where they are
    counted. Busy sites would pair very many websites, so each website keeps a
    list of those linking to it, and the lists of a pair are compared instead.
    Pairs that share busy sites alone are looked for too: the rarest one they
    share is never among the ``min_shared - 1`` busiest of either website.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be 1 or more")
    checkpoint_root(edges.sparkSession)
    links = edges.where("source != '' and target != ''").select("source", "target").distinct().checkpoint()
    sizes = links.groupBy("target").agg(F.count("*").alias("n")).where(F.col("n") >= min_shared)
    # Numbers in the order of the names
    sites = sizes.orderBy("target").select(F.monotonically_increasing_id().alias("site"), "target", "n").checkpoint()
    placed = links.join(sites.select("site", "target"), "target").select("source", "site")
    fans = placed.groupBy("source").agg(F.count("*").alias("fans"))
    placed = placed.join(fans, "source").checkpoint()

    busiest = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("fans"), F.desc("source")))
    busy = placed.where(F.col("fans") > BUSY).withColumn("place", busiest).checkpoint()
    busy_lists = busy.groupBy("site").agg(F.collect_list("source").alias("busy"))
    counted = placed.where(F.col("fans") <= BUSY).select("source", "site", F.lit(1).alias("counts"))
    rare = busy.where(F.col("place") >= min_shared).select("source", "site", F.lit(0).alias("counts"))
    lists = counted.union(rare).groupBy("source", "counts").agg(F.sort_array(F.collect_list("site")).alias("sites"))
    later = lists.select("counts", "sites", F.posexplode("sites").alias("at", "a")).select(
        "a", "counts", F.slice("sites", F.col("at") + 2, F.size("sites")).alias("others")
    )
    pairs = later.repartition("a").select("a", "counts", F.explode("others").alias("b")).groupBy("a", "b").agg(F.sum("counts").alias("n"))

    about = sites.join(busy_lists, "site", "left").select("site", "n", "busy")
    of = lambda end: about.select(F.col("site").alias(end), F.col("n").alias(f"n_{end}"), F.col("busy").alias(f"busy_{end}"))
    both_busy = F.size(F.array_intersect("busy_a", "busy_b"))
    n_shared = F.col("n") + F.when(F.col("busy_a").isNotNull() & F.col("busy_b").isNotNull(), both_busy).otherwise(0)
    shared = (
        pairs.join(of("a"), "a")
        .where(F.col("n") + F.when(F.col("busy_a").isNull(), 0).otherwise(F.size("busy_a")) >= min_shared)
        .join(of("b"), "b")
        .select("a", "b", n_shared.alias("n_shared"), (F.col("n_a") + F.col("n_b")).alias("n_both"))
        .where(F.col("n_shared") >= min_shared)
        .select("a", "b", "n_shared", (F.col("n_shared") / (F.col("n_both") - F.col("n_shared"))).alias("similarity"))
        .checkpoint()
    )
    way = lambda one, other: shared.select(F.col(one).alias("one"), F.col(other).alias("other"), "n_shared", "similarity")
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("similarity"), "other"))
    ranked = way("a", "b").union(way("b", "a")).withColumn("rank", rank).where(F.col("rank") <= k)
    name = lambda end, column: sites.select(F.col("site").alias(end), F.col("target").alias(column))
    named = ranked.join(name("one", "website"), "one").join(name("other", "related"), "other")
    return named.select("website", "rank", "related", "n_shared", "similarity")
