"""Upkeep of the link table and of the reports made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.functions.dates import age_in_years
from linkstats.operators import enrich as E
from linkstats.operators import websites as W
from linkstats.operators.links import link_website
from linkstats.operators.ordering import numbered_in_order
from linkstats.plans.common import out_folder, tables
from linkstats.plans.links import website_link_counts

DAY = 86_400


def retried_append_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The link batches without the copies that retried appends left.

    The highest attempt of a batch counts. One pass writes its rows to
    ``<out>/part=kept`` and those of earlier attempts to ``<out>/part=removed``;
    real repeats within an attempt stay. Returns the kept rows.
    """
    out = out_folder(spark, out_dir, "repaired-links")
    rows = tables(spark, data_dir).link_batches
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("_last"))
    part = F.when(F.col("attempt") == F.col("_last"), "kept").otherwise("removed")
    marked = rows.join(last, "batch_id").select(*rows.columns, part.alias("part"))
    marked.write.mode("overwrite").partitionBy("part").parquet(out)
    return spark.read.schema(marked.schema).parquet(out).where(F.col("part") == "kept").select(*rows.columns)


def website_report_history(
    spark: SparkSession, data_dir: str, history_dir: str | None = None, days: list[str] | None = None
) -> DataFrame:
    """Every website's link count and rank at the end of each day with appends.

    A day's snapshot is the full website report over all links appended until
    its last moment (UTC), with ages at that moment. Snapshots are partitions of
    ``history_dir``; ``days`` (such as '2026-06-14') limits the run to some of
    them, and only those are replaced. Links are counted once per day they came
    in and summed up over time, and each website is looked up once, not once a day.
    """
    out = out_folder(spark, history_dir, "report-history")
    t = tables(spark, data_dir)
    day = F.floor(F.unix_seconds("appended_at") / DAY).cast("int")
    added = (
        link_website(t.link_batches.select("link", day.alias("day")), "link")
        .groupBy("website", "day")
        .agg(F.count("*").alias("n"))
    )
    run_days = t.link_batches.select(day.alias("day"), F.date_from_unix_date(day).cast("string").alias("name")).distinct()
    chosen = sorted(r.day for r in run_days.where(F.col("day").isNotNull()).collect() if days is None or r.name in days)

    by_day = Window.partitionBy("website").orderBy("day")
    valid = F.filter(
        F.array(*map(F.lit, chosen)).cast("array<int>"),
        lambda d: (d >= F.col("day")) & (d < F.coalesce(F.col("until"), d + 1)),
    )
    totals = added.select(
        "website", "day", F.lead("day").over(by_day).alias("until"), F.sum("n").over(by_day).alias("n_links")
    ).select("website", "n_links", F.explode(valid).alias("day"))

    sites = E.enrich_websites(
        added.select("website").distinct(), ("country", "category"),
        host_ips=t.host_ips, ip_networks=t.ip_networks, site_categories=t.site_categories,
    )
    sites = E.matched_domain(sites, E.registered_domains(t.registrations), ["created"])
    midnight = F.timestamp_seconds((F.col("day") + 1) * DAY)
    report = totals.join(sites, "website").select(
        "website", "n_links", "country", "category", age_in_years(midnight, "created").alias("age"),
        F.date_from_unix_date("day").alias("snapshot_date"),
    )
    ranked = numbered_in_order(report, W.ranking_order(), "rank", within="snapshot_date")
    ranked = ranked.select("website", "n_links", "rank", "country", "category", "age", "snapshot_date")
    ranked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(out)
    return spark.read.schema(ranked.schema).parquet(out).select("snapshot_date", "website", "n_links", "rank")


def lookup_worklist(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The lookups still to be made for the next report, with the links that
    wait on each: website, lookup ('country', 'category' or 'age'), n_links.

    Spellings that differ only in case are one website. Names that no service
    can answer (empty, or with white space, port, user name, query, fragment or
    brackets) are left out. A category reply counts as an answer even if it
    names no category.
    """
    t = tables(spark, data_dir)
    counts = website_link_counts(spark, data_dir).groupBy(F.lower("website").alias("website"))
    counts = counts.agg(F.sum("n_links").alias("n_links"))
    counts = counts.where((F.col("website") != "") & ~F.col("website").rlike(r"(?U)[\s:@?#\[\]]"))
    known = E.enrich_websites(
        counts, ("country", "age"),
        host_ips=t.host_ips, ip_networks=t.ip_networks, registrations=t.registrations, as_of=as_of,
    )
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT"), F.lit(False))
    answer = F.coalesce(F.col("status") == 200, F.lit(False)) & is_object
    latest = t.site_categories.groupBy(F.lower("website").alias("website")).agg(
        F.max(F.struct("fetched_at", answer.alias("answered")))["answered"].alias("answered")
    )
    todo = F.array_compact(F.array(
        F.when(F.col("country").isNull(), "country"),
        F.when(~F.coalesce("answered", F.lit(False)), "category"),
        F.when(F.col("age").isNull(), "age"),
    ))
    return known.join(latest, "website", "left").select("website", F.explode(todo).alias("lookup"), "n_links")
