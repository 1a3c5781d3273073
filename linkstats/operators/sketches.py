"""Approximate and sampled summaries in bounded memory."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkstats.functions import urls


def approx_distinct_links_per_website(links: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct link texts per website.

    A sketch lists its values while they are few, so small websites take
    little memory and are counted almost exactly. Large ones use
    2^``log_buckets`` buckets, with a standard error of about 0.8% by default.
    """
    w = links.select("link", urls.website(F.col("link")).alias("website"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("link", F.lit(log_buckets)))
    return w.groupBy("website").agg(F.greatest(estimate.cast("double"), F.lit(1.0)).alias("n_distinct_est"))


def _misra_gries(k: int):
    def run(batches):
        counters: dict = {}
        total = 0
        for batch in batches:
            col = batch.column(0)
            total += len(col)
            vc = col.value_counts()
            for item in vc.to_pylist():
                key = item["values"]
                counters[key] = counters.get(key, 0) + item["counts"]
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {w: c - cut for w, c in counters.items() if c > cut}
        names = list(counters.keys()) + [None]
        counts = list(counters.values()) + [total]
        kinds = [0] * len(counters) + [1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(kinds, pa.int64())],
            names=["website", "c", "is_total"],
        )

    return run


def heavy_hitters(values: DataFrame, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows, in one pass.

    Each task keeps a Misra-Gries summary of at most k = 20 / ``share`` counters over its
    rows (Arrow batches, bounded memory) and emits it with its row count;
    summaries are summed per value in a distributed aggregate. Each
    estimate is below the true count by at most n / (k + 1), so every value
    with ``share`` or more is reported and none below ``share - 2n/(k+1)``.
    The summed summaries (at most k rows per task) are written to the
    checkpoint folder once to read the total n.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    k = math.ceil(20 / share)
    name = values.columns[0]
    schema = StructType(
        [StructField("website", StringType(), True), StructField("c", LongType(), True), StructField("is_total", LongType(), True)]
    )
    summaries = values.select(F.col(name).cast("string")).mapInArrow(_misra_gries(k), schema)
    merged = summaries.groupBy("website", "is_total").agg(F.sum("c").alias("c")).checkpoint(eager=True)
    n = merged.where(F.col("is_total") == 1).agg(F.sum("c")).first()[0] or 0
    slack = n / (k + 1)
    keep = merged.where((F.col("is_total") == 0) & (F.col("c") >= F.lit(share * n - slack)))
    return keep.select(F.col("website").alias(name), F.col("c").cast("double").alias("n_links_est"))


def approx_heavy_websites(links: DataFrame, share: float = 0.01) -> DataFrame:
    """Websites receiving at least ``share`` of all links (estimated)."""
    w = links.select(urls.website(F.col("link")).alias("website"))
    return heavy_hitters(w, share)


def approx_capture_size_quantiles(locators: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of capture length per crawl."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    g = locators.where("ok").groupBy("crawl_id").agg(q.alias("q"))
    return g.select("crawl_id", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def sampled_capture_audit(locators: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Reproducible sample of usable captures: a row is kept when a 64-bit
    hash of (seed, crawl_id, seq, filename, offset) falls below ``fraction``
    of the hash range, so exact repeats are kept or dropped together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed).cast("bigint"), "crawl_id", "seq", "filename", "offset")
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return locators.where(F.col("ok") & (u < F.lit(fraction))).select(
        "crawl_id", "seq", "url", "filename", "offset", "length"
    )
