"""The category model learns a category that the link paths carry, and
beats the most common label on the held-out websites.

Websites, links and categories here are made up for the test: each site's
links use words of its category in their paths.
"""

from __future__ import annotations

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from linkstats.operators import models as M

WORDS = {
    "Sports": ["score", "league", "match", "team"],
    "News": ["politics", "world", "today", "report"],
    "Food": ["recipe", "cook", "dinner", "bake"],
}


def test_category_model_learns_paths(spark):
    rng = random.Random(7)
    sites, links = [], []
    for i in range(240):
        cat = list(WORDS)[i % 3]
        site = f"site{i}.example.org"
        label = cat if i % 4 else None  # a quarter have no category
        sites.append((site, label))
        for _ in range(rng.randint(3, 12)):
            w = rng.choice(WORDS[cat])
            links.append((f"http://{site}/{w}/{rng.randint(1, 999)}?ref={rng.choice(['a', 'b'])}",))
    labels = spark.createDataFrame(sites, "website string, category string").withColumn("key", F.lower("website"))
    link_df = spark.createDataFrame(links, "link string")
    tokens = M.host_tokens(labels.select("website")).unionByName(M.link_path_tokens(link_df))
    pred = M.fit_and_predict(M.hashed_features(tokens), labels, "category")
    assert pred.count() == len(sites)
    acc = M.holdout_accuracy(pred, "category").first()
    assert acc.n_holdout > 10
    assert acc.accuracy > 0.9 > acc.baseline
    unlabeled = pred.where(F.col("split") == "unlabeled")
    assert unlabeled.count() == 60
    assert unlabeled.where(F.col("predicted").isNull()).count() == 0


def test_fit_leaves_out_buckets_without_words(spark, monkeypatch):
    sizes = []

    class Watched(M.LogisticRegression):
        def _fit(self, dataset):
            sizes.append(dataset.first()[self.getFeaturesCol()].size)
            return super()._fit(dataset)

    monkeypatch.setattr(M, "LogisticRegression", Watched)
    sites = [(f"k{i}", None if i == 7 else "ab"[i % 2], [f"side{i % 2}", str(i % 5)]) for i in range(60)]
    df = spark.createDataFrame(sites, "key string, label string, terms array<string>")
    found = M.fit_and_predict(df.select("key", "terms"), df.select("key", "label"), "label", F.col("key") == "k8")
    assert {r.key: r.predicted for r in found.collect()} == {k: "ab"[i % 2] for i, (k, *_) in enumerate(sites)}
    assert sizes == [7]


def test_fit_takes_one_task_per_core_however_many_parts_the_table_has(spark, monkeypatch):
    parts, cores = [], spark.sparkContext.defaultParallelism

    class Watched(M.LogisticRegression):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    monkeypatch.setattr(M, "LogisticRegression", Watched)
    sites = [(f"k{i}", "ab"[i % 2], [f"side{i % 2}"]) for i in range(60)]
    df = spark.createDataFrame(sites, "key string, label string, terms array<string>")
    labels = df.select("key", "label").repartition(2 * cores + 1)
    found = M.fit_and_predict(df.select("key", "terms").hint("broadcast"), labels, "label")
    assert all(r.predicted == r.label for r in found.collect())
    assert parts == [cores]


def test_two_labels_after_an_observed_job(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    df = spark.createDataFrame([(f"k{i}", "ab"[i % 2], [f"side{i % 2}"]) for i in range(20)], "key string, label string, terms array<string>")
    found = M.fit_and_predict(df.select("key", "terms"), df.select("key", "label"), "label").collect()
    assert all(r.predicted == r.label for r in found)


def test_hashed_features_bounded(spark):
    """A key with many occurrences of one token keeps one bucket, weighted
    by the log of its count."""
    rows = [("hot", "p:x")] * 1000 + [("hot", "p:y"), ("cold", "p:x")]
    f = {r.key: r.terms for r in M.hashed_features(spark.createDataFrame(rows, "key string, token string")).collect()}
    assert len(f["hot"]) == 10 + 1
    assert len(set(f["hot"])) == 2
    assert len(f["cold"]) == 1
