"""The label model on simulated voters, and held-out accuracy of the classifier."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from linkstats.llm.toxicity import N_VOTERS, drop_toxic, fit_toxicity, label_model, score_toxicity, toxic_documents


def test_label_model_finds_accuracies_and_repeats():
    rng = np.random.default_rng(0)
    n, share = 200_000, 0.1
    toxic = rng.random(n) < share
    on_toxic, on_clean = np.array([0.5, 0.4, 0.6, 0.3, 0.3]), np.array([0.01, 0.05, 0.02, 0.001, 0.2])
    votes = (rng.random((n, 5)) < np.where(toxic[:, None], on_toxic, on_clean)).astype(float)
    want = np.log(on_toxic / on_clean) - np.log((1 - on_toxic) / (1 - on_clean))
    weights, bias = label_model(votes.T @ votes, n, share)
    assert np.allclose(weights, want, atol=0.5)
    assert (((votes @ weights + bias) > 0) == toxic).mean() > 0.93
    votes = np.column_stack([votes, votes[:, 0]])
    assert label_model(votes.T @ votes, n, share)[0][0] < 0.75 * weights[0]


def test_learns_from_texts_and_handles_odd_rows(spark):
    rng = random.Random(6)
    insults = ["idiot", "moron", "scum", "loser", "stupid"]
    docs = []
    for i in range(1500):  # insulting texts made up for the test
        words = [rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(30)]
        if i % 8 == 0:
            words[5:5] = rng.sample(insults, 2)
            words[0] = rng.choice(insults) + "!"
        docs.append((i, " ".join(words), i % 8 == 0))
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic boolean")
    model = fit_toxicity(df.where("doc_id % 5 != 0"), 0.12)
    score = {r.doc_id: r.score for r in score_toxicity(df.where("doc_id % 5 = 0"), model).collect()}
    assert all((score[i] >= 0.5) == toxic for i, _, toxic in docs if i % 5 == 0)

    odd = spark.createDataFrame([(1, None, 1), (None, "", 2), (1, "Idiot, moron: scum " * 9000, 3)], "doc_id long, text string, score int")
    assert sorted(r.score >= 0.5 for r in score_toxicity(odd, model).collect()) == [False, False, True]
    left = drop_toxic(odd, model)
    assert left.columns == odd.columns and sorted(r.score for r in left.collect()) == [1, 2]
    assert score_toxicity(odd.limit(0), fit_toxicity(odd.limit(0))).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").where(F.col("toxic").isNotNull())
    assert got.where("predicted = toxic").count() >= 0.95 * got.count()
    assert got.where("toxic = 1 and predicted = 1").count() >= 0.8 * got.where("toxic = 1").count()
    assert got.where("toxic = 0 and predicted = 1").count() <= 0.01 * got.where("toxic = 0").count()
    assert N_VOTERS > 30


def test_known_documents_teach_new_insults(spark):
    rng = random.Random(7)
    docs = []
    for i in range(1200):  # invented insults, made up for the test
        words = [rng.choice("lorem ipsum dolor sit amet consectetur".split()) for _ in range(25)]
        if i % 6 == 0:
            words[3] = "grumbl" + rng.choice(["ak", "ot", "in", "ur"])
        docs.append((i, " ".join(words), int(i % 6 == 0)))
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.where("doc_id % 5 != 0"), 1 / 6, known=df.where("doc_id % 5 = 1"))
    got = score_toxicity(df.where("doc_id % 5 = 0"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in got)


def test_learns_many_rare_insults_that_begin_like_clean_words(spark):
    rng = random.Random(8)
    begin = [a + b + "rumb" for a in "bcdfgh" for b in "aeiou"]
    docs = []
    for i in range(6000):  # invented insults, made up for the test
        words = [rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(20)] + [rng.choice(begin) + "les"]
        if i % 6 == 0:
            words[3] = rng.choice(begin) + "ox" + rng.choice(["", "ak", "ot", "in"])
        docs.append((i, " ".join(words), int(i % 6 == 0)))
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.where("doc_id % 5 != 0"), 1 / 6, known=df.where("doc_id % 5 != 0"))
    got = score_toxicity(df.where("doc_id % 5 = 0"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in got)
