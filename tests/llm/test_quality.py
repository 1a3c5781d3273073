"""Held-out accuracy, on made-up texts and on the labelled documents."""

import os
import random

import numpy as np

from linkstats.llm.quality import fit_quality, good_documents, score_quality


def texts(n, seed):
    """Plain prose, and bad texts that repeat words or hold symbols; made up for the test."""
    rng = random.Random(seed)
    syllables = "lo rem ip sum do lor sit am et con sec te tur".split()
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        if i % 4 == 0:
            words = [w for w in words[:8] for _ in range(6)]
        elif i % 4 == 1:
            words = [w + rng.choice(["$$$", "###"]) for w in words]
        yield i, " ".join(words), int(i % 4 > 1)


def test_learns_repeated_words_and_symbols(spark):
    schema = "doc_id long, text string, quality int"
    model = fit_quality(spark.createDataFrame(list(texts(600, 1)), schema))
    fresh = list(texts(200, 2))
    score = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(fresh, schema), model).collect()}
    assert np.mean([(score[i] >= 0.7) == label for i, _, label in fresh]) > 0.97

    odd = spark.createDataFrame([(1, None, 1.5), (1, None, 1.5), (None, "", 2.0), (2, "$$$ " * 500_000, 3.0)], "doc_id long, text string, score double")
    got = score_quality(odd, model).collect()
    assert len(got) == 4 and len({r.score for r in got if r.doc_id != 2}) == 1
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_nothing_is_known(spark):
    none = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, quality int")
    assert [r.score for r in score_quality(none, fit_quality(none)).collect()] == [0.5]
    assert score_quality(none.limit(0), fit_quality(none)).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = good_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.98
