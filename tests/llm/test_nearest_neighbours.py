"""Nearest neighbours against all inner products."""

import os

import numpy as np

from linkstats.llm import nearest_neighbours
from linkstats.llm.nearest_neighbours import nearest_embeddings, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def _brute(ids, x, asked, k):
    order = np.argsort(ids)
    ids, x = np.asarray(ids)[order], x[order]
    want = {}
    for i in asked:
        score = (x * x[np.searchsorted(ids, i)]).sum(1)
        score[ids == i] = -np.inf
        want[i] = [(int(ids[j]), score[j]) for j in np.argsort(-score, kind="stable")[:k] if np.isfinite(score[j])]
    return want


def _recall(got, want):
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(want)
    for i, rows in found.items():
        assert sorted(rows) == list(range(1, len(want[i]) + 1))
        assert [rows[k] for k in sorted(rows)] == sorted(rows.values(), key=lambda v: (-v[1], v[0]))
    return np.mean([len({v for v, _ in want[i]} & {v for v, _ in found[i].values()}) / len(want[i]) for i in want])


def test_recall_with_unequal_lengths_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "LIST_VECTORS", 50)
    monkeypatch.setattr(nearest_neighbours, "PART_VECTORS", 100)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + 0.7 * rng.normal(size=(3000, 16))
    x = (x * rng.uniform(0.5, 1.5, size=(3000, 1))).astype(np.float32).astype(float)
    x[500:1500] = x[500]
    ids = list(range(3000))
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, x, strict=True)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("inf")] * 16, 0), (5060, [None] * 16, 0), (5080, [1.0], 0), (None, x[0].tolist(), 0), rows[20]]
    got = nearest_vectors(spark.createDataFrame([*rows, *odd], SCHEMA), "vec_id % 20 = 0", 10).collect()
    want = _brute(ids, x, range(0, 3000, 20), 10)
    assert _recall(got, want) > 0.95
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 600] == [v for v, _ in want[600]]


def test_few_vectors_are_all_found(spark):
    x = np.random.default_rng(4).normal(size=(7, 3))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    assert nearest_vectors(df, "true").count() == 42
    assert nearest_vectors(df.limit(0), "true").count() == 0


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    ids, x = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = nearest_embeddings(spark, folder).collect()
    assert _recall(got, _brute(ids, x, [i for i in ids if i % 20 == 0], 20)) >= 0.9


def test_recall_through_the_lists(spark, monkeypatch):
    """Most vectors are outside the sample here, so only the lists can find them."""
    monkeypatch.setattr(nearest_neighbours, "SAMPLE_VECTORS", 400)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    ids, x = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    assert len(ids) > 4 * 400
    got = nearest_embeddings(spark, folder).collect()
    assert _recall(got, _brute(ids, x, [i for i in ids if i % 20 == 0], 20)) >= 0.9
