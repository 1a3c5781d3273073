"""Embedding links against all cosines at once."""

import numpy as np

from linkstats.llm import embedding_duplicates
from linkstats.llm.embedding_duplicates import embedding_links

SCHEMA = "vec_id long, embedding array<float>, id int"


def _brute(ids, x):
    x = x / np.sqrt((x**2).sum(1, keepdims=True))
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = {i: i for i in ids}
    for _ in ids:
        for i, j in np.argwhere(near):
            label[ids[i]] = label[ids[j]] = min(label[ids[i]], label[ids[j]])
        if all(label[ids[i]] == label[ids[j]] for i, j in np.argwhere(near)):
            break
    return {i: (int(n), label[i]) for i, n in zip(ids, near.sum(1), strict=True)}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", 40)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 12))
    x = np.concatenate([base, *(base[:20] + rng.normal(size=(20, 12)) * s for s in (0.1, 0.3, 0.5)), np.repeat(base[:1], 150, 0) * 3])
    x = x.astype(np.float32).astype(float)
    ids = [int(i) for i in rng.permutation(len(x))]
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, x, strict=True)]
    odd = [(1000, None, 0), (1001, [0.0] * 12, 0), (1002, [float("nan")] * 12, 0), (1003, [None] * 12, 0), (1004, [1.0], 0), (1005, [], 0)]
    df = spark.createDataFrame([*rows, rows[0], *odd, (None, x[0].tolist(), 0)], SCHEMA)
    got = embedding_links(df).collect()
    want = _brute(ids, x) | {i: (0, i) for i in range(1000, 1006)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_blocks_of_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", 15)
    monkeypatch.setattr(embedding_duplicates, "LEAST_BLOCKS", 3)
    rng = np.random.default_rng(2)
    chain = np.cumsum(rng.normal(size=(120, 8)) * 0.25, 0) + 1
    x = np.concatenate([chain, np.repeat(chain[5:6], 70, 0), rng.normal(size=(60, 8))])
    ids = [int(i) for i in rng.permutation(len(x))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(df).collect()} == _brute(ids, x)


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert [tuple(r) for r in embedding_links(df).collect()] == [(1, 0, 1, True)]
    assert embedding_links(df.limit(0)).count() == 0
