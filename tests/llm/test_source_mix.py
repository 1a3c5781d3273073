"""Source targets against resharing step by step, and the mix against its targets."""

import random
from collections import Counter

import pytest

from linkstats.llm.source_mix import mix_documents, mix_plan, source_targets


def _brute_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else weight[s] * rest / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}é": int(10 ** rng.uniform(0, 5)) for i in range(12)} | {None: 500, "Z": 0}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(_brute_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    docs = [(i, "w " * rng.randrange(1, 60), rng.choice(["a"] * 8 + ["b", "c", None]), i) for i in range(6000)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    plan = mix_plan(df).collect()
    taken, target = Counter(), {}
    for r, (_, text, source, _) in zip(sorted(plan, key=lambda r: r.doc_id), docs, strict=True):
        assert r.size == len(text.split()) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) < 0.06 * target[s] for s in target)
    mixed = mix_documents(df.repartition(7))
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_odd_rows(spark):
    docs = [(1, None, "a"), (2, "", "a"), (None, "x y", None), (3, "x y\x0bz", "b"), (3, "x y\x0bz", "b")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in mix_plan(df).collect()) == [(0, 2, 2), (1, 0, 0), (2, 0, 0), (3, 2, 4), (3, 2, 4)]
    assert mix_plan(df.limit(0)).count() == 0 and mix_documents(df.limit(0)).count() == 0
