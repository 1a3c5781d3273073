"""Byte-model scores against a plain trie with explicit exclusion, one byte at a time."""

import math
import random
from collections import Counter, defaultdict

import pytest

from linkstats.llm.compression_score import compression_scores

ORDER, END = 5, 255


def _bytes(text):
    return bytes([END] * ORDER) + "".join(c.lower() if c.isascii() else c for c in text or "").encode() + bytes([END])


def _brute(train, text):
    trie = defaultdict(Counter)
    for t in train:
        b = _bytes(t)
        for i in range(ORDER, len(b)):
            for k in range(ORDER + 1):
                trie[b[i - k : i]][b[i]] += 1
    b, total = _bytes(text), 0.0
    for i in range(ORDER, len(b)):
        barred = set()
        for k in range(ORDER, -1, -1):
            seen = {s: n for s, n in trie[b[i - k : i]].items() if s not in barred}
            if b[i] in seen:
                total += math.log10((seen[b[i]] - 0.5) / sum(seen.values()))
                break
            if seen:
                total += math.log10(0.5 * len(seen) / sum(seen.values()))
            barred |= set(seen)
        else:
            total -= math.log10(256 - len(barred))
    return total


def _base(train, text):
    words = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [None]
    counts = Counter(w for t in train for w in words(t))
    n, v = sum(counts.values()), len(counts)
    return sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words(text)), n, sum(counts[w] > 0 for w in words(text))


def test_scores_equal_a_plain_trie(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["The", "cat", "sät", "on", "a", "mat", "x" * 3]) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", "  \t", "Ünseen 字", "the the the " * 2000]
    docs = [(i if i != 7 else None, t, i % 4 != 1, "x") for i, t in enumerate(texts)]
    train = [t for _, t, ok, _ in docs if ok]
    df = spark.createDataFrame(docs, "doc_id long, text string, learn boolean, block string")
    got = {r.doc_id: r for r in compression_scores(df, "learn").collect()}
    assert len(got) == len(docs)
    for i, text, ok, _ in docs:
        base, n, known = _base(train, text)
        r = got[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (ok, len((text or "").split()) + 1, known, n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(_brute(train, text), rel=1e-5)


def test_without_rows_or_training_rows(spark):
    df = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert compression_scores(df.limit(0), "true").count() == 0
    r = compression_scores(df, "false").first()
    assert r.score == pytest.approx(-3 * math.log10(256)) and r.n_known == 0
