"""Packing checked by an exact round trip to the tokenizer's own ids."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from linkstats.llm.packing import first_fit_decreasing, pack_documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_first_fit_equals_plain_search():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 300):
        sizes = np.sort(rng.integers(1, 101, n))[::-1]
        room, want = [100] * n, []
        for s in sizes:
            want.append(next(i for i, r in enumerate(room) if r >= s))
            room[want[-1]] -= s
        assert first_fit_decreasing(sizes, 100).tolist() == want


def _check(spark, docs, name, length):
    path = os.path.join(TOKENIZERS, name)
    df = spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, start int")
    pieces = pack_documents(df, path, length).collect()
    own, filled, tokens = defaultdict(list), defaultdict(list), Tokenizer.from_file(path)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        filled[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for i, text in docs:
        ids = [x for _, part, _ in sorted(own[i]) for x in part]
        assert ids == [*tokens.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(n == len(ids) for _, _, n in own[i])
    for parts in filled.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    return len(filled) * length / sum(p.length for p in pieces)


def test_ids_round_trip(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["It's", "naïve", "don't", "ÉTÉ", "字字", "1234", "a b", "<|endoftext|>", "éx", "...!", "́", "😀x"])
    docs = [(i, " ".join(word() + str(rng.randrange(50)) for _ in range(rng.randrange(120)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \r\n"), (1003, "long " * 5000), (None, "no id")]
    assert _check(spark, docs, "word_bpe_49k.json", 256) < 1.03
    _check(spark, docs[-60:], "byte_bpe_50k.json", 100)


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_lie_in_different_sequences(spark):
    docs = [(i, f"text number {i} " * (5 + i % 40)) for i in range(200) for _ in range(3)]
    pieces = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    assert len(pieces) == len({(p.doc_id, p.start, p.sequence_id) for p in pieces})
