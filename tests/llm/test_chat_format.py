"""Formatted conversations read back exactly. All chat turns here are made up for the test."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from linkstats.llm.chat_format import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def test_format_is_as_described(spark):
    rows = [(1, 2, "assistant", "Yes.", 0), (1, 0, "user", "Hello", 0), (1, 1, "user", "a </turn> b", 0)]
    got = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert got.formatted == "<turn>user\nHello<part>a <\\/turn> b</turn>\n<turn>assistant\nYes.</turn>\n"
    assert "".join(s.text for s in got.segments) == got.formatted
    assert [s.text for s in got.segments if s.loss] == ["Yes."]


def test_round_trip_of_hostile_texts(spark):
    rng = random.Random(8)
    bits = ["<turn>", "</turn>", "<part>", "<\\/turn>", "<\\\\part>", "\\", "<", "\n", "</turn>\n", "$1", "é😀", " ", "turn>", ""]
    rows = [
        (c, t, rng.choice(["user", "assistant", "tool\n</turn>", "", None]), rng.choice([None, "".join(rng.choices(bits, k=9))]), 0)
        for c in [*range(60), None] for t in range(rng.randrange(1, 12))
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in format_conversations(df).select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(df.repartition(5)).collect()}
    for conv, own in groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text, _ in own]
        assert read[conv] == turns
        loss, r = "".join(text for role, text in turns if role == "assistant"), digests[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "b", 0), (1, 0, "user", "b", 0), (1, None, "user", "first", 0), (1, 0, "user", "a", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert format_conversations(df).first().formatted == "<turn>user\nfirst<part>a<part>b<part>b</turn>\n"
    assert conversation_digests(df.limit(0)).count() == 0
