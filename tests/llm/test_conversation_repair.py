"""Edits against a search through all of them; conversations here are made up for the test."""

import heapq
import random
import re
import time
from hashlib import sha256

from linkstats.llm.conversation_repair import Search, repair_conversations, repair_digests


def cheapest(rows):
    """Cost and edits by Dijkstra's algorithm over (rows done, roles so far), told by the pattern of sound roles."""

    def sound_start(roles):
        return re.fullmatch(r"s?(ua)*u?", roles) is not None

    def short(roles):  # roles that allow the same continuations
        return roles if len(roles) < 3 else roles[:-2] if roles[-2:] in ("ua", "au") and len(roles) > 4 else roles

    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            return edits, cost
        if (i, roles) in done:
            continue
        done.add((i, roles))
        moves = [("I", 3, i, roles + r) for r in "ua"]
        if i < len(rows):
            role, fault = rows[i]
            moves.append(("D", 4, i + 1, roles))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                moves += [("K", extra, i + 1, roles + role if role in tuple("sua") else roles + "?")]
                moves += [("R", 3 + extra, i + 1, roles + r) for r in "ua"]
        for edit, more, j, after in moves:
            if sound_start(after):
                heapq.heappush(queue, (cost + more, edits + edit, j, short(after)))


def test_finds_the_cheapest_edits():
    rng = random.Random(5)
    for n in [0, 1, 2, 3] * 20 + [7, 12, 40, 70] * 12:
        rows = [(rng.choice("uauaus "), rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(n)]
        assert Search(rows).run() == cheapest(rows), rows


def test_time_grows_with_the_length():
    rng = random.Random(6)
    rows = [("ua"[i % 2] if rng.random() < 0.8 else "u", rng.choice([None] * 9 + ["blank"])) for i in range(40_000)]
    start = time.monotonic()
    audit, cost = Search(rows).run()
    assert sum(edit != "I" for edit in audit) == len(rows) and cost > 0
    assert time.monotonic() - start < 60


def test_reports_and_repairs(spark):
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why"), (2, 1, "user", "Why"), (2, 4, "assistant", " \t"), (2, 5, "user", "So!"),
        (3, None, None, None), (3, None, None, "Odd."),
        (None, 0, "assistant", "Who?"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(df.selectExpr("*", "1 AS id", "2 AS cost")).collect()}
    assert got[1].audit == "KK" and got[1].cost == 0 and got[1].turns[1].text == "Yes?"
    two = got[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1, 1)
    assert two.audit == "KKDDR" and two.cost == 3 + 4 + 4 + 3
    assert [tuple(t) for t in two.turns] == [("system", "Be kind."), ("user", "Why"), ("assistant", "So!")]
    assert (got[3].gaps, got[3].blank, got[3].audit) == (0, 1, "DD")
    assert (got[None].audit, got[None].cost) == ("IK", 3)

    expected = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    digests = {r.conv_id: r for r in repair_digests(df, expected).collect()}
    assert set(digests) == {1, 9, None}
    assert digests[1].repaired_sha256 == sha256(b"user:Hello.\nassistant:Yes?").hexdigest()
    assert digests[9].audit == "" and digests[9].cost == 0 and digests[9].repaired_sha256 == sha256(b"").hexdigest()
    assert repair_conversations(df.limit(0)).count() == 0
