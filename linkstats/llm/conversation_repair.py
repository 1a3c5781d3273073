"""Repair the turn structure of damaged conversations with the cheapest edits.

A sound conversation may start with a system turn, then users and assistants
take turns, and an assistant has the last word. Rows are kept, deleted or given
another role, and empty turns are inserted. Rows without text and copies of
earlier rows have to go.

The edits are found by iterative-deepening A*: a depth-first search that tries
edits in alphabetical order and gives up where the cost so far plus a lower
bound of the rest exceeds a limit, which then rises to the least cost that is
still possible. A table keeps, for every state that failed, the higher bound
that its failure proved. The first path that succeeds is the cheapest, and the
alphabetically first of those. Long conversations are searched from the end in
blocks, so that the time grows with their length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: What the roles so far amount to: nothing, a system turn, an open user turn, or whole exchanges.
START, SYSTEM, ASKED, ANSWERED = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
_COMPLETE = (START, ANSWERED)

_BLOCK = 32
_SPACE = " \t\n\v\f\r"


def _next_turn(state: int) -> tuple[str, int]:
    """The role that a user or assistant turn must have after ``state``, and the state after it."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


class Search:
    """The cheapest edits for rows given as their role's initial and fault."""

    def __init__(self, rows: list[tuple[str, str | None]]) -> None:
        self.rows = rows
        self.least = [[0] * 4 for _ in range(len(rows) + 1)]  # least[i][state]: what the rows from i on cost at least
        self.least[-1] = [0 if state in _COMPLETE else INSERT_COST for state in range(4)]

    def bound(self, first: int, goal: int) -> None:
        """Give the rows before ``goal`` the least cost that their faults and the rows from there on have."""
        cost = min(self.least[goal])
        for i in range(goal - 1, first - 1, -1):
            cost += {None: 0, "truncated": min(TRUNCATED_COST, DELETE_COST)}.get(self.rows[i][1], DELETE_COST)
            self.least[i] = [cost] * 4

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edit, cost, next row and next state, in alphabetical order."""
        wanted, after = _next_turn(state)
        if i < len(self.rows):
            yield DELETE, DELETE_COST, i + 1, state
        yield INSERT, INSERT_COST, i, after
        if i < len(self.rows) and self.rows[i][1] in (None, "truncated"):
            initial, fault = self.rows[i]
            extra = TRUNCATED_COST if fault else 0
            if (state, initial) in _AFTER:
                yield KEEP, extra, i + 1, _AFTER[state, initial]
            yield REROLE, REROLE_COST + extra, i + 1, after

    def descend(self, i: int, state: int, limit: int, goal: int) -> str | None:
        """The first edits in alphabetical order that reach row ``goal`` and can end within ``limit``."""
        least, path = self.least, []
        stack = [(i, state, limit, self.edits(i, state), [])]
        while stack:
            i, state, left, edits, bounds = stack[-1]
            if i == goal and (i < len(self.rows) or state in _COMPLETE):
                return "".join(path)
            for edit, cost, j, after in edits:
                if cost + least[j][after] <= left:
                    stack.append((j, after, left - cost, self.edits(j, after), []))
                    path.append(edit)
                    bounds.append((cost, j, after))
                    break
                bounds.append((cost, j, after))
            else:
                least[i][state] = max(least[i][state], min(cost + least[j][after] for cost, j, after in bounds))
                stack.pop()
                if path:
                    path.pop()
        return None

    def solve(self, i: int, state: int, goal: int) -> str:
        while True:
            found = self.descend(i, state, self.least[i][state], goal)
            if found is not None:
                return found

    def run(self) -> tuple[str, int]:
        """The edits as initials, and their cost."""
        n = len(self.rows)
        goal = n
        for i in range((n - 1) // _BLOCK * _BLOCK, 0, -_BLOCK):
            self.bound(i, goal)
            for state in range(4):
                self.solve(i, state, goal)
            goal = i
        self.bound(0, goal)
        return self.solve(0, START, n), self.least[0][START]


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(_SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    state, rows, out = START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _AFTER[state, role[:1]]
        else:
            role, state = _next_turn(state)
        out.append((role, text))
    return out


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repair_all(id_type: pa.DataType) -> Callable:
    schema = pa.schema([("id", id_type), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("turns", _TURNS)])

    def one(conversation: object, rows: list[tuple]) -> tuple:
        numbers = {r[1] for r in rows if r[1] is not None}
        turns = [(r[2], r[3]) for r in rows]
        faults = _faults(turns)
        initials = [role[:1] for role, _ in turns]
        audit, cost = Search(list(zip(initials, faults))).run()
        return (
            conversation,
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost,
            audit,
            [{"role": role, "text": text} for role, text in repaired(turns, audit)],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            done.append(one(conversation, group))
            size += sum(len(row[3]) for row in group)
            if size > 4_000_000 or len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest edits, and the turns after them.

    Columns: ``id_col``; gaps (missing turn numbers); blank, duplicate and
    truncated (rows by their first fault); illegal (neighbours whose roles
    may not follow each other); cost; audit (D, I, K and R for delete, insert,
    keep and change role); turns (role and text after the repair).

    Rows are ordered by turn (nulls first), then role and text. A null role or
    text reads as one space. Rows without a conversation id form one
    conversation. Other columns are ignored. A conversation is one value of
    the result, so it must fit into a task's memory.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    kind = rows.schema["id"].dataType
    schema = f"id {kind.simpleString()}, {counts}, audit string, turns array<struct<role: string, text: string>>"
    return rows.mapInArrow(_repair_all(to_arrow_type(kind)), schema).withColumnRenamed("id", id_col)


def repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Repair ``turns`` and report every conversation of ``expected`` (conv_id), those without any rows left too.

    The repaired turns come as repaired_sha256, the digest of their
    ``role:text`` lines. A conversation without rows has zeros and no edits.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).withColumnRenamed("conv_id", "of")
    joined = expected.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return joined.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
