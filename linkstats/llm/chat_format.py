"""Conversations as training text, with a loss mask over what the assistant says.

    <turn>user
    Hello<part>Are you there?</turn>
    <turn>assistant
    Yes.</turn>

Neighbouring turns of one role become one turn of several parts. Where a text
itself holds ``<turn>``, ``<part>`` or ``</turn>``, a backslash follows its
``<``; one that has backslashes there gets one more. Reading takes one away,
so every text comes back exactly. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTE = (r"<(\\*(?:turn|part|/turn)>)", r"<\\$1")
_UNQUOTE = (r"<\\(\\*(?:turn|part|/turn)>)", "<$1")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``id_col``, formatted, and segments.

    segments cuts the formatted text into pieces of text and loss; loss is
    true for the texts of ``learn_role`` alone. Rows are ordered by turn
    (null first), then role and text, so repeated rows stay and ties do not
    depend on their order. Null texts and roles are empty. Rows without a
    conversation id form one conversation. Other columns are ignored. A
    conversation is one value, so it must fit into a task's memory.
    """
    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.regexp_replace(F.coalesce(text_col, F.lit("")), *map(F.lit, _QUOTE)).alias("text"),
    )
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def opening(turn: Column, i: Column) -> Column:
        start = F.concat(F.lit("<turn>"), F.url_encode(turn["role"]), F.lit("\n"))
        before = F.get("turns", i - 1)["role"]
        return F.when(i == 0, start).when(before == turn["role"], F.lit("<part>")).otherwise(F.concat(F.lit("</turn>\n"), start))

    def pieces(turn: Column, i: Column) -> Column:
        return F.array(
            F.struct(opening(turn, i).alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["text"].alias("text"), (turn["role"] == learn_role).alias("loss")),
        )

    end = F.array(F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return grouped.select(F.col("id").alias(id_col), segments.alias("segments")).select(
        id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def _unquote(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _UNQUOTE))


def read_turns(formatted: Column) -> Column:
    """The role and text of every original turn, read from a formatted conversation."""

    def parts(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len("<turn>") + 1)))
        body = F.substr(turn, F.length(head) + 2)
        return F.transform(F.split(body, "<part>"), lambda text: F.struct(role.alias("role"), _unquote(text).alias("text")))

    closed = F.split(formatted, "</turn>\n")
    return F.flatten(F.transform(F.slice(closed, 1, F.size(closed) - 1), parts))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unquote(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: their turns and learned text as SHA-256 digests.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text and line
    feed of each turn), loss_chars, loss_sha256, formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("segments")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
