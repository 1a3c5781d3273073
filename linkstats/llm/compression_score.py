"""Language-model scoring of documents by prediction by partial matching.

The model is a trie of byte contexts up to five bytes long with the counts of
the bytes that followed them in the training documents. A byte is predicted by
the longest context that has seen it. Each shorter step costs the probability
of an escape, estimated as half a count for every distinct byte the context has
seen (method D), and bytes that the longer context knows are excluded below it.

The trie is never gathered in one place. Documents are dealt into blocks; a
block asks for the byte strings and words it holds, counted once each. The
counts are summed by key, the code lengths computed per context, and every
block gets back only what it asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.text_arrays import lower, text_slices, word_hashes, word_spans
from linkstats.sources.workspace import checkpoint_root

BLOCK_BYTES = 32 << 20
ORDER = 5
#: Marks the end of a text and stands before its start; no UTF-8 text holds this byte.
END = 0xFF

_GRAM, _WORD = 0, 1
_ASKED = "kind int, bucket int, block int, keys binary, counts binary"


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each row and its end mark, with the ``ORDER`` bytes before it, as one number; and the row of each."""
    sizes = np.diff(offsets)
    start = offsets[:-1] + np.arange(len(sizes)) * ORDER + ORDER
    row = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.full(len(data) + ORDER * (len(sizes) + 1), END, np.uint8)
    padded[np.arange(len(data)) + (row + 1) * ORDER] = data
    key = np.zeros(len(padded) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        key = (key << np.uint64(8)) | padded[k : k + len(key)]
    scored = np.ones(len(padded) + 1, bool)
    for k in range(1, ORDER):
        scored[start + sizes + k] = False
    scored = scored[ORDER : len(padded)]
    return key[scored], np.repeat(np.arange(len(sizes)), sizes + 1)


def code_lengths(keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each key after the bytes before it.

    ``keys`` are all strings that occur whose last two context bytes are
    those of one group, with training counts (0: asked for only).
    ``shorter[c, s]`` counts byte s after byte c over all training texts.
    """
    levels = []
    for size in range(ORDER, 1, -1):
        node, at = np.unique(keys & np.uint64((1 << 8 * (size + 1)) - 1), return_inverse=True)
        levels.append((np.bincount(at, counts)[at], np.unique(node >> np.uint64(8), return_inverse=True)[1][at], at))
    last, symbol = ((keys >> np.uint64(8)) & np.uint64(255)).astype(np.int64), (keys & np.uint64(255)).astype(np.int64)
    levels.append((shorter[last, symbol], None, None))
    total = shorter.sum(0)
    levels.append((total[symbol], None, None))

    # Of each level's context: the sum and number of its bytes, and their sum one level below.
    sums = []
    for k, (count, context, at) in enumerate(levels):
        if context is not None:
            one = np.unique(at, return_index=True)[1]
            below = levels[k + 1][0][one] * (count[one] > 0)
            sums.append(tuple(np.bincount(context[one], x)[context] for x in (count[one], count[one] > 0, below)))
        elif k == ORDER - 1:
            known = shorter > 0
            sums.append((shorter.sum(1)[last], known.sum(1)[last], (known * total).sum(1)[last]))
        else:
            sums.append((total.sum(), (total > 0).sum(), 0.0))

    result, found = np.zeros(len(keys)), np.zeros(len(keys), bool)
    barred_sum, barred = 0.0, 0.0
    for (count, _, _), (mass, kinds, below) in zip(levels, sums, strict=True):
        new = kinds - barred
        room = mass - barred_sum
        hit = ~found & (count > 0)
        part = np.where(count > 0, count - 0.5, 0.5 * new)
        with np.errstate(divide="ignore", invalid="ignore"):
            result += np.where(~found & (room > 0), np.log10(part / room), 0.0)
        found |= hit
        barred_sum, barred = below, kinds
    return np.where(found, result, result - np.log10(256 - (total > 0).sum()))


def _ask(buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[int, list]] = {}
        for batch in batches:
            blocks, learn = np.asarray(batch["block"]), np.asarray(batch["learn"].cast(pa.int8())).astype(bool)
            for first, end, data, offsets in text_slices(batch["text"]):
                data = lower(data)
                gram, row = byte_strings(data, offsets)
                starts, ends, first_word = word_spans(data, offsets)
                word, word_row = word_hashes(data, starts, ends), np.repeat(np.arange(end - first), np.diff(first_word))
                for block in np.unique(blocks[first:end]):
                    own = blocks[first:end] == block
                    for kind, key, at in ((_GRAM, gram, row), (_WORD, word, word_row)):
                        key = key if own.all() else key[own[at]]
                        at = at if own.all() else at[own[at]]
                        held.setdefault(int(block), {}).setdefault(kind, []).append(_count(key, learn[first:end][at]))
                        if len(parts := held[block][kind]) >= 8:
                            held[block][kind] = [_merge(parts)]
        for block, kinds in held.items():
            for kind, parts in kinds.items():
                keys, counts = _merge(parts)
                bucket = (keys % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    part = order[a:b]
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind], pa.int32()), "bucket": pa.array([bucket[part[0]]], pa.int32()), "block": pa.array([block], pa.int32()),
                        "keys": [keys[part].tobytes()], "counts": [counts[part].astype(np.uint32).tobytes()],
                    })
    return ask


def _count(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(keys[learn]), np.unique(keys[~learn])
    cut = np.flatnonzero(np.diff(both[0], prepend=~both[0][:1])) if len(both[0]) else np.zeros(0, np.int64)
    return _merge([(both[0][cut], np.diff(cut, append=len(both[0]))), (both[1], np.zeros(len(both[1]), np.int64))])


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts[:0]


def _arrays(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    pairs = zip(table["keys"], table["counts"], strict=True)
    return [(np.frombuffer(k.as_py(), np.uint64), np.frombuffer(c.as_py(), np.uint32).astype(np.int64)) for k, c in pairs]


def _sum_grams(table: pa.Table) -> pa.Table:
    keys, counts = _merge(_arrays(table))
    return pa.table({"key": keys.astype(np.int64), "n": counts})


def _answer_words(table: pa.Table) -> pa.Table:
    asked = _arrays(table)
    keys, counts = _merge(asked)
    values = [counts[np.searchsorted(keys, k)].astype(np.uint32).tobytes() for k, _ in asked]
    n = np.zeros(len(asked), np.int64)
    n[:1] = len(np.flatnonzero(counts))
    return pa.table({
        "kind": table["kind"], "block": table["block"], "keys": table["keys"], "values": pa.array(values, pa.binary()), "kinds": n,
    })


def _answer_grams(asked: pa.Table, known: pa.Table) -> pa.Table:
    keys = np.asarray(known["key"]).astype(np.uint64)
    order = np.argsort(keys)
    keys, cost = keys[order], np.asarray(known["cost"])[order]
    values = [cost[np.searchsorted(keys, np.frombuffer(k.as_py(), np.uint64))].astype(np.float32).tobytes() for k in asked["keys"]]
    return pa.table({
        "kind": asked["kind"], "block": asked["block"], "keys": asked["keys"], "values": pa.array(values, pa.binary()),
        "kinds": np.zeros(asked.num_rows, np.int64),
    })


def _cost_of(shorter: np.ndarray) -> Callable:
    def cost(table: pa.Table) -> pa.Table:
        keys = np.asarray(table["key"]).astype(np.uint64)
        return pa.table({"key": table["key"], "cost": code_lengths(keys, np.asarray(table["n"]).astype(float), shorter)})
    return cost


def _lookup(answers: pa.Table, kind: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    rows = [(k.as_py(), v.as_py()) for t, k, v in zip(answers["kind"], answers["keys"], answers["values"], strict=True) if t.as_py() == kind]
    keys = np.frombuffer(b"".join(k for k, _ in rows), np.uint64)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(v for _, v in rows), dtype)[order]


def _values(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key. Looking them up in order keeps memory access local."""
    order, found = np.argsort(asked), np.empty(len(asked), values.dtype)
    found[order] = values[np.searchsorted(keys, asked[order])]
    return found


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    grams, cost = _lookup(answers, _GRAM, np.float32)
    words, seen = _lookup(answers, _WORD, np.uint32)
    found = []
    for batch in docs.to_batches():
        for first, end, data, offsets in text_slices(batch["text"]):
            data, n = lower(data), end - first
            gram, row = byte_strings(data, offsets)
            score = np.bincount(row, _values(grams, cost, gram), n)
            starts, ends, first_word = word_spans(data, offsets)
            count = _values(words, seen, word_hashes(data, starts, ends)) if len(starts) else np.zeros(0)
            row = np.repeat(np.arange(n), np.diff(first_word))
            found.append(pa.table({
                "id": batch["id"].slice(first, n), "learn": batch["learn"].slice(first, n), "n_words": np.diff(first_word).astype(np.int64),
                "n_known": np.bincount(row, count > 0, n).astype(np.int64), "word_sum": np.bincount(row, np.log10(count + 0.5), n), "score": score,
            }))
    return pa.concat_tables(found) if found else pa.table({
        "id": docs["id"], "learn": docs["learn"], "n_words": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()),
        "word_sum": pa.array([], pa.float64()), "score": pa.array([], pa.float64()),
    })


def compression_scores(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each document under a byte model learned from the rows where ``learn`` holds.

    Texts are scored whole, with A-Z in lower case and an end mark; null
    texts are empty. Returns one row per input row:

    - ``id_col``; learned (whether the model learned from it)
    - n_tokens: words, split at ASCII white space, plus one end token
    - n_known: tokens that occur in the training documents
    - train_tokens: all tokens of the training documents
    - base_score: log10 probability under word frequencies with half a count added
    - score: log10 probability under the model of byte contexts

    Ids may be null or repeat; other columns are ignored. Without training
    documents every byte is as likely as any other. Words are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    asked = rows.repartition(blocks, "block").mapInArrow(_ask(blocks), _ASKED).checkpoint()

    grams = asked.where(F.col("kind") == _GRAM)
    counted = grams.groupBy("bucket").applyInArrow(_sum_grams, "key bigint, n bigint").checkpoint()
    shorter = np.zeros((256, 256))
    pair = F.col("key").bitwiseAND(0xFFFF)  # at most 65,536 pairs of bytes, whatever the input
    for r in counted.where("n > 0").groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).collect():
        shorter[r.pair >> 8, r.pair & 255] = r.n
    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    costs = (
        counted.groupBy(context)
        .applyInArrow(_cost_of(shorter), "key bigint, cost double")
        .withColumn("bucket", F.pmod("key", F.lit(blocks)).cast("int"))
    )
    answer = "kind int, block int, keys binary, values binary, kinds bigint"
    answers = (
        grams.groupBy("bucket").cogroup(costs.groupBy("bucket")).applyInArrow(_answer_grams, answer)
        .union(asked.where(F.col("kind") == _WORD).groupBy("bucket").applyInArrow(_answer_words, answer))
        .checkpoint()
    )
    kinds = answers.agg(F.sum("kinds")).first()[0] or 0
    scored = (
        rows.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(_score, f"id {id_type}, learn boolean, n_words bigint, n_known bigint, word_sum double, score double")
        .checkpoint()
    )
    n_docs, n_words = scored.where("learn").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    total, kinds = n_docs + n_words, kinds + (n_docs > 0)
    per_token = F.log10(F.lit(total + 0.5 * (kinds + 1)))
    return scored.select(
        F.col("id").alias(id_col),
        F.col("learn").alias("learned"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.lit(int(n_docs > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_sum") + F.log10(F.lit(n_docs + 0.5)) - (F.col("n_words") + 1) * per_token).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents``; a fifth of them, by the checksum of the id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = compression_scores(docs, learn="crc32(cast(doc_id as string)) % 5 != 1")
    return scores.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
