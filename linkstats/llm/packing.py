"""Packing documents into fixed-length token sequences by first-fit decreasing.

Documents are dealt into random groups. Within a group each document becomes
token ids, is cut into full sequences and one rest, and the rests, longest
first, go into the first sequence with room. A tournament tree over the room
left in the sequences finds it in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkstats.llm.text_arrays import text_slices, word_hashes, word_spans

GROUP_BYTES = 8 << 20
#: Even a small table gets this many groups, so that as many copies of a row lie in different ones.
LEAST_GROUPS = 3
MEMO_WORDS = 2_000_000
ENCODED_WORDS = 2_000


class WordEncoder:
    """Token ids of text columns by a Hugging Face tokenizer.

    If the tokenizer drops white space, a text's ids are those of its words
    in turn, so each distinct word is encoded once and then looked up. The
    ids are the same either way; the lookup starts anew at ``MEMO_WORDS``.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        words = ["it's", "A", "1b", ",x"]
        self.by_word = self._ids(["\n ".join(words)])[0] == [i for ids in self._ids(words) for i in ids]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.size = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.flat = np.array([self.end_id], np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        found, counts = [], []
        for at in range(0, len(starts), ENCODED_WORDS):  # the tokenizer's results take far more memory than the ids
            part = slice(at, at + ENCODED_WORDS)
            ids = self._ids([data[a:b].tobytes().decode() for a, b in zip(starts[part], ends[part], strict=True)])
            counts.append(np.array([len(i) for i in ids], np.int64))
            found.append(np.fromiter((i for x in ids for i in x), np.uint32, counts[-1].sum()))
        sizes = np.concatenate(counts)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, len(self.size) + np.arange(len(sizes)))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.flat = np.concatenate([self.flat, *found])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by the end id, and the number of ids of each text."""
        found = []
        for first, end, data, offsets in text_slices(column):
            if not self.by_word:
                ids = self._ids(column.slice(first, end - first).fill_null("").to_pylist())
                found += [(np.array([*i, self.end_id], np.uint32), np.array([len(i) + 1])) for i in ids]
                continue
            if len(self.known) > MEMO_WORDS:
                self._forget()
            starts, ends, first_word = word_spans(data, offsets)
            words, one, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, words)
            new = np.append(self.known, np.uint64(0))[at] != words
            new |= at == len(self.known)
            if new.any():
                self._learn(data, words[new], starts[one[new]], ends[one[new]])
            entry = self.place[np.searchsorted(self.known, words)][which] if len(words) else np.zeros(0, np.int64)
            entry = np.insert(entry, first_word[1:], 0)
            size = self.size[entry]
            total = np.concatenate([[0], np.cumsum(size)])
            ids = self.flat[np.repeat(self.start[entry] - total[:-1], size) + np.arange(total[-1])]
            found.append((ids, np.diff(total[np.concatenate([[0], first_word[1:] + np.arange(1, end - first + 1)])])))
        if not found:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([i for i, _ in found]), np.concatenate([n for _, n in found])


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item; ``sizes`` fall from item to item and are at most ``room``."""
    leaves = 1 << max(1, int(len(sizes) - 1).bit_length())
    tree = [room] * (2 * leaves)  # tree[i] is the most room left in any bin below node i
    bins = np.zeros(len(sizes), np.int64)
    for item, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item] = node - leaves
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins


@lru_cache(1)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """The encoder that all tasks of a worker process share, with the words it knows."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordEncoder(definition, end_id)


def _packer(definition: str, end_id: int, length: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        encoder, rows, found = word_encoder(definition, end_id), [], []
        for batch in batches:
            # a selection would keep the texts in memory, which share a buffer with the other columns
            rows.append(batch.select(["id", "rank"]).take(pa.array(np.arange(len(batch)))))
            found.append(encoder.encode(batch["text"]))
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        raw, tokens = np.concatenate([i for i, _ in found]).astype("<u4", copy=False).view(np.uint8), np.concatenate([n for _, n in found])
        found.clear()
        pieces = -(-tokens // length)
        doc = np.repeat(np.arange(len(tokens)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(length, tokens[doc] - number * length)
        order = np.lexsort((number, np.asarray(table["rank"])[doc], -size))
        full = int((size == length).sum())
        bins = np.concatenate([np.arange(full), full + first_fit_decreasing(size[order][full:], length)])
        by_bin = np.argsort(bins, kind="stable")
        before = np.cumsum(size[order][by_bin]) - size[order][by_bin]
        opened = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
        offset = np.empty(len(doc), np.int64)
        offset[order[by_bin]] = before - np.repeat(before[opened], np.diff(opened, append=len(doc)))
        sequence = np.empty(len(doc), np.int64)
        sequence[order] = (TaskContext.get().partitionId() << 32) + bins
        ends = 4 * np.cumsum(size)
        for at in range(0, len(doc), 500):
            part = slice(at, at + 500)
            first = ends[at] - 4 * size[at]
            cuts = np.concatenate([[0], ends[part] - first]).astype(np.int32)
            packed = pa.py_buffer(raw[first : first + int(cuts[-1])])
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].combine_chunks().take(pa.array(doc[part])), pa.array(number[part] * length), pa.array(size[part]),
                    pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.tobytes()), packed]),
                    pa.array(tokens[doc[part]]), pa.array(sequence[part]), pa.array(offset[part]),
                ],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token pieces of all documents, placed in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Each document
    ends with ``end_id``. Returns one row per piece: ``id_col``, start (ids
    of the document before it), length, ids (little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset (place in the sequence, without gaps).

    Null texts are empty: a piece of the end id alone. Repeated rows are
    packed once each; ids may be null; other columns are ignored. A group
    holds about 8 MB of text, so its memory does not grow with the table.
    Spark deals rows to groups in the order of their hashes, so copies of a
    row come to different groups and stay out of each other's sequences.
    """
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")
    groups = int((docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // GROUP_BYTES) + LEAST_GROUPS
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("rank"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (
        rows.repartition(groups)
        .mapInArrow(
            _packer(definition, end_id, length),
            f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
        .withColumnRenamed("id", id_col)
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing of all ``documents``, with a checksum in place of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
