"""Document quality learned from labelled documents with subword embeddings.

A text is the mean of learned vectors of its words, word pairs and the byte
n-grams inside words, all hashed into one table, and a softmax over that mean gives the
probability of each label. Both are trained together by stochastic gradient
descent, one document at a time, in one task over a bounded sample. Since mean
and softmax input are linear, a trained model needs one number per table entry,
and scoring a text costs one lookup for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.text_arrays import mix, text_slices, word_hashes, word_spans

#: Labelled documents to learn from; more are thinned out by hash.
SAMPLE_ROWS = 8_000
TABLE_BITS = 17
DIMENSIONS = 8
NGRAMS = (3, 4)
EPOCHS = 5
RATE = 0.5


@dataclass
class QualityModel:
    """How much each table entry speaks for label 1, and the log-odds of a text without words."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and table entry of every word, pair of neighbouring words, and n-gram.

    A pair is hashed by the difference of its words, so all repeated words share an entry.
    """
    starts, ends, first_word = word_spans(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    words = word_hashes(data, starts, ends)
    paired = np.flatnonzero(row[1:] == row[:-1])
    rows, entries = [row, row[paired]], [words, mix(words[paired + 1] - words[paired] + np.uint64(1))]
    length = ends - starts
    for n in NGRAMS:
        count = np.maximum(length - n + 1, 0)
        word = np.repeat(np.arange(len(starts)), count)
        at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + starts[word]
        rows.append(row[word])
        entries.append(word_hashes(data, at, at + n) + np.uint64(n))
    return np.concatenate(rows), (np.concatenate(entries) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax to texts, given as distinct table entries and their shares of the text."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        i = order[step % len(texts)]
        entries, share = texts[i]
        mean = share @ vectors[entries]
        score = softmax @ mean + bias
        wrong = np.exp(score - score.max())
        wrong /= wrong.sum()
        wrong[labels[i]] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        back = wrong @ softmax
        softmax -= rate * np.outer(wrong, mean)
        bias -= np.float32(0.1) * rate * wrong
        vectors[entries] -= rate * np.outer(share, back) * len(entries) ** 0.5
    return QualityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        labels.append(batch["label"].to_numpy())
        for first, end, data, offsets in text_slices(batch["text"]):
            row, entry = _features(data, offsets)
            pairs, count = np.unique((row << TABLE_BITS) | entry, return_counts=True)
            cuts = np.searchsorted(pairs >> TABLE_BITS, np.arange(1, end - first))
            for entries, counts in zip(np.split((pairs & ((1 << TABLE_BITS) - 1)).astype(np.int32), cuts), np.split(count, cuts)):
                texts.append((entries, (counts / max(counts.sum(), 1)).astype(np.float32)))
    if texts:
        model = train(texts, np.concatenate(labels))
        yield pa.RecordBatch.from_pydict({"weights": pa.array([model.weights.astype("<f4").tobytes()]), "bias": pa.array([model.bias])})


def fit_quality(known: DataFrame, text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from texts whose label is 0 or 1.

    All of them are used up to about ``sample_rows``; of more, a part chosen by
    hash. Null texts are empty. Without rows every text scores one half.
    """
    rows = known.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    part = int(1e6 * min(1.0, sample_rows / max(rows.count(), 1)))
    order = F.xxhash64("text", "label")
    rows = rows.withColumn("order", order).where(F.pmod("order", F.lit(1_000_000)) < part)
    found = rows.repartition(1).sortWithinPartitions("order").drop("order").mapInArrow(_trainer, "weights binary, bias double").first()
    if found is None:
        return QualityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(found.weights, "<f4"), found.bias)


def _scorer(model: QualityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                row, entry = _features(data, offsets)
                total = np.bincount(row, model.weights[entry], end - first)
                mean = total / np.maximum(np.bincount(row, minlength=end - first), 1)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), pa.array(_sigmoid(mean + model.bias))], ["id", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1, higher is better) of every row.

    Null texts are empty, and those without words all get the same score.
    Repeated rows get equal scores; ids may be null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scorer(model), f"id {kind}, score double").withColumnRenamed("id", id_col)


HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def good_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality of all ``documents``, learned without the quarter whose id's checksum holds it out.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(f"not ({HELD_OUT}) and quality in (0, 1)").select("doc_id", "quality")
    part = int(1e6 * min(1.0, SAMPLE_ROWS / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < part).limit(2 * SAMPLE_ROWS)
    scores = score_quality(docs, fit_quality(docs.join(F.broadcast(chosen), "doc_id")))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
