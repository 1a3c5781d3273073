"""Nearest-neighbour search over balanced posting lists.

Vectors are filed in lists around centroids that a balanced clustering finds.
A vector near the boundary of several lists is filed in each of them. A query
walks a graph that links neighbouring centroids, and reads the lists whose
centroid is at most a fixed ratio farther than the nearest one. The ratio is
measured on the sample that the centroids are fitted to.

Largest inner products are searched as smallest distances: each vector gets
one more dimension that brings all of them to the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.vectors import matrix, sample_matrix, usable_vectors
from linkstats.sources.workspace import checkpoint_root

SAMPLE_VECTORS = 20_000
MOST_LISTS = 2_048
LIST_VECTORS = 500
PART_VECTORS = 4_000
COPIES = 4
COPY_RATIO = 1.08
GRAPH_LINKS = 16
RECALL = 0.985
#: Of the sample, tasks get as many vectors as fit into this many numbers.
SHARED_NUMBERS = 1_500_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0))


def balanced_centroids(x: np.ndarray, lists: int) -> np.ndarray:
    """k-means in which crowded clusters look farther away, so that list sizes even out."""
    rng = np.random.default_rng(0)
    centroids, handicap = x[rng.choice(len(x), lists, replace=False)].copy(), np.zeros(lists)
    for _ in range(12):
        total, own = np.zeros_like(centroids), np.zeros(lists)
        for at in range(0, len(x), 4096):
            part = x[at : at + 4096]
            near = np.argmin(_distances(part, centroids) + handicap, 1)
            np.add.at(total, near, part)
            own += np.bincount(near, minlength=lists)
        centroids = np.where(own[:, None] > 0, total / np.maximum(own, 1)[:, None], x[rng.choice(len(x), lists)])
        handicap += 0.02 * np.sqrt((x * x).sum(1).mean()) * (own * lists / len(x) - 1)
        handicap = np.clip(handicap - handicap.min(), 0, 0.3 * np.sqrt((x * x).sum(1).mean()))
    return centroids


@dataclass
class Index:
    """Centroids, their neighbour graph, and what to read for a query."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = 1.0
    width: int = 1

    def place(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with the dimension added that makes stored ones equally long."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - (x * x).sum(1), 0))
        return np.column_stack([x, rest])

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found by walking the graph, nearest first, and their distances."""
        lists = len(self.centroids)
        width = min(width, lists)
        entries = np.unique(np.linspace(0, lists - 1, max(width, int(np.sqrt(lists)) + 1)).astype(int))
        distance = np.full((len(x), lists), np.inf)
        distance[:, entries] = _distances(x, self.centroids[entries])
        opened = np.zeros((len(x), lists), bool)
        while True:
            best = np.argpartition(distance, width - 1, 1)[:, :width]
            fresh = ~np.take_along_axis(opened, best, 1) & np.isfinite(np.take_along_axis(distance, best, 1))
            row, column = np.nonzero(fresh)
            if not len(row):
                break
            node = best[row, column]
            opened[row, node] = True
            near = self.graph[node]
            row = np.repeat(row, near.shape[1])
            pairs = np.unique(row * lists + near.ravel())
            row, near = pairs // lists, pairs % lists
            new = ~np.isfinite(distance[row, near])
            row, near = row[new], near[new]
            for at in range(0, len(row), 50_000):
                r, c = row[at : at + 50_000], near[at : at + 50_000]
                distance[r, c] = np.sqrt(((x[r] - self.centroids[c]) ** 2).sum(1))
        found = np.take_along_axis(distance, best, 1)
        order = np.argsort(found, 1, kind="stable")
        return np.take_along_axis(best, order, 1), np.take_along_axis(found, order, 1)


def _homes(index: Index, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of each stored vector and which of them hold it."""
    near, distance = index.search(x, max(8, COPIES))
    return near[:, :COPIES], (distance <= COPY_RATIO * distance[:, :1])[:, :COPIES]


def fit_index(sample: np.ndarray, n: int, longest: float, k: int) -> Index:
    """Centroids from a sample, and the ratio that finds nearly all true neighbours within it."""
    lists = int(np.clip(n // LIST_VECTORS, 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    index = Index(np.zeros((1, sample.shape[1] + 1)), np.zeros((1, 1), int), longest)
    x = index.place(sample, query=False)
    index.centroids = balanced_centroids(x, lists)
    index.graph = np.argsort(_distances(index.centroids, index.centroids), 1)[:, : GRAPH_LINKS + 1]
    homes, held = _homes(index, x)
    asked = np.arange(0, len(sample), max(1, len(sample) // 400))
    score = sample[asked] @ sample.T
    score[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-score, 1)[:, : min(k, len(sample) - 1)]
    distance = _distances(index.place(sample[asked], query=True), index.centroids)
    least = np.maximum(distance.min(1), 1e-12)
    to_home = np.where(held[true], distance[np.arange(len(asked))[:, None, None], homes[true]], np.inf).min(2)
    if to_home.size:
        index.ratio = float(np.quantile(to_home / least[:, None], RECALL)) * (1 + 1e-9)
    index.width = int((distance <= index.ratio * least[:, None]).sum(1).max()) + 1
    return index


def _filer(index: Index) -> Callable:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                homes, held = _homes(index, index.place(matrix(part["vector"]), query=False))
                row, column = np.nonzero(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(homes[row, column].astype(np.int32)), part["id"].take(pa.array(row)), part["vector"].take(pa.array(row))], ["list", "id", "vector"]
                )
    return file


def _best(q: np.ndarray, asked: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray | None = None) -> Iterator[tuple]:
    """For each query, the places in ``x`` (in order of ``ids``) of the ``k`` best scores not below its floor, and the scores."""
    for at in range(0, len(q), 256):
        rough = q[at : at + 256] @ x.T
        rough[asked[at : at + 256, None] == ids[None, :]] = -np.inf
        for i, row in enumerate(rough, at):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            least = least if floor is None else max(least, floor[i])
            near = np.flatnonzero(np.isfinite(row) & (row >= least - (1e-9 * (1 + abs(least)) if np.isfinite(least) else 0)))
            score = (x[near] * q[i]).sum(1)  # the same for equal vectors, unlike the matrix product
            order = np.argsort(-score, kind="stable")[:k]
            yield near[order], score[order]


def _from_sample(ids: np.ndarray, sample: np.ndarray, k: int) -> Callable:
    """The best of the sample for each query. They are results, and no list needs to return a lower score."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = np.asarray(batch["id"])
            if not len(asked):
                continue
            found = list(_best(matrix(batch["vector"]), asked, sample, ids, k))
            ends = pa.array(np.cumsum([0, *(len(at) for at, _ in found)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in ([ids[at] for at, _ in found], [score for _, score in found])]
            floor = np.array([score[-1] if len(score) == k else -np.inf for _, score in found])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(floor), *lists], ["id", "vector", "least", "near", "scores"])
    return read


def _asker(index: Index, sizes: np.ndarray, k: int) -> Callable:
    """For each query, the parts of lists to read: within the ratio, and on until enough vectors are sure to be found."""
    parts = np.maximum(-(-sizes // PART_VECTORS), 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                x = index.place(matrix(part["vector"]), query=True)
                near, distance = index.search(x, index.width)
                before = np.cumsum(sizes[near], 1) - sizes[near]
                if (sizes[near].sum(1) < COPIES * (k + 1)).any():
                    near, distance = index.search(x, len(sizes))
                    before = np.cumsum(sizes[near], 1) - sizes[near]
                row, column = np.nonzero((distance <= index.ratio * distance[:, :1]) | (before < COPIES * (k + 1)))
                chosen = near[row, column]
                row, chosen, n = np.repeat(row, parts[chosen]), np.repeat(chosen, parts[chosen]), parts[chosen]
                number = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen.astype(np.int32)), pa.array(number.astype(np.int32)), part["id"].take(pa.array(row)), part["vector"].take(pa.array(row)), part["least"].take(pa.array(row))],
                    ["list", "part", "id", "vector", "least"],
                )
    return ask


def _reader(k: int) -> Callable:
    def read(queries: pa.Table, stored: pa.Table) -> pa.Table:
        asked, ids = np.asarray(queries["id"]), np.asarray(stored["id"])
        found = []
        if len(asked) and len(ids):
            order = np.argsort(ids)
            ids, x = ids[order], matrix(stored["vector"])[order]
            best = _best(matrix(queries["vector"]), asked, x, ids, k, np.asarray(queries["least"]))
            found = [(np.full(len(at), asked[i]), ids[at], score) for i, (at, score) in enumerate(best)]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"query_id": columns[0], "id": columns[1], "score": columns[2]})
    return read


def nearest_vectors(rows: DataFrame, queries: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each row that the SQL condition ``queries`` picks.

    Returns query_id, rank (from 1), ``id_col`` and score, the inner product
    in double precision; ties go to the smaller id. A query never finds
    itself. All others are returned if there are not more than ``k``. Ids
    are whole numbers.

    Vectors that are null, zero, of unusual length or hold null or
    non-finite components take no part, nor do rows without an id. Rows that
    repeat an id count once. Other columns are ignored. Centroids are fitted
    to a sample of ``SAMPLE_VECTORS``; every vector is filed. Long lists are
    read in parts of about ``PART_VECTORS``.
    """
    checkpoint_root(rows.sparkSession)
    result = f"query_id bigint, rank int, {id_col} bigint, score double"
    vectors = usable_vectors(rows, id_col, vector_col).checkpoint()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, longest = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not n:
        return rows.sparkSession.createDataFrame([], result)
    ids, sample = sample_matrix(vectors, n, SAMPLE_VECTORS)
    index = fit_index(sample, n, longest, k)
    vector_type = vectors.schema["vector"].dataType.simpleString()
    filed = vectors.mapInArrow(_filer(index), f"list int, id bigint, vector {vector_type}").checkpoint()
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in filed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[r["list"]] = r["count"]
    counts = F.array(*[F.lit(int(c)) for c in np.maximum(-(-sizes // PART_VECTORS), 1)])
    filed = filed.withColumn("part", F.pmod(F.xxhash64("id"), F.element_at(counts, F.col("list") + 1)).cast("int"))
    asked = vectors.withColumnRenamed("id", id_col).where(queries).withColumnRenamed(id_col, "id")
    shared = slice(0, max(1, SHARED_NUMBERS // sample.shape[1]))
    asked = asked.mapInArrow(
        _from_sample(ids[shared], sample[shared], k), f"id bigint, vector {vector_type}, least double, near array<bigint>, scores array<double>"
    ).checkpoint()
    in_sample = asked.select(F.col("id").alias("query_id"), F.inline(F.arrays_zip(F.col("near").alias("id"), F.col("scores").alias("score"))))
    reads = asked.select("id", "vector", "least").mapInArrow(_asker(index, sizes, k), f"list int, part int, id bigint, vector {vector_type}, least double")
    found = (
        reads.groupBy("list", "part").cogroup(filed.groupBy("list", "part"))
        .applyInArrow(_reader(k), "query_id bigint, id bigint, score double").union(in_sample)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
