"""Links between near-equal embeddings by tiled comparison in principal-component order.

Vectors are scaled to length one and rotated so that the leading dimensions
carry most of their variance. Two tiles of vectors are compared on the leading
dimensions first. The lengths of what remains bound the rest of each product,
so rows and columns that cannot reach the threshold drop out early, and most
pairs of tiles end after the first dimensions. What is left is computed in
full.

Tasks compare two blocks of many tiles each. Every block travels once for each
block it meets, so blocks are as large as a task's memory allows, and vectors
travel as they were given and are turned where they are compared. A pair of
blocks returns counts and one tree per group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.vectors import matrix, sample_matrix, usable_vectors
from linkstats.operators.components import component_labels
from linkstats.sources.workspace import checkpoint_root

THRESHOLD = 0.9
TILE_ROWS = 2_000
#: Bytes of the vectors of a block, in double precision.
BLOCK_BYTES = 16 << 20
#: Smaller tables are cut into this many blocks, so that there is work for many tasks.
LEAST_BLOCKS = 12
SAMPLE_VECTORS = 10_000


def _turned(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, along ``axes``."""
    x = x / np.abs(x).max(1, keepdims=True)
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    return x @ axes


def _placer(axis: np.ndarray, bounds: np.ndarray) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first = _turned(matrix(batch["vector"]), axis[:, None])[:, 0]
                slab = np.searchsorted(bounds, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(slab), pa.array(first), batch["vector"]], ["id", "slab", "first", "vector"])
    return place


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b``, and which of those pairs have a product of ``threshold`` or more."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    total, start = np.zeros((len(a), len(b))), 0
    for end in sorted({-(-a.shape[1] // 4), -(-a.shape[1] // 2), a.shape[1]}):
        total += a[rows, start:end] @ b[columns, start:end].T
        rest = np.outer(np.sqrt((a[rows, end:] ** 2).sum(1)), np.sqrt((b[columns, end:] ** 2).sum(1)))
        possible = total + rest >= threshold - 1e-9
        keep, across = possible.any(1), possible.any(0)
        rows, columns, total, start = rows[keep], columns[across], total[np.ix_(keep, across)], end
        if not len(rows):
            break
    hits = total >= threshold
    for i, j in np.argwhere(np.abs(total - threshold) < 1e-12):  # too close for the order of summation not to matter
        hits[i, j] = float(np.sum(a[rows[i]] * b[columns[j]])) >= threshold
    return rows, columns, hits


def _trees(hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and columns of each connected group of a table of links."""
    rows_left = hits.any(1)
    while rows_left.any():
        rows, columns = np.zeros(len(hits), bool), np.zeros(hits.shape[1], bool)
        new = np.zeros(len(hits), bool)
        new[np.argmax(rows_left)] = True
        while new.any():
            rows |= new
            reached = hits[new].any(0) & ~columns
            columns |= reached
            new = hits[:, reached].any(1) & ~rows
        rows_left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _least_reached(n: int, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that links reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[source], label[target])
        new = label.copy()
        for end in (source, target):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(axes: np.ndarray, threshold: float, reach: float) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        side = np.asarray(table["side"])
        own = table["same"][0].as_py()
        ids, x = np.asarray(table["id"]), _turned(matrix(table["vector"]), axes)
        order = np.lexsort((x[:, 0], side))
        ids, x, side = ids[order], x[order], side[order]
        tiles = [np.arange(i, min(i + TILE_ROWS, end)) for start, end in ((0, (side == 0).sum()), ((side == 0).sum(), len(side))) for i in range(start, end, TILE_ROWS)]
        count, source, target = np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, left in enumerate(tiles):
            for right in tiles[i:]:
                if not own and side[left[0]] == side[right[0]] or x[right[0], 0] > x[left[-1], 0] + reach or x[left[0], 0] > x[right[-1], 0] + reach:
                    continue
                rows, columns, hits = linked(x[left], x[right], threshold)
                rows, columns = left[rows], right[columns]
                if left[0] == right[0]:
                    hits &= rows[:, None] != columns[None, :]
                else:
                    count[columns] += hits.sum(0)
                count[rows] += hits.sum(1)
                for r, c in _trees(hits):
                    group = np.unique(np.concatenate([rows[r], columns[c]]))
                    source.append(np.full(len(group) - 1, group[0]))
                    target.append(group[1:])
        label = _least_reached(len(ids), np.concatenate(source), np.concatenate(target))
        some, tied = np.flatnonzero(count), np.flatnonzero(label != np.arange(len(ids)))
        join = lambda *parts: np.concatenate(parts).astype(np.int64)
        return pa.table({"source": join(ids[some], ids[label[tied]]), "target": join(ids[some], ids[tied]), "n": join(count[some], np.zeros(len(tied)))})
    return compare


def embedding_links(rows: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Which vectors have a near-equal one, over all pairs, by cosine in double precision.

    Returns one row per id: ``id_col``, n_links (other vectors with a cosine
    of ``threshold`` or more), component_id (the smallest id that links
    reach) and kept (the id is component_id). Ids are whole numbers.

    Vectors that are null, zero, of unusual length or hold null or
    non-finite components link with nothing. Rows that repeat an id count
    once; rows without an id are left out. Other columns are ignored. The
    rotation is fitted to a sample of ``SAMPLE_VECTORS``; it affects speed,
    not results.
    """
    checkpoint_root(rows.sparkSession)
    vectors = usable_vectors(rows, id_col, vector_col).checkpoint()
    n = vectors.count()
    ids = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    _, sample = sample_matrix(vectors, n, SAMPLE_VECTORS)
    if not len(sample):
        return ids.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample /= np.sqrt((sample**2).sum(1, keepdims=True))
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()
    rows_each = max(TILE_ROWS, min(n // LEAST_BLOCKS, BLOCK_BYTES // (8 * len(axes))))
    slabs = -(-n // rows_each)
    bounds = np.quantile(sample @ axes[:, 0], np.arange(1, slabs) / slabs) if slabs > 1 else np.zeros(0)
    given = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(_placer(axes[:, 0], bounds), f"id bigint, slab int, first double, vector {given}").checkpoint()

    edges = placed.groupBy("slab").agg(F.count("*").alias("n"), F.min("first").alias("low"), F.max("first").alias("high"))
    parts = F.ceil(F.col("n") / (2 * rows_each)).cast("int")
    tiles = edges.select("slab", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "low", "high", parts.alias("parts")).checkpoint()
    # Unit vectors with this cosine are no farther apart than this in any one dimension.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    other = tiles.select(*[F.col(c).alias(f"{c}_b") for c in ("slab", "part", "low", "high")])
    near = (F.col("low_b") <= F.col("high") + reach) & (F.col("low") <= F.col("high_b") + reach)
    once = F.struct("slab", "part") <= F.struct(F.col("slab_b").alias("slab"), F.col("part_b").alias("part"))
    pairs = tiles.join(other, near & once).select(
        "slab", "part", "slab_b", "part_b", ((F.col("slab") == F.col("slab_b")) & (F.col("part") == F.col("part_b"))).alias("same")
    )
    key = ["slab", "part", "slab_b", "part_b", "same"]
    uses = pairs.select(*key, F.col("slab").alias("of"), F.col("part").alias("of_part"), F.lit(0).alias("side")).union(
        pairs.where("not same").select(*key, F.col("slab_b"), F.col("part_b"), F.lit(1))
    )
    blocks = placed.join(tiles.select("slab", "parts").distinct(), "slab").select(
        F.col("slab").alias("of"), F.pmod(F.xxhash64("id"), "parts").cast("int").alias("of_part"), "id", "vector"
    )
    compared = blocks.join(uses, ["of", "of_part"]).groupBy(*key[:4]).applyInArrow(_compare(axes, threshold, reach), "source bigint, target bigint, n bigint")
    found = compared.checkpoint()
    links = found.where("n > 0").groupBy(F.col("source").alias("id")).agg(F.sum("n").alias("n_links"))
    labels = component_labels(found.where("n = 0")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return ids.join(links, "id", "left").join(labels, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links of the whole ``embeddings`` table at a cosine of 0.9."""
    return embedding_links(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
