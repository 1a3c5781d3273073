"""Reading vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id and vector, one row per id, without vectors that have no direction.

    Left out are rows without an id and vectors that are null, zero, hold
    null or non-finite components, or are not as long as most others. Of an
    id's vectors the smallest in array order counts.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def sample_matrix(vectors: DataFrame, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``most`` of the ``n`` vectors, chosen by a hash of their ids."""
    share = int(1e6 * min(1.0, most / max(n, 1)))
    rows = vectors.where(F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1_000_000)) < share).select("id", "vector")
    table = rows.limit(2 * most).toArrow()
    ids = np.asarray(table["id"])
    order = np.argsort(ids, kind="stable")
    return ids[order], matrix(table["vector"])[order]
