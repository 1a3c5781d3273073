"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it belongs to it.

Rows are the leaves of one tree per group, in id order; 16 neighbouring nodes
become one node above them. The group roots are the leaves of one more tree,
whose root stands for the dataset. A proof lists the digests beside the path
from a leaf to the root, so that a row can be checked without the others.

Trees are built by time-forward processing. Every node has a label, the last
leaf below it and its level, so that label order visits a node right after
what lies below it. A sweep in label order keeps digests in a priority queue
until the node that needs them is reached. A sweep in reverse order hands the
proof of each node down to the nodes below it. One sweep covers three levels:
Spark sorts and deals the leaves in runs of 4,096, so that a large group is
spread over many tasks, and the queue holds fewer than 50 entries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.operators.ordering import numbered_in_order
from linkstats.sources.workspace import checkpoint_root

FANOUT = 16
LEVELS = 3
SPAN = FANOUT**LEVELS

_MESSAGE, _NODE, _LEAF = range(3)
_NODES = pa.schema([("tree", pa.string()), ("n", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("below", pa.list_(pa.string())), ("digest", pa.string())])


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, ':' and the value, or '-' if it is null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _height(n: int) -> int:
    """Levels above ``n`` leaves, as far as one sweep goes."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _last(place: int, level: int) -> int:
    """The last leaf that a node can have below it."""
    return (place + 1) * FANOUT**level - 1


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above leaves that come sorted by tree and place."""
    queue: list[tuple] = []  # (last leaf and level of the node to tell, place of the sender, its digest)
    tree, n, found = None, 0, []

    def visit_nodes_before(leaf: float) -> None:
        while queue and queue[0][0] < leaf:
            last, level = queue[0][:2]
            below = []
            while queue and queue[0][:2] == (last, level):
                below.append(heapq.heappop(queue)[3])
            place, digest = last // FANOUT**level, sha256("".join(below).encode()).hexdigest()
            found.append((tree, n, level, place, below, digest))
            if level < _height(n):
                heapq.heappush(queue, (_last(place // FANOUT, level + 1), level + 1, place, digest))

    for batch in batches:
        for of, place, size, digest in zip(*(batch[c].to_pylist() for c in ("tree", "place", "n", "digest"))):
            visit_nodes_before(place if of == tree else float("inf"))
            tree, n = of, size
            heapq.heappush(queue, (_last(place // FANOUT, 1), 1, place, digest))
        yield _batch(found, _NODES)
        found.clear()
    visit_nodes_before(float("inf"))
    yield _batch(found, _NODES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves with their proofs. Rows come in reverse label order; messages stand before the node they are for."""
    queue: list[tuple] = []  # (last leaf and level of the receiver, both negative, digests before and after the path)
    for batch in batches:
        leaves, proofs = [], []
        columns = ("kind", "level", "place", "below", "before", "after")
        for i, (kind, level, place, below, before, after) in enumerate(zip(*(batch[c].to_pylist() for c in columns))):
            if kind == _MESSAGE:
                heapq.heappush(queue, (-_last(place, level), -level, before, after))
                continue
            _, _, before, after = heapq.heappop(queue)
            if kind == _LEAF:
                leaves.append(i)
                proofs.append((before, after))
                continue
            for k, child in enumerate(range(place * FANOUT, place * FANOUT + len(below))):
                sides = ["".join(below[:k]), *before], ["".join(below[k + 1 :]), *after]
                heapq.heappush(queue, (-_last(child, level - 1), 1 - level, *sides))
        kind = pa.list_(pa.string())
        sides = [pa.array(side, kind) for side in (zip(*proofs) if proofs else ([], []))]
        kept = batch.take(pa.array(leaves, pa.int64()))
        yield pa.RecordBatch.from_arrays([kept["tree"], kept["place"], kept["row"], *sides], ["tree", "place", "row", "before", "after"])


def _sweeps(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All nodes above ``leaves`` (tree, place, n, digest), one table per sweep, and the root digest of each tree."""
    tables, roots = [], leaves.where("n = 1").select("tree", "digest")
    while True:
        run = F.floor(F.col("place") / SPAN)
        rows = leaves.where("n > 1").select("tree", "place", "n", "digest")
        nodes = rows.repartition("tree", run).sortWithinPartitions("tree", "place")
        nodes = nodes.mapInArrow(_build, "tree string, n bigint, level int, place bigint, below array<string>, digest string").checkpoint()
        tables.append(nodes)
        roots = roots.unionByName(nodes.where(f"n > power({FANOUT}, level - 1) and n <= power({FANOUT}, level)").select("tree", "digest"))
        leaves = nodes.where(f"level = {LEVELS} and n > {SPAN}").select("tree", "place", F.ceil(F.col("n") / SPAN).alias("n"), "digest")
        if leaves.isEmpty():
            return tables, roots


def _proofs(leaves: DataFrame, tables: list[DataFrame], given: DataFrame | None = None) -> DataFrame:
    """``leaves`` (tree, place, n, row) with the digests before and after their path.

    ``given`` has what each tree's root is to hand down (tree, before, after),
    which is nothing for the topmost tree.
    """
    spark = leaves.sparkSession
    sizes = [leaves.select("tree", "place", "n", "row")]
    for nodes in tables[:-1]:
        top = nodes.where(f"level = {LEVELS} and n > {SPAN}")
        sizes.append(top.select("tree", "place", F.ceil(F.col("n") / SPAN).alias("n"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row")))
    height = F.when(F.col("n") <= 1, 0)
    for level in range(1, LEVELS + 1):
        height = height.when(F.col("n") <= FANOUT**level, level)
    above = None
    for rows, nodes in zip(reversed(sizes), reversed(tables)):
        ends = rows.where(f"place = 0 and n <= {SPAN}").select("tree", height.alias("level"), F.lit(0).cast("bigint").alias("place"))
        none = F.array().cast("array<string>")
        messages = ends.select("*", none.alias("before"), none.alias("after")) if given is None else ends.join(given, "tree")
        if above is not None:
            messages = messages.unionByName(above.select("tree", F.lit(LEVELS).alias("level"), "place", "before", "after"))
        parts = [
            messages.withColumn("kind", F.lit(_MESSAGE)),
            nodes.select("tree", "level", "place", "below", F.lit(_NODE).alias("kind")),
            rows.select("tree", F.lit(0).alias("level"), "place", "row", F.lit(_LEAF).alias("kind")),
        ]
        mixed = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        width = F.expr("shiftleft(1L, 4 * level)")
        mixed = mixed.withColumn("last", (F.col("place") + 1) * width - 1).withColumn("run", F.floor(F.col("place") * width / SPAN))
        mixed = mixed.repartition("tree", "run").sortWithinPartitions("tree", "run", F.desc("last"), F.desc("level"), "kind")
        schema = f"tree string, place bigint, row {leaves.schema['row'].dataType.simpleString()}, before array<string>, after array<string>"
        above = mixed.drop("last", "run").mapInArrow(_hand_down, schema)
        if rows is not sizes[0]:
            above = above.checkpoint()
    return above


def manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """All rows with subroot (their group's digest), root (the dataset's), and their proof as ``before`` and ``after``.

    ``leaf_col`` is the digest of each row. The proof has an entry per level,
    from the leaf up: the digests to the left and to the right of the path.
    Leaves are ordered by id, nulls first, and rows that share an id by their
    digest. Groups are ordered by name, the null group first. Other columns are
    kept. An empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.concat(F.lit("="), F.col(group_col).cast("string"))
    held = rows.select(F.coalesce(tree, F.lit("")).alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row"))
    held = numbered_in_order(held.checkpoint(), [F.col("id"), F.col("digest")], "place", "tree", "bigint")
    held = held.withColumn("place", F.col("place") - 1).join(held.groupBy("tree").agg(F.count("*").alias("n")), "tree")
    tables, subroots = _sweeps(held)

    groups = numbered_in_order(subroots, [F.col("tree")], "place", kind="bigint")
    n_groups = groups.count()
    groups = groups.select(F.lit("").alias("tree"), F.col("place") - 1, F.lit(n_groups).cast("bigint").alias("n"), "digest", F.struct("tree", "digest").alias("row")).toDF("tree", "place", "n", "digest", "row")
    group_tables, top = _sweeps(groups)
    found = _proofs(groups, group_tables)
    root = top.select("digest").first()
    given = found.select(F.col("row.tree").alias("tree"), "before", "after").checkpoint()
    proven = _proofs(held, tables, given).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return proven.select("row.*", "subroot", F.lit(root and root.digest).alias("root"), "before", "after")


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def check_received(docs: DataFrame, received_col: str = "received") -> DataFrame:
    """Check texts as they were received against the manifest of the documents that were sent.

    ``docs`` has doc_id, source, lang, n_chars, text and the received text.
    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the proof),
    folded_root (what the received row and the proof give) and verified.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*others, F.col("text"))
    same = F.col(received_col).eqNullSafe(F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(~same, row_digest(*others, F.col(received_col))).alias("received"))
    proof = F.array_join(F.flatten(F.zip_with("before", "after", lambda b, a: F.array(b, a))), "")
    folded = fold(F.coalesce("received", "leaf"), F.col("before"), F.col("after"))
    found = manifest(rows).select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
