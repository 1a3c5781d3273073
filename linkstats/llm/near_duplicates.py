"""Near-duplicate documents by ProbMinHash signatures over shingles.

A document is the set of its 5-word shingles. All have equal weight, however
often they occur, as links are defined on sets: a line repeated many times
must not hide that the rest is the same. Each shingle sends arrivals of a
Poisson process to random signature slots, and a slot keeps the shingle that
arrives first. Two signatures agree in a slot with the sets' Jaccard
similarity. Shingles whose next arrival is later than all slots stop early.
Bands of slots give candidate groups, and exact shingle sets confirm links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.text_arrays import mix, shingles, text_slices, word_hashes, word_spans
from linkstats.operators.components import component_labels
from linkstats.sources.workspace import checkpoint_root

BANDS, BAND_SLOTS = 20, 5
SIMILARITY = 0.8
TILE = 500

_ID_BITS = np.uint64(44)
_ID_MASK = np.uint64((1 << 44) - 1)


def prob_minhash(row: np.ndarray, element: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """The shingle that reaches each slot first, for each row; repeats of an element count once."""
    key = np.unique((row.astype(np.uint64) << _ID_BITS) | (element >> np.uint64(20)))
    row, element = (key >> _ID_BITS).astype(np.int64), key & _ID_MASK
    time = np.zeros(len(key))
    first = np.full(n_rows * slots, np.inf)
    who = np.zeros(n_rows * slots, np.uint64)
    turn = 0
    while len(row):
        draw = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        slot = row * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        who[slot[won]] = element[won]
        more = time < first.reshape(n_rows, slots).max(1)[row]
        row, element, time = row[more], element[more], time[more]
        turn += 1
    return who.reshape(n_rows, slots)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring slots; the band's number is part of it."""
    parts = signatures.reshape(len(signatures), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key


def _text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return shingles(word_hashes(data, starts, ends), first)


def _add_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            row, element = _text_shingles(data, offsets)
            keys = band_keys(prob_minhash(row, element, end - first, BANDS * BAND_SLOTS), BANDS)
            counts = np.where(np.bincount(row, minlength=end - first) > 0, BANDS, 0)
            flat = pa.array(keys[counts > 0].view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), flat)
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays([part["id"], part["digest"], lists], ["id", "digest", "bands"])


def _sets(column: pa.Array) -> np.ndarray:
    """Sorted distinct (row, shingle) keys of a text column."""
    found = []
    for first, _, data, offsets in text_slices(column):
        row, element = _text_shingles(data, offsets)
        found.append(np.unique(((row + first).astype(np.uint64) << _ID_BITS) | (element >> np.uint64(20))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), TILE):
            part = batch.slice(at, TILE)
            size = lambda keys, n=len(part): np.bincount((keys >> _ID_BITS).astype(np.int64), minlength=n)
            a, b = _sets(part["text_a"]), _sets(part["text_b"])
            both = size(np.intersect1d(a, b, assume_unique=True))
            alike = both >= SIMILARITY * (size(a) + size(b) - both)
            yield part.select(["source", "target"]).filter(pa.array(alike))


def _compare_tile(table: pa.Table) -> pa.Table:
    """Link the components of a tile that hold texts alike, until all such components are joined."""
    table = table.combine_chunks()
    keys = _sets(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()))
    row, element = (keys >> _ID_BITS).astype(np.int64), np.unique(keys & _ID_MASK, return_inverse=True)[1]
    sizes = np.bincount(row, minlength=table.num_rows)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component = np.array(table["component"].to_pylist(), dtype=object)
    _, group = np.unique(component, return_inverse=True)
    probe = np.array(table["probe"].to_pylist(), bool)
    seen, links = np.zeros(int(element.max(initial=0)) + 1, bool), []
    for i in np.flatnonzero(probe):
        own = element[bounds[i] : bounds[i + 1]]
        seen[own] = True
        both = np.bincount(row[seen[element]], minlength=table.num_rows)
        seen[own] = False
        alike = ~probe | (np.arange(len(probe)) > i)
        alike &= (both >= SIMILARITY * (sizes + sizes[i] - both)) & (group != group[i])
        for j in np.flatnonzero(alike):
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return pa.table({
        "source": pa.array([component[i] for i, _ in links], pa.string()),
        "target": pa.array([component[j] for _, j in links], pa.string()),
    })


def _links_within(members: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Links between components whose texts meet in a band's group but were not joined by its leader.

    members: band, digest, component, of groups of three or more. Texts
    outside the leader's component are compared with the whole group in
    tiles, so large groups of copies cost one pass and not all pairs.
    """
    groups = (
        members.groupBy("band")
        .agg(
            F.min(F.struct("digest", "component"))["component"].alias("main"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("n"),
            F.sum(F.xxhash64("digest").cast("decimal(20)")).alias("content"),
        )
        .where("low != high")
        .groupBy("content", "n")
        .agg(F.min(F.struct("band", "main")).alias("one"))
        .select("one.*", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
        .checkpoint()
    )
    if not groups.take(1):
        return None
    tile = F.pmod(F.xxhash64("digest"), "tiles").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    rows = members.join(groups, "band").withColumn("tile", tile).checkpoint()  # read three times below
    outside = F.col("component") != F.col("main")
    used = rows.where(outside).select("band", F.col("tile").alias("i")).distinct()
    sides = (
        rows.where(outside)
        .select("band", F.col("tile").alias("i"), every.alias("j"), "digest", "component", F.lit(True).alias("probe"))
        .union(
            rows.join(used, "band").select(
                "band", "i", F.col("tile").alias("j"), "digest", "component", F.lit(False).alias("probe")
            )
        )
    )
    return (
        sides.join(texts, "digest")
        .select("band", "i", "j", "component", "probe", "text")
        .groupBy("band", "i", "j")
        .applyInArrow(_compare_tile, "source string, target string")
    )


def _digest(text: Column) -> Column:
    """The text's digest, or null if it has no words."""
    return F.when(text.rlike(r"[^ \t-\r]"), F.md5(text))


def _text_classes(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every row's id and text digest, the component of near-duplicates of each digest, and the classes these form.

    The classes hold component, class_size, and first: id and digest of the
    row that stands for the class, which has its smallest id.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    digest = _digest(text)
    rows = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = rows.mapInArrow(_add_bands, f"id {id_type}, digest string, bands array<bigint>").checkpoint()
    copies = (
        prints.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.min(F.xxhash64("id")).alias("pick"), F.count("*").alias("n"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    banded = copies.select("digest", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("digest").alias("leader"), F.count("*").alias("size")).where("size > 1")
    grouped = banded.join(buckets, "band").checkpoint()
    pairs = grouped.where("digest != leader").select(F.col("leader").alias("source"), F.col("digest").alias("target")).distinct()
    needed = grouped.select("digest").distinct().join(copies.select("digest", "pick"), "digest")
    texts = (
        rows.withColumn("pick", F.xxhash64("id"))
        .join(needed, ["digest", "pick"])
        .select("digest", "text")
        .dropDuplicates(["digest"])
        .checkpoint()
    )
    links = (
        pairs.join(texts.select(F.col("digest").alias("target"), F.col("text").alias("text_b")), "target")
        .join(texts.select(F.col("digest").alias("source"), F.col("text").alias("text_a")), "source")
        .mapInArrow(_verify, "source string, target string")
        .checkpoint()
    )
    labels = component_labels(links).checkpoint()
    named = F.coalesce("component", "digest").alias("component")
    members = grouped.where("size > 2").join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    more = _links_within(members.select("band", "digest", named), texts)
    joined = copies.join(labels.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "id", "n", named)
    if more is not None:  # these join whole components, so the links within them need not be followed again
        whole = component_labels(more).select(F.col("node").alias("component"), F.col("component").alias("whole"))
        joined = joined.join(whole, "component", "left").withColumn("component", F.coalesce("whole", "component")).drop("whole")
    joined = joined.checkpoint()
    first = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    return prints, joined.select("digest", "component"), joined.groupBy("component").agg(first, F.sum("n").alias("class_size"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Documents are linked when the Jaccard similarity of their sets of 5-word
    shingles is 0.8 or more; a class is all that links reach. Returns one row
    per input row: ``id_col``, class_id (the smallest id of the class),
    class_size (rows in it) and kept (the id is class_id).

    Texts without words (null, empty, white space) are alike to nothing and
    form classes of their own. A text of fewer than five words is one
    shingle. Repeated rows are copies of each other. Ids may be null: a null
    id is kept only where its class has no other. Other columns are ignored.
    With probability below 0.001 a pair just at the limit shares no band.
    """
    prints, components, classes = _text_classes(docs, id_col, text_col)
    classes = components.join(classes, "component").select("digest", "class_size", "first", F.col("first.id").alias("class_id"))
    alone = F.col("first").isNull()
    return prints.join(classes, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (alone | F.col("id").eqNullSafe(F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: one row of each class stays, all columns unchanged.

    That is a row with the smallest id of the class; rows without an id count
    as largest. Which one stays of rows that share id and text is open. Rows
    whose text has no words all stay.
    """
    *_, classes = _text_classes(docs, id_col, text_col)
    first = classes.select(F.col("first.digest").alias("of"), F.col("first.id").alias("of_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"))
    kept = rows.join(first, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("of_id")), "left_semi")
    return kept.dropDuplicates(["digest", "id"]).union(rows.where("digest is null")).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
