"""The manifest against a tree that is built level by level in memory."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from linkstats.llm.merkle_manifest import check_received


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each leaf the (left, right) digests of each level."""
    level, owners, sides = nodes, [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    sides[leaf].append(("".join(level[j] for j in run if j < k), "".join(level[j] for j in run if j > k)))
        level, owners = [digest(*(level[k] for k in run)) for run in runs], [[leaf for k in run for leaf in owners[k]] for run in runs]
    return level[0], sides


def expected(docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[doc[1]].append(doc)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf_of(*d[:5]) for d in sorted(groups[name])]) for name in names]
    root, above = climb([subroot for subroot, _ in trees])
    found = {}
    for name, (subroot, below), top in zip(names, trees, above):
        for doc, sides in zip(sorted(groups[name]), below):
            leaf, folded, sides = leaf_of(*doc[:5]), leaf_of(*doc[:4], doc[5]), sides + top
            for left, right in sides:
                folded = digest(left, folded, right)
            found[doc[0]] = (leaf, subroot, root, digest(*(part for side in sides for part in side)), folded, folded == root)
    return found


def test_equals_a_tree_built_in_memory(spark):
    docs, sizes = [], {"big": 4500, "é": 17, "a": 16, None: 33, "": 1, "zz": 1} | {f"s{i}": 2 for i in range(15)}
    for name, size in sizes.items():
        for _ in range(size):
            i = len(docs) * 7 % 100_003 - 50
            text = None if i % 11 == 0 else "" if i % 13 == 0 else f"Text Ü {i % 5}"
            docs.append((i, name, "en" if i % 3 else None, i % 9 or None, text, text.lower() if text and i % 2 else text))
    rows = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string, received string").repartition(7)
    got = {r[0]: tuple(r[1:]) for r in check_received(rows).collect()}
    want = expected(docs)
    assert got == want
    assert {v[-1] for v in got.values()} == {True, False}


def test_one_row_and_no_rows(spark):
    rows = spark.range(1).select(F.col("id").alias("doc_id"), *(F.lit(None).cast("string").alias(c) for c in ("source", "lang", "n_chars", "text", "received")))
    (only,) = check_received(rows).collect()
    assert only.leaf == only.subroot == only.root == leaf_of(0, None, None, None, None)
    assert only.proof_sha256 == digest() and only.verified
    assert check_received(rows.limit(0)).count() == 0
