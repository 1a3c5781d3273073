"""Near-duplicate classes against brute force over exact shingle sets."""

import random

from linkstats.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_classes(docs):
    sets = {i: _shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in sets}


def _made_up_documents(seed=3):
    """Random word lists with exact copies, chains of edits, and half-equal texts, made up for the test."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(3000))
    docs = []
    for _ in range(40):
        words = [word() for _ in range(rng.choice((3, 40, 200)))]
        for _ in range(rng.randrange(1, 9)):
            docs.append(" ".join(words))
            if rng.random() < 0.7:
                words = list(words)
                for _ in range(max(1, len(words) // 60)):
                    words[rng.randrange(len(words))] = word()
        docs.append(" ".join(words[: len(words) // 2] + [word() for _ in range(len(words) // 2)]))
    return list(enumerate(docs))


def test_classes_equal_brute_force(spark):
    docs = _made_up_documents()
    got = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == _brute_classes(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_copies_with_a_line_repeated(spark):
    rng = random.Random(4)
    docs = []
    for _ in range(20):  # random words, made up for the test
        text, line = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (104, 10))
        docs += [text, f"{text} " + f"{line} " * 50]
    docs = list(enumerate(docs))
    got = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == _brute_classes(docs) == {i: i - i % 2 for i, _ in docs}


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (None, "one"), (6, "x " * 30000), (6, "x " * 30000), (7, "é ü ß 一 二 三")]
    df = spark.createDataFrame([(*d, 0, "k") for d in docs], "doc_id long, text string, band int, digest string")
    got = sorted((r.doc_id or 0, r.class_id, r.class_size, r.kept) for r in near_duplicate_classes(df).collect())
    assert got == [
        (0, 4, 3, False), (1, 1, 1, True), (2, 2, 1, True), (3, 3, 1, True), (4, 4, 3, True),
        (5, 4, 3, False), (6, 6, 2, True), (6, 6, 2, True), (7, 7, 1, True),
    ]
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 6, 7]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    docs = [(None, "a b"), (None, "c d"), (None, "a b"), (5, "e f"), (5, "g h"), (5, "e f"), (6, "c d"), (7, "  "), (7, "  ")]
    df = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, _content int")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    rows = left.collect()
    assert sorted(r.text for r in rows) == ["  ", "  ", "a b", "c d", "e f", "g h"]
    assert {r.text: r.doc_id for r in rows} == {"a b": None, "c d": 6, "e f": 5, "g h": 5, "  ": 7}
