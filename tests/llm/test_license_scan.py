"""License notices against the shingles of every template, looked for in whole texts."""

import random
import re

from linkstats.llm.license_scan import TEMPLATES, license_notices


def _words(text):
    return re.findall(r"[a-z0-9]+", text.lower())


def _shingles(text, size=5):
    words = _words(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_whole_notices_are_found_and_placed(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "License", "under", "of", "software", "x1", "été", "use"])
    docs = []
    for i in range(400):
        name = rng.choice([*TEMPLATES, None])
        before, after = (" ".join(word() for _ in range(rng.randrange(300))) for _ in "ab")
        notice = "" if name is None else re.sub(" ", lambda _: rng.choice([" ", "\n", " * "]), TEMPLATES[name]).upper()
        docs.append((i, f"{before}\n{notice}\n{after}", name))
    df = spark.createDataFrame(docs, "doc_id long, text string, license string")
    got = {(r.doc_id, r.license): r for r in license_notices(df).collect()}
    sets = {k: _shingles(t) for k, t in TEMPLATES.items()}
    size = {k: min(5, len(_words(t))) for k, t in TEMPLATES.items()}
    held = {(i, n): _shingles(text, n) for i, text, _ in docs for n in set(size.values())}
    want = {(i, k) for i, _, _ in docs for k, s in sets.items() if len(s & held[i, size[k]]) >= 0.8 * len(s)}
    assert set(got) == want and {(i, name) for i, _, name in docs if name} <= want
    for i, text, name in docs:
        if name:
            found = text[got[i, name].start : got[i, name].end]
            assert _shingles(found) == sets[name]


def test_changed_notice_and_odd_rows(spark):
    changed = TEMPLATES["MIT permission"].replace("merge", "blend")
    rows = [(1, changed, 0), (2, None, 0), (3, "", 0), (None, "Released under the MIT License.", 0), (4, "MIT License", 0), (5, changed[:120], 0), (6, "a " * 99999, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    assert {(r.doc_id, r.license, r.contained < 1) for r in license_notices(df).collect()} == {(1, "MIT permission", True), (None, "MIT", False)}
    assert license_notices(df.limit(0)).count() == 0


def test_short_identifiers_are_found_anywhere(spark):
    rows = [
        (1, "/* SPDX-License-Identifier: MIT */ int main() { } // SPDX-License-Identifier: MIT"), (2, "SPDX-License-Identifier: ISC"),
        (3, "SPDX-License-Identifier:"), (4, "# spdx-license-identifier: apache-2.0"), (5, "the identifier MIT license SPDX"),
    ]
    got = {(r.doc_id, r.license, r.start, r.end) for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT identifier", 3, 31), (2, "ISC identifier", 0, 28), (4, "Apache-2.0 identifier", 2, 37)}
