"""License notices in texts, found by MinHash over overlapping windows.

Each template is compared with windows at most four times its length, which
overlap by half, so a copy of it lies whole in one of them and makes up a fair
part of it. Enough MinHash bands of one value each are used that such a window
almost surely shares a band with the template. The shingles that they really
share then decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.text_arrays import lower, shingles, text_slices, word_hashes, word_spans

#: Licenses that source files name in an "SPDX-License-Identifier" line.
IDENTIFIERS = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0",
    "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Notices by which texts declare a license and texts of short licenses, by SPDX identifier and form.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License",
    "MIT licensed": "Licensed under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "MIT terms": "under the terms of the MIT License",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "BSD-3-Clause endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "Zlib text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution.",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "Unlicense": "This is free and unencumbered software released into the public domain",
} | {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS}

CONTAINED = 0.8
MISS = 1e-4

_GAPS = np.arange(256) < 128
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def _bands(contained: float) -> int:
    """How many MinHash values miss a window of which the template is a quarter with a chance of ``MISS`` at most."""
    return int(np.ceil(np.log(MISS) / np.log(1 - contained / 4)))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each word, and the index of each row's first one."""
    data = lower(data)
    starts, ends, first = word_spans(data, offsets, _GAPS)
    return word_hashes(data, starts, ends), starts, ends, first


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: Mapping[str, str], contained: float) -> None:
        self.names, self.contained = list(templates), contained
        self.factors = np.random.default_rng(0).integers(1, 1 << 63, _bands(contained), np.uint64) * np.uint64(2) + np.uint64(1)
        self.sets = []
        #: By number of words, the templates of fewer words than a shingle.
        self.short: dict[int, list[int]] = {}
        for k, text in enumerate(templates.values()):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _, _, first = _words(data, np.array([0, len(data)]))
            self.sets.append(np.unique(shingles(words, first)[1]))
            if 0 < len(words) < 5:
                self.short.setdefault(len(words), []).append(k)
        self.lowest = [(own * self.factors[:, None]).min(1) if len(own) else own for own in self.sets]
        #: By step, the largest power of two of shingles that a template needs: its templates.
        self.steps: dict[int, list[int]] = {}
        for k, own in enumerate(self.sets):
            if len(own) and not any(k in short for short in self.short.values()):
                self.steps.setdefault(1 << int(len(own) - 1).bit_length(), []).append(k)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, template, contained share, and first and end byte of each notice, the best of each row and template."""
        words, starts, ends, first = _words(data, offsets)
        row, shingle = shingles(words, first)
        if not len(shingle):
            return
        begin = np.searchsorted(row, np.arange(len(offsets)))
        candidates = set()
        for step, templates in self.steps.items():
            blocks = -(-np.diff(begin) // step)
            of = np.repeat(np.arange(len(blocks)), blocks)
            at = begin[of] + (np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * step
            joined = np.append(of[1:] == of[:-1], False)
            for i, factor in enumerate(self.factors):
                low = np.minimum.reduceat(shingle * factor, at)
                low = np.where(joined, np.minimum(low, np.append(low[1:], low[-1:])), low)
                for k in templates:
                    candidates.update((k, int(b), step) for b in at[low == self.lowest[k][i]])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for k, at, step in sorted(candidates):
            r = int(row[at])
            window = np.arange(at, min(at + 2 * step, begin[r + 1]))
            held = window[np.isin(shingle[window], self.sets[k])]
            share = len(np.unique(shingle[held])) / len(self.sets[k])
            if share >= self.contained and share > best.get((r, k), (0.0,))[0]:
                word = first[r] + held - begin[r]
                best[r, k] = (share, int(starts[word[0]]), int(ends[min(word[-1] + 4, first[r + 1] - 1)]))
        for size, templates in self.short.items():
            row, shingle = shingles(words, first, size)
            for k in templates:
                for at in np.flatnonzero(shingle == self.sets[k][0])[::-1]:
                    word = first[row[at]] + at - np.searchsorted(row, row[at])
                    best[int(row[at]), k] = (1.0, int(starts[word]), int(ends[word + size - 1]))
        for (r, k), found in sorted(best.items()):
            yield r, k, *found


def _scan(templates: Mapping[str, str], contained: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, contained)
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                found = list(scanner.find(data, offsets))
                if not found:
                    continue
                at = lambda r, byte: len(data[offsets[r] : byte].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array([first + r for r, *_ in found])),
                        pa.array([scanner.names[k] for _, k, *_ in found]),
                        pa.array([share for _, _, share, *_ in found]),
                        pa.array([at(r, a) for r, _, _, a, _ in found], pa.int64()),
                        pa.array([at(r, b) for r, _, _, _, b in found], pa.int64()),
                    ],
                    ["id", "license", "contained", "start", "end"],
                )
    return scan


def license_notices(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, contained: float = CONTAINED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in the texts, by the 5-word shingles of ``templates`` that they hold.

    Words are runs of letters and digits, in any case. Returns one row per
    document and template of which a window holds at least the share
    ``contained``: ``id_col``, license, contained, and start and end (the
    place of the fullest copy, in characters from 0). A template of fewer
    than five words matches where all its words follow each other.

    Null and empty texts have no notices. Repeated rows are reported each.
    Ids may be null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan(dict(templates), contained), f"id {kind}, license string, contained double, start bigint, end bigint")
    return found.withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in all ``documents``."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
