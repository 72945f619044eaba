"""Licence notices and texts inside documents, by likeness to templates.

Text is compared as words, without case or punctuation, by the Dice coefficient of word
bigrams. To reach it, a passage must share a fixed part of a template's bigrams and be
of about its size; those bounds leave few templates to compare for each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import PUNCTUATION_TOO, hash_ranges, split_words, text_slices

DICE = 0.8

_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MIT": ("the MIT License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    **{
        f"CC-{kind}-{version}": (f"CC {kind} {version}",)
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
_VERBS = ("Licensed under", "Released under", "This work is licensed under")
_GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
_LATER = _GNU + "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_ONLY = _GNU + "the Free Software Foundation, version {}."
_GNU_LICENCES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder. "
)
_BSD_NAMES = (
    "{}. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Headers and texts as their publishers word them.
_STANDARD = [
    *((name, _LATER.format(*of)) for name, of in _GNU_LICENCES.items()),
    *((name, _ONLY.format(*of)) for name, of in _GNU_LICENCES.items()),
    # tells this licence's full text from that of GPL-3.0, which it mostly repeats
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
    ),
    # whole texts, as the conditions of each are part of the next one's
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES.format(3) + _BSD_DISCLAIMER),
    ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES.format(4) + _BSD_DISCLAIMER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (f"CC-{kind}-{version}", f"Creative Commons {long} {version} {area}")
        for kind, long in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
        for version, area in (("3.0", "Unported"), ("4.0", "International"))
    ),
]
_FULL_TEXTS = [
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(files("touchline.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)
]
#: Licence and text: short notices in the usual wordings, grants that open longer licences, standard headers, full texts.
TEMPLATES = [(name, f"{verb} {long}") for name, names in _NAMES.items() for long in names for verb in _VERBS]
TEMPLATES += [*_GRANTS.items(), *_STANDARD, *_FULL_TEXTS]


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(0x9E3779B185EBCA87) + (hashes[1:] ^ (hashes[1:] >> np.uint64(31)))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, PUNCTUATION_TOO)
    return hash_ranges(words.data, words.start, words.end), words.first


def _best_passage(hits: np.ndarray, bigrams: np.ndarray, template: Counter) -> tuple[float, int, int]:
    """The passage most like a template: its Dice coefficient, first word and number of words.

    `hits` are the places of the template's bigrams in a text. A passage starts and ends
    with one of them and is of a size that can reach DICE; without such a passage all is 0.
    """
    size = template.total()
    ends = np.searchsorted(hits, hits + int(size * (2 - DICE) / DICE))
    # a bigram counts as often as the template has it: unless the hit so many times earlier is in the passage too
    order = np.argsort(bigrams, kind="stable")
    earlier = np.arange(len(hits)) - np.array([template[gram] for gram in bigrams[order].tolist()])
    same = (earlier >= 0) & (bigrams[order[earlier]] == bigrams[order])
    before = np.empty(len(hits), np.int64)
    before[order] = np.where(same, order[earlier], -1)
    room = ends - np.arange(len(hits))
    best = (0.0, 0, 0)
    for i in np.flatnonzero(2 * room >= DICE * (size + room) - 1e-6).tolist():
        if 2 * room[i] <= best[0] * (size + room[i]):
            continue
        span = hits[i : ends[i]] - hits[i]
        dice = 2 * np.cumsum(before[i : ends[i]] < i) / (size + span + 1)
        last = len(dice) - 1 - int(dice[::-1].argmax())
        if dice[last] > best[0]:
            best = (float(dice[last]), int(hits[i]), int(span[last]) + 2)
    return best


def find_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(id, licence, dice, first_word, n_words): passages of whole texts that are licence wording.

    For each row and licence the most alike passage, if it reaches DICE; where passages of
    several licences overlap, the most alike. Words are counted from 0. Null and empty
    texts, and templates of one word, match nothing; repeated rows repeat their results.
    """
    names = [name for name, _ in templates]
    parts = [_bigrams(_word_hashes(part)[0]).tolist() for _, part in text_slices(pa.array([t for _, t in templates]), 1)]
    counters = [Counter(part) for part in parts]
    pairs = sorted({(gram, i) for i, part in enumerate(parts) for gram in part})
    grams = np.array([gram for gram, _ in pairs], np.uint64)
    owner = np.array([i for _, i in pairs], np.int64)
    need = np.array([DICE / (2 - DICE) * len(part) if part else np.inf for part in parts])
    distinct_share = np.array([len(counter) / max(len(part), 1) for counter, part in zip(counters, parts)])

    def scan(texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        hashes, first = _word_hashes(texts)
        if not len(hashes) or not len(grams):
            return
        found = _bigrams(hashes)
        inside = np.ones(len(found), bool)
        inside[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(hashes))] - 1] = False
        low = np.searchsorted(grams, found)
        hit = np.flatnonzero(inside & (grams[np.minimum(low, len(grams) - 1)] == found))
        low, high = low[hit], np.searchsorted(grams, found[hit], "right")
        n = high - low
        at = np.repeat(hit, n)
        template = owner[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]
        text_of = np.searchsorted(first, at, "right") - 1
        key = text_of * len(names) + template
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        keys, begin, times = np.unique(key, return_index=True, return_counts=True)
        enough = times >= need[keys % len(names)] * distinct_share[keys % len(names)]
        passages: dict[int, list[tuple[float, int, int, str]]] = {}
        for one, a, b in zip(keys[enough].tolist(), begin[enough].tolist(), (begin + times)[enough].tolist()):
            row, template_no = divmod(one, len(names))
            start = int(first[row])
            dice, word, size = _best_passage(at[a:b], found[at[a:b]], counters[template_no])
            if dice >= DICE:
                passages.setdefault(row, []).append((dice, word - start, size, names[template_no]))
        for row, some in passages.items():
            taken: list[tuple[int, int]] = []
            seen = set()
            for dice, word, size, name in sorted(some, key=lambda x: (-x[0], -x[2], x[1], x[3])):
                if name not in seen and all(word >= b or word + size <= a for a, b in taken):
                    seen.add(name)
                    taken.append((word, word + size))
                    yield row, name, dice, word, size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(at + row, *rest) for at, part in text_slices(batch.column(1)) for row, *rest in scan(part)]
            row, licence, dice, word, size = zip(*rows) if rows else ((),) * 5
            columns = [
                batch.column(0).take(pa.array(row, pa.int64())),
                pa.array(licence, pa.string()),
                pa.array(dice, pa.float64()),
                pa.array(word, pa.int64()),
                pa.array(size, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, made.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    made = rows.select("id").withColumns(
        {"licence": F.lit(""), "dice": F.lit(0.0), "first_word": F.lit(0).cast("long"), "n_words": F.lit(0).cast("long")}
    ).schema
    return rows.mapInArrow(run, made).withColumnRenamed("id", id_column)
