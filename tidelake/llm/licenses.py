"""License notices inside documents.

Texts are read as overlapping windows of words, as long as each known notice. A window whose MinHash
values agree with a notice's in any band is a candidate. The number of bands follows from the chance
of a collision asked for, at the least similarity that a matching window can have. What share of
the notice's shingles really stands there then decides. Licenses and their versions share much of
their wording, so of notices that overlap only the one that fits best counts. Tags that name a license
by its identifier are too short for shingles and read in a step of their own.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.shingles import WORDS, minhash_factors, permuted, shingle_hashes, smallest, words_of
from tidelake.llm.tables import corpus_table

CONTAINED = 0.8
BAND_ROWS = 2
COLLISION = 0.999
PIECE = 1 << 13
SLOT_BITS = 20
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9][A-Za-z0-9.+-]*)")

# Names that follow on words such as "licensed under the".
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3", "GNU AGPL v3",
                 "GNU AGPLv3", "AGPLv3 license", "AGPL-3.0 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 license",
                   "Apache-2.0 license", "Apache Software License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    **{f"CC-{short}-4.0": [f"CC {short} 4.0", f"Creative Commons {short} 4.0", f"Creative Commons {name} 4.0"]
       for short, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "GPL": ["GNU General Public License", "GNU GPL license"],
    **{f"GPL-{v}.0": [f"GNU General Public License version {v}", f"GNU General Public License v{v}", f"GNU GPL version {v}",
                      f"GNU GPL v{v}", f"GNU GPLv{v}", f"GPLv{v} license", f"GPL-{v}.0 license"] for v in (2, 3)},
    "ISC": ["ISC License"],
    **{f"LGPL-{v}": [f"GNU Lesser General Public License version {v}", f"GNU Lesser General Public License v{v}",
                     f"GNU LGPL version {v}", f"GNU LGPL v{v}", f"LGPL v{v} license"] for v in ("2.1", "3")},
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense license"],
}
LEADS = [f"{verb} under{article}" for verb in ("licensed", "released", "distributed", "available", "published", "provided",
                                               "shared", "is licensed", "is released", "is available")
         for article in ("", " the", " a")] + ["the terms of the", "terms of the", "covered by the", "subject to the"]

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:")
_BSD_TERMS = (_BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
              " the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this"
              " list of conditions and the following disclaimer in the documentation and/or other materials provided with"
              " the distribution.")


def _gnu_header(name: str, version: str) -> str:
    return (f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software"
            f" Foundation, either version {version} of the License, or (at your option) any later version")


# Standard headers, and the passages by which the text of a license itself is known.
PASSAGES = {
    "AGPL-3.0": [_gnu_header("Affero General Public License", "3"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": [_BSD_TERMS + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": [_BSD, _BSD_TERMS + " 3. Neither the name of the copyright holder nor the names of its contributors may be"
                     " used to endorse or promote products derived from this software without specific prior written permission."],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
                " accompanying documentation covered by this license"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "GPL-2.0": [_gnu_header("General Public License", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [_gnu_header("General Public License", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                "This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [_gnu_header("Lesser General Public License", "2.1"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3": [_gnu_header("Lesser General Public License", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def all_notices() -> dict[str, list[str]]:
    """Every known notice of each license. One has to fill a shingle, or it would match nothing."""
    notices = {name: list(texts) for name, texts in PASSAGES.items()}
    for name, titles in NAMES.items():
        wordings = [f"{lead} {title}" for lead in LEADS for title in titles]
        notices.setdefault(name, []).extend(w for w in wordings if len(re.findall(r"\w+", w)) >= WORDS)
    return notices


NOTICES = all_notices()


def bands_needed(similarity: float, rows: int, chance: float) -> int:
    """Bands of ``rows`` MinHash values with which such a pair collides at least with ``chance``."""
    same = similarity**rows
    return 1 if same >= 1 else math.ceil(math.log(1 - chance) / math.log(1 - same))


@dataclass(frozen=True)
class Notice:
    name: str
    shingles: np.ndarray


def band_keys(minima: np.ndarray) -> np.ndarray:
    """Join the rows of each band into one number."""
    rows = minima.astype(np.uint64).reshape(-1, BAND_ROWS, minima.shape[1])
    band = np.arange(len(rows), dtype=np.uint64)[:, None]
    return ((rows[:, 0] << np.uint64(32) | rows[:, 1]) + band) * np.uint64(0x9E3779B97F4A7C15)


def slots(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - SLOT_BITS)


class Bands:
    """Finds notices of one length by their MinHash bands."""

    def __init__(self, width: int):
        self.width = width
        self.stride = max(1, width // 4)
        # The nearest window starts at most half a stride away, and holds the least share allowed.
        shared = max(1, math.ceil(CONTAINED * width) - self.stride // 2)
        self.bands = bands_needed(shared / (2 * width - shared), BAND_ROWS, COLLISION)

    def fill(self, notices: dict[int, np.ndarray], factors: np.ndarray) -> None:
        """Take in the shingles of each notice, by its number."""
        minima = np.column_stack([permuted(s, factors[:self.bands * BAND_ROWS]).min(1) for s in notices.values()])
        keys = band_keys(minima)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys = keys.ravel()[order]
        self.owners = np.tile(list(notices), self.bands)[order]
        #: Whether any key falls into a slot; nearly all windows end here.
        self.taken = np.zeros(1 << SLOT_BITS, bool)
        self.taken[slots(self.keys)] = True

    def candidates(self, minima: np.ndarray) -> set[tuple[int, int]]:
        """Number of a notice and start of a window that agree in a band; ``minima`` has a column for each window."""
        keys = band_keys(minima[:self.bands * BAND_ROWS, ::self.stride])
        band, window = np.nonzero(self.taken[slots(keys)])
        keys = keys[band, window]
        ranges = zip(np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right"), (window * self.stride).tolist())
        return {(owner, at) for low, high, at in ranges for owner in self.owners[low:high].tolist()}


@dataclass(frozen=True)
class Known:
    notices: list[Notice]
    lengths: list[Bands]
    factors: np.ndarray


def prepared(notices: dict[str, list[str]]) -> Known:
    known, by_width = [], defaultdict(dict)
    for name, text in ((name, text) for name, texts in notices.items() for text in texts):
        shingles = shingle_hashes(text)
        by_width[len(shingles)][len(known)] = shingles
        known.append(Notice(name, np.unique(shingles)))
    lengths = [Bands(width) for width in sorted(by_width)]
    factors = minhash_factors(BAND_ROWS * max((b.bands for b in lengths), default=0))
    for bands in lengths:
        bands.fill(by_width[bands.width], factors)
    return Known(known, lengths, factors)


def notices_in(texts: list[str | None], known: Known) -> list[list[tuple[str, int, float]]]:
    """License, first word and contained share of every notice found in each text, each occurrence once."""
    found: list[set] = [set() for _ in texts]
    hashes, size = [], 0
    for i, text in enumerate(texts):
        hashes.append(shingle_hashes(text))
        size += len(hashes[-1])
        if size >= PIECE or i == len(texts) - 1:
            search_together(hashes, found[i + 1 - len(hashes):i + 1], known)
            hashes, size = [], 0
    return [best_of(f) for f in found]


def search_together(hashes: list[np.ndarray], found: list[set], known: Known) -> None:
    """Add what stands in each of several texts to its set.

    They are read as one row of shingles, which saves time on short texts. A window that reaches into the next
    text has no fewer shingles of a notice for it, and a notice is verified within one text.
    """
    ends = np.cumsum([len(h) for h in hashes])
    longest = max((b.width for b in known.lengths), default=1)
    row = np.concatenate([*hashes, np.random.default_rng(9).integers(0, 1 << 63, longest, np.uint64)])
    for start in range(0, int(ends[-1]), PIECE):
        minima, width = permuted(row[start:start + PIECE + longest - 1], known.factors), 1
        for bands in known.lengths:
            minima, width = smallest(minima, bands.width - width + 1), bands.width
            for number, at in bands.candidates(minima):
                low, high = start + at - bands.stride, start + at + bands.width + bands.stride
                first, last = np.searchsorted(ends, (max(low, 0), min(high, ends[-1]) - 1), "right")
                for i in range(first, last + 1):
                    begin = int(ends[i]) - len(hashes[i])
                    found[i].update(occurrence(known.notices[number], hashes[i], max(low - begin, 0), high - begin))


def occurrence(notice: Notice, hashes: np.ndarray, low: int, high: int) -> Iterator[tuple[float, int, int, str, float]]:
    """Score, first and last word, license and contained share of a notice between two places, if it stands there.

    Neighbouring windows may give the same occurrence, some only in part.
    """
    hits = np.flatnonzero(np.isin(hashes[low:high], notice.shingles)) + low
    n, size = len(np.unique(hashes[hits])), len(notice.shingles)
    if n >= CONTAINED * size:
        # What is missing weighs so much that the least share allowed scores 0.
        yield n - (size - n) * CONTAINED / (1 - CONTAINED), int(hits[0]), int(hits[-1]) + WORDS - 1, notice.name, n / size


def best_of(found: set[tuple[float, int, int, str, float]]) -> list[tuple[str, int, float]]:
    """The notices in text order, without those that overlap one with a higher score."""
    kept: list[tuple[int, int, str, float]] = []
    for _, first, last, name, share in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1:])):
        i = bisect(kept, (first,))
        if (i == 0 or kept[i - 1][1] < first) and (i == len(kept) or last < kept[i][0]):
            kept.insert(i, (first, last, name, share))
    return [(name, first, share) for first, _, name, share in kept]


def tags_in(text: str | None) -> list[tuple[str, int, float]]:
    """License identifiers given as tags, with the place of the tag's first word."""
    return [(tag[1], len(words_of(text[:tag.start()])), 1.0) for tag in TAG.finditer(text or "")]


def find_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """A row for every notice and tag in a document: its license, first word (from 0) and contained share.

    Null and empty texts have none. Rows that repeat a document are each searched.
    """
    @F.pandas_udf("array<struct<license: string, first_word: bigint, contained: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = prepared(notices)
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "first_word", "contained"), f)) for f in found + tags_in(t)]
                             for t, found in zip(texts, notices_in(texts.tolist(), known))], dtype=object)

    return docs.select("doc_id", F.explode(search("text")).alias("n")).select("doc_id", "n.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice of every document."""
    return find_notices(corpus_table(spark, folder, "documents"))
