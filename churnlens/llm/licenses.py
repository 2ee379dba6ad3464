"""License notices in texts, found by MinHash bands over overlapping windows.

Texts and templates are cut into windows of a few fixed lengths. Windows that agree in a band of minimum
hashes name a template, and its shingles are then counted in the text itself.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import run_hashes, split_words

#: Public license notices and license texts. Of long texts, a part that every copy holds.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        'hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
        "SOFTWARE"),
    "Apache-2.0 text": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION"),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution."),
    "BSD-3-Clause text": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."),
    # Of the notices of the GNU licenses, the part that tells license and version apart.
    "GPL-2.0 notice": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License"),
    "GPL-2.0-only notice": "GNU General Public License version 2 as published by the Free Software Foundation",
    "LGPL-2.1 notice": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License"),
    "LGPL-3.0 notice": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
        "version 3 of the License"),
    "AGPL-3.0 notice": (
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License"),
    "GNU license text": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
        "allowed."),
    "GFDL notice": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
    "Zlib text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions"),
    "CC0-1.0 notice": "has waived all copyright and related or neighboring rights to",
    "BSL-1.0 notice": "under the Boost Software License, Version 1.0.",
    "OFL-1.1 notice": "under the SIL Open Font License, Version 1.1.",
}
#: The usual short ways to name a license.
_WORDINGS = {
    "MIT": ("under the MIT License", "under MIT License", "terms of the MIT License", "is MIT licensed",
            "The MIT License (MIT)"),
    "Apache": ("under the Apache License", "terms of the Apache License", "under the Apache 2.0 License", "under Apache 2.0"),
    "BSD": ("under the BSD License", "under a BSD License", "under a BSD-style License", "terms of the BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "GPL": ("under the GNU General Public License", "terms of the GNU General Public License", "under the GPL",
            "under the GNU GPL", "under the GPLv2", "under the GPLv3"),
    "LGPL": ("GNU Lesser General Public License", "under the LGPL", "under the GNU LGPL"),
    "AGPL": ("GNU Affero General Public License", "under the AGPL", "under the AGPLv3"),
    "MPL": ("under the Mozilla Public License", "terms of the Mozilla Public License", "under the MPL"),
    "EPL": ("under the Eclipse Public License", "terms of the Eclipse Public License"),
    "ISC": ("under the ISC License",),
    "Unlicense": ("under the Unlicense",),
    "CC0": ("CC0 1.0 Universal", "under CC0"),
    "CC-BY": ("Creative Commons Attribution", "CC BY 4.0", "CC BY 3.0", "CC-BY-4.0"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC-BY-SA-4.0"),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", "CC BY-NC", "CC-BY-NC-4.0"),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "CC-BY-NC-SA": ("Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"),
    "CC-BY-NC-ND": ("Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND"),
}
_SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
         "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-only",
         "AGPL-3.0-or-later", "Unlicense", "CC0-1.0")
TEMPLATES |= {f"{name} wording {nth}": text for name, texts in _WORDINGS.items() for nth, text in enumerate(texts, 1)}
TEMPLATES |= {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in _SPDX}
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Window lengths in shingles. Short ones start everywhere and must match in every shingle; longer ones start
#: at every quarter of their length and are compared by bands of minimum hashes.
SHORT_WINDOWS, WINDOWS = (1, 2), (8, 32, 128)
BAND_ROWS = 2
#: Bands such that windows of this similarity agree in one of them with this probability.
SIMILARITY, CERTAINTY = 0.5, 0.999
BANDS = math.ceil(math.log(1 - CERTAINTY) / math.log(1 - SIMILARITY**BAND_ROWS))
_MEMO_WORDS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Passages that hold at least 80 % of the five-word shingles of a template.

    Returns (id, license, start_word, n_words, containment), the passage counted in words of the text. Case
    and punctuation around words don't matter, nor do words of punctuation only, such as comment signs. A template of five words or fewer must occur whole. A text
    may hold several notices, also of one license. A passage that several templates fit, such as a notice with
    a shorter wording inside or those of close relatives, gives a row for each; null, empty and short texts hold none. Rows that repeat
    an id each give their own passages. Other columns are ignored.
    """
    scanner = _Templates.of(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 500):
                ids, texts = (batch.column(c)[at : at + 500].to_pylist() for c in ("id", "text"))
                words, places = zip(*map(_plain_words, texts))
                for nth, name, first, last, share in scanner.passages(words):
                    start, end = places[nth][[first, last]].tolist()
                    rows.append((ids[nth], name, start, end - start + 1, share))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                ["id", "license", "start_word", "n_words", "containment"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        run, "id long, license string, start_word long, n_words long, containment double").withColumnRenamed("id", id_col)


class _PlainWords(dict):
    """Hash of each word without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word.lower().strip(string.punctuation.encode()))
        if len(self) < _MEMO_WORDS:
            self[word] = value
        return value


_PLAIN = _PlainWords()
_NOTHING = np.uint64(xxhash.xxh3_64_intdigest(b""))


def _plain_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that are more than punctuation, and the place of each among all words."""
    words = split_words(text)
    hashes = np.fromiter(map(_PLAIN.__getitem__, words), np.uint64, len(words))
    places = np.flatnonzero(hashes != _NOTHING)
    return hashes[places], places


def _hashes(text: str) -> np.ndarray:
    return run_hashes(_plain_words(text)[0], SHINGLE_WORDS)


def _window_keys(shingles: np.ndarray) -> dict[int, np.ndarray]:
    """By window length: a row per window, in the order of their starts, with the hash of each of its bands."""
    keys = {length: run_hashes(shingles, length)[:, None] for length in SHORT_WINDOWS}
    padded = np.zeros(-(-len(shingles) // WINDOWS[-1]) * WINDOWS[-1], np.uint64)
    padded[: len(shingles)] = shingles
    for length in WINDOWS:
        keys[length] = np.zeros((max(0, 4 * len(padded) // length - 3), BANDS), np.uint64)
    for band in range(BANDS):
        for row in range(BAND_ROWS):
            low = padded * np.uint64(xxhash.xxh3_64_intdigest(bytes([band, row])) | 1)
            low[len(shingles):] = np.iinfo(np.uint64).max
            size = 1
            for length in WINDOWS:
                while size < length // 4:
                    low, size = np.minimum(low[::2], low[1::2]), 2 * size
                window = np.minimum(low[:-1], low[1:])
                window = np.minimum(window[:-2], window[2:])  # a window is four steps long
                own = keys[length][:, band]
                own *= _STEP
                own += window + np.uint64(band)
    return keys


@dataclass(frozen=True)
class _Templates:
    names: list[str]
    shingles: list[np.ndarray]
    #: By window length: sorted band hashes, and the template of each. Templates may share a hash.
    bands: dict[int, tuple[np.ndarray, np.ndarray]]
    #: By number of words: templates shorter than a shingle, by the hash of all their words.
    short: dict[int, dict[int, list[str]]]

    @classmethod
    def of(cls, templates: Mapping[str, str]) -> _Templates:
        short: dict[int, dict[int, list[str]]] = {}
        for name, text in templates.items():
            words, _ = _plain_words(text)
            if 0 < len(words) < SHINGLE_WORDS:
                short.setdefault(len(words), {}).setdefault(int(run_hashes(words, len(words))[0]), []).append(name)
        names = [name for name, text in templates.items() if len(_hashes(text))]
        shingles = [_hashes(templates[name]) for name in names]
        found: dict[int, set[tuple[int, int]]] = {}
        for number, own in enumerate(shingles):
            length = max(w for w in SHORT_WINDOWS + WINDOWS if w <= len(own))
            for start in range(len(own) - length + 1):
                for key in _window_keys(own[start : start + length])[length][0].tolist():
                    found.setdefault(length, set()).add((key, number))
        bands = {length: tuple(zip(*sorted(pairs))) for length, pairs in found.items()}
        return cls(names, shingles, {length: (np.array(keys, np.uint64), np.array(owners))
                                     for length, (keys, owners) in bands.items()}, short)

    def passages(self, words: Sequence[np.ndarray]) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, license, first word, last word, containment) in the word hashes of several texts."""
        yield from self._short_passages(words)
        texts = [run_hashes(own, SHINGLE_WORDS) for own in words]
        ends = np.cumsum([len(text) for text in texts])
        keys = _window_keys(np.concatenate([*texts, np.empty(0, np.uint64)]))
        hits = set()
        for length, (known, owner) in self.bands.items():
            likely = np.zeros(1 << 16, bool)
            likely[known >> np.uint64(48)] = True
            window, band = np.nonzero(likely[keys[length] >> np.uint64(48)])
            asked = keys[length][window, band]
            first = np.searchsorted(known, asked)
            count = np.searchsorted(known, asked, "right") - first
            starts = np.repeat(window * max(1, length // 4), count)
            owners = owner[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(starts))].tolist()
            hits |= set(zip(owners, starts.tolist()))
            # A window may begin in one text and hold the beginning of the next.
            hits |= set(zip(owners, (starts + length - 1).tolist()))
        done: dict[tuple[int, int], int] = {}
        for number, start in sorted(hits):
            nth = int(np.searchsorted(ends, start, "right"))
            if nth == len(texts):
                continue
            text, template = texts[nth], self.shingles[number]
            start -= int(ends[nth]) - len(text)
            after = done.get((nth, number), 0)
            if start < after:
                continue
            low = max(after, start - len(template))
            near = np.isin(text[low : start + 2 * len(template)], template)
            # The stretch as long as the template that holds most of its shingles.
            sums = np.cumsum(np.concatenate([[0], near]))
            size = min(len(template), len(near))
            best = int((sums[size:] - sums[:-size]).argmax())
            inside = low + best + np.flatnonzero(near[best : best + size])
            share = len(np.unique(text[inside])) / len(np.unique(template))
            if share >= CONTAINMENT:
                done[nth, number] = int(inside[-1]) + 1
                yield nth, self.names[number], int(inside[0]), int(inside[-1]) + SHINGLE_WORDS - 1, share

    def _short_passages(self, words: Sequence[np.ndarray]) -> Iterator[tuple[int, str, int, int, float]]:
        ends = np.cumsum([len(own) for own in words])
        joined = np.concatenate(words)
        for length, known in self.short.items():
            runs = run_hashes(joined, length)
            likely = np.zeros(1 << 16, bool)
            likely[np.array(list(known), np.uint64) >> np.uint64(48)] = True
            places = np.flatnonzero(likely[runs >> np.uint64(48)])
            done: dict[tuple[int, int], int] = {}
            for start, key in zip(places.tolist(), runs[places].tolist()):
                nth = int(np.searchsorted(ends, start, "right"))
                if key in known and start + length <= ends[nth] and start >= done.get((nth, key), 0):
                    done[nth, key] = start + length
                    start -= int(ends[nth]) - len(words[nth])
                    for name in known[key]:
                        yield nth, name, start, start + length - 1, 1.0
