"""License notices in documents: winnowed fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import require
from seatplan.llm.words import parts

# Characters of a fingerprinted run, and runs of which the smallest hash is kept.
# A shared passage of GRAM + WINDOW - 1 characters always shares a fingerprint.
GRAM = 12
WINDOW = 8
BAND = 24
# Candidates that are aligned at once.
ALIGNED = 4096
# Characters that comments put before the lines of a notice.
COMMENT_MARKS = "*#/;%!|<>-"
# Notices as their licenses word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.1 header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "AGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MPL-2.0": "licensed under the Mozilla Public License, version 2.0",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "ISC": "Released under the ISC License",
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "All rights reserved": "All rights reserved.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}


class Templates(NamedTuple):
    """Template texts, and an inverted index from fingerprint to template and place."""

    names: list[str]
    codes: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray


def _characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    return codes


def squeeze(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of white space as one space, with the comment marks that begin a line; returns letters and their places."""
    blank = ((codes >= 9) & (codes <= 13)) | (codes == 32)
    filler = blank | np.isin(codes, [ord(c) for c in COMMENT_MARKS])
    breaks = (codes == 10) | (codes == 13)
    lines = np.cumsum(breaks)
    # Lines that had ended where the present run of blanks and marks began.
    before = np.maximum.accumulate(np.where(np.diff(filler, prepend=False), lines - breaks, 0))
    space = blank | (filler & (lines > before))
    kept = np.flatnonzero(~space | ~np.concatenate([[False], space[:-1]]))
    return np.where(space, np.uint32(32), codes)[kept], kept


def fingerprints(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowing: of every WINDOW runs in a row, the one with the smallest hash; returns hashes and places."""
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for i in range(GRAM):
        hashes = hashes * np.uint64(0x100000001B3) + codes[i : i + n] + np.uint64(1)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    windows = max(1, n - WINDOW + 1)
    least = hashes[:windows].copy()
    for i in range(1, min(WINDOW, n)):
        np.minimum(least, hashes[i : i + windows], out=least)
    chosen = np.zeros(n, bool)
    for i in range(min(WINDOW, n)):
        chosen[i : i + windows] |= hashes[i : i + windows] == least
    at = np.flatnonzero(chosen)
    return hashes[at], at


def index_templates(templates: dict[str, str]) -> Templates:
    codes = [squeeze(_characters(t))[0] for t in templates.values()]
    found = [fingerprints(c) for c in codes]
    prints = np.concatenate([p for p, _ in found] or [np.empty(0, np.uint64)])
    order = np.argsort(prints, kind="stable")
    template = np.repeat(np.arange(len(codes)), [len(p) for p, _ in found])[order]
    return Templates(list(templates), codes, prints[order], template, np.concatenate([a for _, a in found] or [np.empty(0, np.int64)])[order])


def align(template: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """Best local alignment of a template with each of several texts, within BAND of a diagonal (place in text less place in template).

    The texts lie in ``codes``, from ``starts`` on. An equal character scores 1,
    any edit -1. Returns a row for each text: score, template start and end, text
    start and end. Each cell carries its start in its low bits, so no path is stored.
    """
    one, width, low = 1 << 44, 2 * BAND + 1, (1 << 22) - 1
    band = np.arange(width)
    cells = np.zeros((len(starts), width), np.int64)
    best, until, end = (np.zeros(len(starts), np.int64) for _ in range(3))
    for i, letter in enumerate(template):
        at = diagonals[:, None] - BAND + band + i
        inside = (at >= 0) & (at < lengths[:, None])
        same = inside & (codes[starts[:, None] + np.where(inside, at, 0)] == letter)
        left_out = np.pad(cells[:, 1:], ((0, 0), (0, 1))) - one
        cells = np.where(same, np.maximum(cells, (i << 22) | band) + one, cells - one)
        cells = np.maximum(np.maximum(cells, left_out), 0)
        cells = np.maximum(np.maximum.accumulate(cells + band * one, axis=1) - band * one, 0)
        top = cells.argmax(axis=1)
        value = np.take_along_axis(cells, top[:, None], 1)[:, 0]
        better = value >> 44 > best >> 44
        best, until = np.where(better, value, best), np.where(better, i + 1, until)
        end = np.where(better, diagonals - BAND + top + i + 1, end)
    start = (best >> 22) & low
    return np.column_stack([best >> 44, start, until, diagonals + start - BAND + (best & low), end])


def find_notices(index: Templates, texts: pa.Array, least_coverage: float) -> pd.DataFrame:
    """Notices in ``texts``: text number, license, span, coverage of the template, share of equal characters."""
    rows, number = [], 0
    for part in parts(texts, 2_000_000):
        strings = [x or "" for x in part.to_pylist()]
        codes, places = squeeze(_characters("\0".join([*strings, ""])))
        begins = np.cumsum([0] + [len(x) + 1 for x in strings])
        starts = np.searchsorted(places, begins)
        prints, at = fingerprints(codes)
        first, n = np.searchsorted(index.prints, prints, "left"), np.searchsorted(index.prints, prints, "right")
        n -= first
        # Each fingerprint with every place that it has in a template; one candidate for each band of diagonals.
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        text = np.searchsorted(starts, np.repeat(at, n), "right") - 1
        diagonal = np.repeat(at, n) - starts[text] - index.place[entry]
        found = pd.DataFrame({"text": text, "template": index.template[entry], "diagonal": diagonal, "band": diagonal // BAND})
        notices = []
        for template, group in found.drop_duplicates(["text", "template", "band"]).groupby("template"):
            letters = index.codes[template]
            for i in range(0, len(group), ALIGNED):
                text, diagonal = (group[c].to_numpy()[i : i + ALIGNED] for c in ("text", "diagonal"))
                aligned = align(letters, codes, starts[text], starts[text + 1] - 1 - starts[text], diagonal)
                score, length = aligned[:, 0], aligned[:, 2] - aligned[:, 1]
                for j in np.flatnonzero((length >= least_coverage * len(letters)) & (score >= 0.6 * length)):
                    start, stop = places[starts[text[j]] + aligned[j, 3]], places[starts[text[j]] + aligned[j, 4] - 1] + 1
                    span = (int(start - begins[text[j]]), int(stop - begins[text[j]]))
                    notices.append((int(text[j]), -int(score[j]), template, *span, length[j] / len(letters), (score[j] / length[j] + 1) / 2))
        taken: dict[int, list[tuple[int, int]]] = {}
        for text, _, template, start, stop, coverage, equal in sorted(notices):  # the best of those that overlap
            if all(stop <= a or b <= start for a, b in taken.setdefault(text, [])):
                taken[text].append((start, stop))
                rows.append((text + number, index.names[template], start, stop, coverage, min(1.0, equal)))
        number += len(part)
    return pd.DataFrame(rows, columns=["text", "license", "start", "end", "coverage", "equal"])


def scan_licenses(
    df: DataFrame, keep: list[str], text: str = "text", templates: dict[str, str] | None = None, least_coverage: float = 0.8
) -> DataFrame:
    """One row for each license notice in a whole text: the columns ``keep``, ``license``, its span
    (code points, end exclusive), ``coverage`` (share of the template) and ``equal`` (share of equal characters).

    Case, white space and the comment marks between lines don't count. Of notices
    that overlap, the best match is returned. NULL, empty and other texts without a
    notice give no row, and so does an empty table; repeated rows give theirs each.
    Long texts are searched whole.
    """
    require(df, text, *keep)
    names = [f"k{i}" for i in range(len(keep))]
    sent = df.sparkSession.sparkContext.broadcast(index_templates(TEMPLATES if templates is None else templates))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_notices(sent.value, batch.column("text"), least_coverage)
            same = batch.take(pa.array(found.pop("text").to_numpy(np.int64)))
            kinds = {"license": pa.string(), "start": pa.int64(), "end": pa.int64(), "coverage": pa.float64(), "equal": pa.float64()}
            yield pa.record_batch({n: same.column(n) for n in names} | {c: pa.array(found[c].tolist(), t) for c, t in kinds.items()})

    kept = "".join(f"{n} {df.schema[c].dataType.simpleString()}, " for c, n in zip(keep, names))
    rows = df.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text).alias("text"))
    found = rows.mapInArrow(search, f"{kept}license string, start bigint, end bigint, coverage double, equal double")
    return found.withColumnsRenamed(dict(zip(names, keep)))
