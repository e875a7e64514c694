"""License notices in documents, with how much of each is there and where.

Notices are templates. Their fingerprints are found by winnowing: of every few
neighbouring runs of ``GRAM`` words the one with the lowest hash goes into an
inverted index. A run of a document that is found there proposes a template and a
place. If enough of the template's words are near, the words of both are aligned
there in a band, which allows for words that were changed, added or left out.

The words that a match may lack cut a template into runs, the longest of which
has a known least length. Windows are as wide as this length allows, so one
indexed run always stays whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logwright.llm.license_texts import FULL_TEXTS
from logwright.llm.words import find_words, shingles, slices, text_buffer

GRAM = 2  # words of an indexed run
BAND = 6  # words by which an alignment may drift at least
COVERAGE = 0.75  # least share of a template's words

# Notices by which authors state the license of their work, in their usual words.
# Words in braces tell a license from others, so a match has all of them.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the {Apache} License, Version {2.0}.",
    "Apache-2.0 header": "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a {Creative Commons Attribution 4.0} International License.",
    "CC-BY-NC-4.0": "Licensed under {CC BY-NC 4.0}.",
    "GPL-3.0": "This work is licensed under the {GNU General Public} License, version {3}.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public} License as published by the Free Software Foundation",
    "MIT": "Released under the {MIT} License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}.",
}

# Relatives are worded alike, so that the right one fits best.
_GNU = {
    "GPL-1.0": "General Public} License, version {1", "GPL-2.0": "General Public} License, version {2",
    "LGPL-2.0": "Library General Public} License, version {2", "LGPL-2.1": "Lesser General Public} License, version {2.1",
    "LGPL-3.0": "Lesser General Public} License, version {3", "AGPL-3.0": "Affero General Public} License, version {3",
    "GFDL-1.2": "Free Documentation} License, version {1.2", "GFDL-1.3": "Free Documentation} License, version {1.3",
}
_OTHERS = {
    "AFL-3.0": "{Academic Free} License, version {3.0}", "Apache-1.1": "{Apache} License, Version {1.1}", "Artistic-2.0": "{Artistic} License {2.0}",
    "BSD-2-Clause": "{BSD 2-Clause} License", "BSD-3-Clause": "{BSD 3-Clause} License", "BSL-1.0": "{Boost} Software License, Version {1.0}",
    "CDDL-1.0": "{Common Development and Distribution} License, version {1.0}", "EPL-1.0": "{Eclipse} Public License, version {1.0}",
    "EPL-2.0": "{Eclipse} Public License, version {2.0}", "EUPL-1.2": "{European Union} Public Licence, version {1.2}", "ISC": "{ISC} License",
    "MPL-1.1": "{Mozilla} Public License, version {1.1}", "MPL-2.0 named": "{Mozilla} Public License, version {2.0}", "Zlib": "{zlib} License",
}
_TERMS = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
_MORE = {name: f"This work is licensed under the {{GNU {title}}}." for name, title in _GNU.items()}
_MORE |= {name: f"Licensed under the {title}." for name, title in _OTHERS.items()}
for _short, _long in _TERMS.items():
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported")):
        _MORE[f"CC-{_short}-{_version} named"] = f"This work is licensed under a {{Creative Commons Attribution{_long} {_version}}} {_kind} License."
        _MORE[f"CC-{_short}-{_version}"] = f"Licensed under {{CC {_short} {_version}}}."
_MORE["CC-BY-4.0 short"] = _MORE.pop("CC-BY-4.0")  # the full wording has the plain name
del _MORE["CC-BY-4.0 named"]
_MORE |= {
    "CC0-1.0": "{CC0 1.0} Universal",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
NOTICES = _MORE | NOTICES | FULL_TEXTS

# Words are runs of letters and digits, so punctuation does not matter.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def winnowed(runs: np.ndarray, window: int) -> np.ndarray:
    """The places of the runs with the lowest hash of each ``window`` neighbours,
    the rightmost of equals."""
    window = min(window, len(runs))
    lowest = np.lib.stride_tricks.sliding_window_view(runs, window)[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(lowest)) + window - 1 - lowest)


class NoticeIndex:
    """Templates by their winnowed runs."""

    def __init__(self, notices: dict[str, str]):
        self.names = sorted(notices)
        raw, offsets = text_buffer(pa.array([notices[n] for n in self.names], pa.string()))
        begin, _, words, first = find_words(raw, offsets, _BETWEEN)
        if (np.diff(first) < GRAM).any():
            raise ValueError(f"a notice needs {GRAM} words at least")
        self.words = [words[s:e] for s, e in zip(first, first[1:])]
        inside = np.cumsum((raw == ord("{")).astype(int) - (raw == ord("}")))[begin] > 0
        self.telling = [words[s:e][inside[s:e]] for s, e in zip(first, first[1:])]
        self.all_telling = np.unique(words[inside])
        runs, start = shingles(words, first, GRAM)
        rows, self.bands = [], []
        for k, notice in enumerate(self.words):
            lacking = len(notice) - math.ceil(COVERAGE * len(notice))
            whole = math.ceil((len(notice) - lacking) / (lacking + 1))  # words of the longest run that is left, at least
            self.bands.append(max(BAND, lacking))
            own = runs[start[k] : start[k + 1]]
            rows += [(int(own[i]), k, i) for i in winnowed(own, whole - GRAM + 1).tolist()]
        rows.sort()
        self.hashes = np.array([h for h, _, _ in rows], np.uint64)
        self.templates, self.places = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))

    def matches(self, words: np.ndarray, runs: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Template, coverage, and first and last word of every match in a text.
        Of overlapping matches the one stays that shares most words, less those
        that only the template or only the text has."""
        low, high = np.searchsorted(self.hashes, runs), np.searchsorted(self.hashes, runs, "right")
        places: dict[int, set[int]] = {}
        for at in np.flatnonzero(high > low).tolist():
            for k in range(low[at], high[at]):
                places.setdefault(int(self.templates[k]), set()).add(at - int(self.places[k]))
        found, told = [], set(words[np.isin(words, self.all_telling)].tolist())
        for template, proposed in sorted(places.items()):
            if not told.issuperset(self.telling[template].tolist()):
                continue
            notice, band, shifts = self.words[template], self.bands[template], np.array(sorted(proposed))
            held = np.concatenate([[0], np.cumsum(np.isin(words, notice))])
            begin, end = (np.clip(x, 0, len(words)) for x in (shifts - band, shifts + len(notice) + band))
            near = shifts[held[end] - held[begin] >= COVERAGE * len(notice)]
            for covered, first, last in (align(notice, words, s, band) for s in near.tolist()):
                if covered >= COVERAGE and np.isin(self.telling[template], words[first : last + 1]).all():
                    fit = 3 * round(covered * len(notice)) - len(notice) - (last + 1 - first)
                    found.append((-fit, first, last, template, covered))
        out, taken = [], np.zeros(len(words), bool)
        for _, first, last, template, covered in sorted(found):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                out.append((template, covered, first, last))
        return out


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[float, int, int]:
    """The share of ``template`` that a longest common subsequence with
    ``words`` covers, within ``band`` words of ``shift``, and its ends."""
    # Only the band is held: a row for each template word, a column for each drift. A cell is the
    # length so far, above bit 40, and the place of the first matched word, later ones winning ties.
    one, drift = 1 << 40, np.arange(-band, band + 1)
    cells = np.zeros((len(template) + 1, len(drift) + 1), np.int64)
    matched = np.zeros((len(template), len(drift)), np.int64)
    for i, word in enumerate(template):
        at = shift + i + drift
        inside = (at >= 0) & (at < len(words))
        same = inside & (words[np.where(inside, at, 0)] == word)
        before = cells[i, :-1]
        matched[i] = np.where(same, np.where(before >= one, before + one, one + at), 0)
        cells[i + 1, :-1] = np.maximum.accumulate(np.maximum(cells[i, 1:], matched[i]))
    length = int(cells.max()) // one
    if not length:
        return 0.0, -1, -1
    # Of the cells where a longest one ends, the nearest to the proposed place: a text may repeat a notice.
    ends = np.argwhere(matched // one == length)
    i, j = min(ends.tolist(), key=lambda c: (abs(c[1] - band), c[0] + c[1], c[0]))
    return length / len(template), int(cells[i + 1, j]) % one, shift + i + j - band


def _scan(model) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                raw, offsets = text_buffer(part.column("text"))
                begin, end, words, first = find_words(raw, offsets, _BETWEEN)
                runs, start = shingles(words, first, GRAM)
                row, found = [], []
                hit = np.flatnonzero(np.isin(runs, index.hashes))
                touched = np.unique(np.searchsorted(start, hit, "right") - 1)
                for i in touched.tolist():
                    text = raw[offsets[i] : offsets[i + 1]]
                    chars = lambda at: int(np.count_nonzero((text[: at - offsets[i]] & 0xC0) != 0x80))
                    for template, covered, a, b in index.matches(words[first[i] : first[i + 1]], runs[start[i] : start[i + 1]]):
                        row.append(i)
                        found.append((index.names[template], covered, chars(begin[first[i] + a]), chars(end[first[i] + b])))
                columns = list(zip(*found)) or [[], [], [], []]
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=[part.schema.names[0], "license", "coverage", "begin", "end"],
                )

    return scan


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, id_column: str = "doc_id") -> DataFrame:
    """Every license notice in every whole text of ``docs``: the document's id,
    ``license``, ``coverage`` (the share of the notice's words that were found
    in order), and ``begin`` and ``end`` in characters.

    ``notices`` maps names to texts of two words or more, in which braces mark
    words that must be there. A document has as many rows as notices, none if it
    has none, is null or empty. Repeated rows of ``docs`` are each scanned. Other
    columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices or NOTICES))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(_scan(model), f"`{id_column}` {kind}, license string, coverage double, begin bigint, end bigint")
