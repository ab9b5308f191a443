"""Licence scan: which licence notices a text holds, how much of each, and where.

Winnowed fingerprints of the templates form a small inverted index. Where a
text shares fingerprints with a template, the words around the shared place
are aligned with the template inside a band, and the matched share of the
template and its span in the text are reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL-2.0": "General", "GPL-3.0": "General", "LGPL-2.0": "Library General", "LGPL-2.1": "Lesser General",
        "LGPL-3.0": "Lesser General", "AGPL-3.0": "Affero General"}
_NAMED = {"MIT": "MIT License", "BSD": "BSD License", "BSD-2-Clause": "BSD 2-Clause License",
          "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "Zlib": "zlib License"}
_VERSIONED = {"Apache-2.0": ("Apache License", "2.0"), "MPL-1.1": ("Mozilla Public License", "1.1"),
              "MPL-2.0": ("Mozilla Public License", "2.0"), "EPL-1.0": ("Eclipse Public License", "1.0"),
              "EPL-2.0": ("Eclipse Public License", "2.0"), "BSL-1.0": ("Boost Software License", "1.0")}


def _version(name: str) -> str:
    return name.split("-")[1].removesuffix(".0")


#: How the files of some licences begin.
OPENINGS = {
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
}


def _tags(name: str) -> list[str]:
    """The lines by which source files and package metadata name a licence."""
    if name.endswith("-text"):
        return []
    return [f"SPDX-License-Identifier: {name}"] + [f"License: {name}"] * (name in _VERSIONED or name in _GNU)


#: Common licence notices as they stand in files and pages, one form a line.
NOTICES = {
    **{k: f"Released under the {name}." for k, name in _NAMED.items()},
    **{k: f"Licensed under the {name}, Version {v}.\nLicensed under the {name} {v}." for k, (name, v) in _VERSIONED.items()},
    **{k: f"This work is licensed under the GNU {name} Public License, version {_version(k)}.\n"
          f"Licensed under the GNU {name} Public License v{_version(k)}." for k, name in _GNU.items()},
    **{f"CC-{k}-{v}": f"Licensed under CC {k} {v}.\n"
                      f"This work is licensed under a Creative Commons {name} {v} {where} License."
       for k, name in _CC.items()
       for v, where in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))},
    "CC0-1.0": "Licensed under CC0 1.0 Universal.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files (the \"Software\"), to deal in the Software without "
                "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                "Software is furnished to do so, subject to the following conditions:",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met:",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                "in all copies.",
    "Apache-2.0-text": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                       "file except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0-text": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
                    "of the MPL was not distributed with this file, You can obtain one at",
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    **{f"{k}-text": f"This {'library' if k[0] == 'L' else 'program'} is free software: you can redistribute it and/or "
                    f"modify it under the terms of the GNU {name} Public License as published by the Free Software "
                    f"Foundation, either version {v} of the License, or (at your option) any later version."
       for k, name in _GNU.items() for v in [_version(k)]},
}
TEMPLATES = {name: "\n".join([forms, *([OPENINGS[name]] if name in OPENINGS else []), *_tags(name)])
             for name, forms in NOTICES.items()}
#: Words that tell licences apart; a notice has just those of its template, in order.
TELLING = re.compile(r"""v?\d+|mit|bsd|isc|zlib|apache|mozilla|eclipse|boost|gnu|general|lesser|affero|cc|cc0|nc|sa|nd
                     |gpl|lgpl|agpl|mpl|epl|bsl|attribution|noncommercial|sharealike|noderivatives|noderivs|unencumbered""", re.X)
WORD = re.compile(r"\w+")
GRAM = 3
WINDOW = 2


def fingerprints(words: list[str], gram: int = GRAM, window: int = WINDOW) -> dict[int, tuple[str, ...]]:
    """Winnowing: of each ``window`` neighbouring word n-grams, the last of the
    least in text order by reversed letters, which spreads the choice."""
    grams = [tuple(words[i:i + gram]) for i in range(len(words) - gram + 1)]
    chosen = {}
    for i in range(max(1, len(grams) - window + 1)):
        part = range(i, min(i + window, len(grams)))
        at = min(part, key=lambda k: ("".join(grams[k])[::-1], -k), default=None)
        if at is not None:
            chosen[at] = grams[at]
    return chosen


def align(template: list[str], words: list[str], band: int) -> tuple[int, int, int]:
    """Longest common word sequence with |i - j| within ``band``: matched
    words, and the first and last matched place in ``words`` (-1: none).
    Of equal alignments the one with the shorter span is taken."""
    none = (0, 0, -1, -1)  # matched, minus the span, first, last
    before = {}
    for i, t in enumerate(template):
        row = {}
        for j in range(max(0, i - band), min(len(words), i + band + 1)):
            best = max(before.get(j, none), row.get(j - 1, none))
            if words[j] == t:
                n, _, first, _ = before.get(j - 1, none)
                first = j if first < 0 else first
                best = max(best, (n + 1, first - j, first, j))
            row[j] = best
        before = row
    n, _, first, last = max(before.values(), default=none)
    return n, first, last


def telling(words: list[str]) -> list[str]:
    return [w for w in words if TELLING.fullmatch(w)]


class Index:
    """Fingerprints of templates and the places they have there."""

    def __init__(self, templates: Mapping[str, str]):
        self.words = {(name, k): [w.lower() for w in WORD.findall(form)]
                      for name, text in templates.items() for k, form in enumerate(text.split("\n"))}
        self.telling = {form: telling(words) for form, words in self.words.items()}
        self.places: dict[tuple[str, ...], list[tuple[tuple[str, int], int]]] = defaultdict(list)
        for name, words in self.words.items():
            for at, gram in fingerprints(words).items():
                self.places[gram].append((name, at))

    def find(self, text: str, least: float) -> list[dict]:
        """Matches of ``least`` coverage or more, by place; of templates that
        overlap in the text, the one with most matched words."""
        lower = WORD.findall(text.lower())
        if self.places.keys().isdisjoint(zip(*(lower[k:] for k in range(GRAM)))):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        starts = defaultdict(set)
        for k in range(len(words) - GRAM + 1):
            for name, at in self.places.get(tuple(words[k:k + GRAM]), ()):
                starts[name].add(k - at)
        found = []
        for name, places in starts.items():
            template, end = self.words[name], -1
            band = 2 + len(template) // 8
            for start in sorted(places):
                if start <= end:
                    continue
                begin = max(0, start - band)
                n, first, last = align(template, words[begin:start + len(template) + band], 2 * band)
                if n >= least * len(template) and telling(words[begin + first:begin + last + 1]) == self.telling[name]:
                    found.append((n, begin + first, begin + last, name))
                    end = begin + last
        kept = []
        for n, first, last, name in sorted(found, key=lambda x: (-x[0], len(self.words[x[3]]), x[2] - x[1], x[1], x[3])):
            if all(last < a or first > b for _, a, b, _ in kept):
                kept.append((n, first, last, name))
        return [{"license": name[0], "coverage": n / len(self.words[name]), "start": spans[first][0], "end": spans[last][1]}
                for n, first, last, name in sorted(kept, key=lambda x: x[1])]


def scan(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text) as one row per notice found: doc_id, license,
    coverage (matched share of the template's words), start and end (in
    characters). NULL and empty texts have none; a text can have several."""
    index = docs.sparkSession.sparkContext.broadcast(dict(templates))

    def found(batches):
        lookup = Index(index.value)
        for b in batches:
            rows = [{"doc_id": i, **hit} for i, t in zip(b.column("doc_id").to_pylist(), b.column("text"))
                    for hit in lookup.find(t.as_py() or "", least)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                ("start", pa.int64()), ("end", pa.int64())]))

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id bigint, license string, coverage double, start bigint, end bigint")
