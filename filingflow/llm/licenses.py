"""Licences of files, from notices in them and from licence files above them.

Licence notices, source headers and licence texts are known by short templates.
Each is compared with the runs of as many words, anywhere in a file, that hold
its telling words, by the cosine of sparse TF-IDF vectors. Line breaks, comment
marks and common ways to write a licence's name make no difference. An SPDX
identifier is taken as it stands. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log, sqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.operators.joins import broadcast_if_small
from filingflow.sources.tables import stored

#: Names as they stand in notices, by licence. Words are written as ``_words`` gives them.
NAMES: dict[str, list[str]] = {
    "MIT": ["mit license", "mit"], "ISC": ["isc license", "isc"], "Apache-2.0": ["apache license 2", "apache license", "apache 2"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "new bsd license"], "BSD": ["bsd license"],
    "MPL-1.1": ["mozilla public license 1.1"], "MPL-2.0": ["mozilla public license 2"],
    "EPL-1.0": ["eclipse public license 1"], "EPL-2.0": ["eclipse public license 2"], "BSL-1.0": ["boost software license 1"],
    "Zlib": ["zlib license"], "Unlicense": ["unlicense"], "CC0-1.0": ["cc0", "cc zero"],
}

#: Parts of source headers and licence texts.
TEXTS: dict[str, list[str]] = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Use of this source code is governed by an MIT-style license"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission",
                     "Use of this source code is governed by a BSD-style license"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "EPL-2.0": ["Eclipse Public License - v 2.0 The accompanying program is provided under the terms"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal"],
    "reserved": ["All rights reserved."],
}

#: GNU licences: name, version, and the date at the head of the text.
_GNU = [("GPL", "", "1", "February 1989"), ("GPL", "", "2", "June 1991"), ("GPL", "", "3", "29 June 2007"), ("LGPL", "Library", "2", "June 1991"),
        ("LGPL", "Lesser", "2.1", "February 1999"), ("LGPL", "Lesser", "3", "29 June 2007"), ("AGPL", "Affero", "3", "19 November 2007")]

#: Licences that count only if none of the others is found: their words are part of those, or say less.
_WITHIN = {"BSD-2-Clause": ["BSD-3-Clause"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "0BSD": ["ISC"],
           "GPL": ["GPL-1.0", "GPL-2.0", "GPL-3.0"], "LGPL": ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0"], "AGPL": ["AGPL-3.0"]}

LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
_CUE = r"licen[cs]|rights reserved|permission|redistribution|creative ?commons|\bcc[ -]?(?:by|0|zero)|\b[al]?gpl|unencumbered|as-is"
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SPELLINGS = [(re.compile(a), b) for a, b in [
    (r"creativecommons\.org/licenses/|creative commons", "cc "), (r"opensource\.org/licenses?/", "license "), (r"licen[cs]e", "license"),
    (r"\b([al]?gpl|mpl)[ -]?v?(?=\d|\b)", r"\1 "), (r"\bagpl\b", "gnu affero general public license"), (r"\blgpl\b", "gnu lesser general public license"),
    (r"\bgpl\b", "gnu general public license"), (r"\bmpl\b", "mozilla public license"), (r"\battribution\b", "by"), (r"\bshare ?alike\b", "sa"),
    (r"\bnon-?commercial\b", "nc"), (r"\bno-?deriv(?:ative)?s?\b", "nd"), (r"\bv\.? ?(?=\d)", ""), (r"(?<=\d)\.0\b(?!\.\d)", "")]]
_SKIPPED = {"the", "version", "a", "an"}

#: Words that tell licences apart. A run of words must hold all those of a template; it is found by the first of them.
_NAMING = {"mit", "isc", "apache", "bsd", "gnu", "lesser", "library", "affero", "mozilla", "eclipse", "boost", "zlib", "unlicense", "cc", "cc0", "zero",
           "permission", "redistribution", "endorse", "unencumbered", "reserved", "implied"}
_TELLING = _NAMING | {"sa", "nc", "nd", "under", "governed", "simplified", "new", "charge", "fee", "appear"}


def _words(text: str) -> list[str]:
    """Words in lower case, with one spelling for each licence name and version."""
    text = text.lower()
    for pattern, name in _SPELLINGS:
        text = pattern.sub(name, text)
    return [w for w in _WORD.findall(text) if w not in _SKIPPED]


def _templates() -> list[tuple[str, list[str]]]:
    """Licence and words of every template."""
    out = [(name, _words(t)) for name, texts in TEXTS.items() for t in texts]
    names = {name: list(forms) for name, forms in NAMES.items()}
    for short, kind, number, date in _GNU:
        title = " ".join(f"gnu {kind} general public license".lower().split())
        name = f"{short}-{number if '.' in number else number + '.0'}"
        names.setdefault(name, []).append(f"{title} {number}")
        names.setdefault(short, [title])
        out += [(name, _words(t)) for t in (
            f"{title} Version {number}, {date}", f"under the terms of version {number} of the {title}", f"either version {number} of the {title}",
            f"under the terms of the {title} version {number} as published by the Free Software Foundation",
            f"under the terms of the {title} as published by the Free Software Foundation; version {number}",
            f"under the terms of the {title} as published by the Free Software Foundation, either version {number} of the License")]
    out += [(name, _words(form)) for name, forms in names.items() for n in forms
            for form in (f"under {n}", f"under the terms of {n}", f"license {n}", f"subject to the terms of the {n}")]
    for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        out += [(f"CC-{kind.upper()}-{v}", _words(f"cc {kind} {v}")) for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    return out


def _notice(text: str, templates: list, idf: dict[str, float], least: float) -> tuple[str | None, float | None]:
    """Licence and score of a text that speaks of licensing."""
    if stated := _SPDX.search(text):
        return re.sub(r"(?i)-only\b|-or-later\b|\+", "", stated[1]), 1.0
    words, places = _words(text), defaultdict(list)
    for i, w in enumerate(words):
        if w in _NAMING:
            places[w].append(i)
    found: dict[str, tuple[float, int]] = {}
    for name, vector, telling, anchor, before, length in templates:
        seen = set()
        for at in places.get(anchor, ()):
            run = tuple(words[max(0, at - before) : max(0, at - before + length)])
            if run in seen or not telling.issubset(run):
                continue
            seen.add(run)
            counts = Counter(run)
            size = sqrt(sum((n * idf.get(w, 1.0)) ** 2 for w, n in counts.items()))
            score = round(sum(n * idf.get(w, 1.0) * vector.get(w, 0.0) for w, n in counts.items()) / size, 6)
            if score >= least:
                found[name] = max(found.get(name, (0.0, 0)), (score, -at))
    left = [n for n in found if not any(other in found for other in _WITHIN.get(n, ()))]
    left = [n for n in left if n != "reserved"] or left
    best = max(left, key=found.__getitem__, default=None)
    return best, found[best][0] if best else None


def nearest_licence(text: Column, least: float = 0.75) -> Column:
    """Struct of ``licence`` and ``score``: the template nearest to a run of words of the text, null below ``least``.

    Of equally near ones the first in the text counts. An SPDX expression comes before all templates; it
    is given as written, but without "only" and "or later".
    """
    known = _templates()
    seen = Counter(w for _, words in known for w in set(words))
    idf = {w: 1 + log(len(known) / n) for w, n in seen.items()}
    templates = []
    for name, words in known:
        values = {w: n * idf[w] for w, n in Counter(words).items()}
        size = sqrt(sum(v * v for v in values.values()))
        anchor = next(w for w in words if w in _NAMING)
        telling = frozenset(w for w in words if w in _TELLING or w[0].isdigit())
        templates.append((name, {w: v / size for w, v in values.items()}, telling, anchor, words.index(anchor), len(words)))

    @F.arrow_udf("struct<licence: string, score: double>")
    def found(column: pa.Array) -> pa.Array:
        cues = pc.match_substring_regex(column.fill_null(""), _CUE, ignore_case=True).to_pylist()
        rows = [_notice(text.as_py(), templates, idf, least) if cue else (None, None) for text, cue in zip(column, cues, strict=True)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.string()), pa.array([s for _, s in rows], pa.float64())],
                                          ["licence", "score"])

    return found(text)


def scan_licences(files: DataFrame, path: str = "path", text: str = "text", key: str = "path") -> DataFrame:
    """Licence of every file.

    Returns ``key``, ``path``, ``licence``, ``score`` and ``origin``: ``notice``
    if the file has its own, ``directory`` if inherited, null without any. Of several licence
    files in a directory the first in order counts. Null and empty texts have no
    notice; a file without a path inherits nothing.
    """
    parts = F.split("path", "/")
    scanned = stored(files.select(F.col(f"`{key}`").alias("key"), F.col(f"`{path}`").alias("path"), nearest_licence(F.col(f"`{text}`")).alias("own"))
                     .withColumn("folder", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")), "scanned-licences")
    granted = (scanned.where(F.element_at(parts, -1).rlike(LICENCE_FILES) & F.col("own.licence").isNotNull())
               .groupBy(F.col("folder").alias("above")).agg(F.min_by("own", "path").alias("given")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = (scanned.where("folder is not null").select("folder").distinct().withColumn("above", F.explode(F.array_distinct(above)))
               .join(granted, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    out = scanned.join(broadcast_if_small(stored(folders, "licensed-folders")), "folder", "left")
    own = F.col("own.licence").isNotNull()
    chosen = F.when(own, F.col("own")).otherwise(F.col("given"))
    return out.select(F.col("key").alias(key) if key != "path" else F.col("path"), *(["path"] if key != "path" else []), chosen["licence"].alias("licence"),
                      chosen["score"].alias("score"), F.when(own, "notice").when(F.col("given").isNotNull(), "directory").alias("origin"))
