"""Licences named or quoted in texts, recognised sentence by sentence."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.words import slices

# Sentences of common licences and notices, by identifier.
SENTENCES = {
    "mit-named": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
              "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache-2-named": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.",
                       "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-2-use": ["you may not use this file except in compliance with the License."],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                      "You may obtain a copy of the License at"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc-grant": [f"Permission to use, copy, modify, {join} distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies." for join in ("and", "and/or")],
    "0bsd-grant": [f"Permission to use, copy, modify, {join} distribute this software for any purpose with or without fee is hereby granted."
                   for join in ("and", "and/or")],
    "cc0-title": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "cc0-copy": ["You should have received a copy of the CC0 Public Domain Dedication along with this software.",
                 "You should have received a copy of the CC0 legalcode along with this work."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "mit-title": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "apache-2-title": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "gpl-3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                   "alter it and redistribute it freely, subject to the following restrictions:"],
    "boost-title": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "lgpl-3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl-3-named": ["This work is licensed under the GNU General Public License, version 3.",
                    "Licensed under the GNU General Public License, version 3."],
    "cc-by-4-named": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc-by-sa-4-named": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "cc-by-nc-4-named": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}

# Sentences that hold names, as patterns of their normalised form.
PATTERNS = {
    "bsd-endorse": r"may (not )?be used to endorse or promote products derived from this software without (specific )?prior written permission$",
    "cc0-waiver": r"^to the extent possible under law .* ha(s|ve) (waived|dedicated) all copyright and related (and|or) neighboring rights to ",
}

# The first rule whose identifiers come next in a text names the licence.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]), ("MIT", ["mit-grant"]), ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-2-named", "apache-2-use", "apache-2-copy"]), ("Apache-2.0", ["apache-2-named"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("BSD-1-Clause", ["bsd-grant", "bsd-source"]),
    ("MPL-2.0", ["mpl-2-notice"]), ("ISC", ["isc-grant"]), ("0BSD", ["0bsd-grant"]), ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-title"]), ("CC0-1.0", ["cc0-waiver"]), ("CC0-1.0", ["cc0-copy"]),
    ("GPL-3.0", ["gpl-3-named"]), ("GPL-3.0", ["gpl-3-title"]), ("LGPL-3.0", ["lgpl-3-title"]),
    ("MIT", ["mit-title"]), ("Apache-2.0", ["apache-2-title"]), ("Zlib", ["zlib-grant"]), ("BSL-1.0", ["boost-title"]),
    ("CC-BY-4.0", ["cc-by-4-named"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]), ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
]

# Names that may follow "licensed under" or the like within a sentence.
NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache v2", "Apache 2", "ASL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0", "MPL v2"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, v. 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "Zlib": ["zlib", "zlib/libpng"], "ISC": ["ISC"], "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
}

# The GNU licences share their notices: names, and versions with the way they are written.
_GNU = {
    "GPL": (["GNU General Public License"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License"], ["3.0"]),
}


def _add_gnu_notices() -> None:
    """Add the sentences and rules of the notices that programs under GNU licences carry.

    Where a semicolon stands before the version, it is a sentence of its own.
    """
    modify, publisher = "you can redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
    starts = [modify, *(f"This {what} is free software, {modify}" for what in ("program", "library", "software"))]
    for family, (names, versions) in _GNU.items():
        terms = [f"{start} the {name}" for start in starts for name in names]
        SENTENCES[f"{family.lower()}-terms"] = [f"{t} {publisher};" for t in terms]
        for version in versions:
            written = {version, version.removesuffix(".0")}
            later = [f"either version {v}{of}, or (at your option) any later version." for v in written for of in (" of the License", "")]
            only = [f"version {v} of the License." for v in written]
            fixed = [f"{t} version {v} {publisher}." for t in terms for v in written] + [
                f"{start} version {v} of the {name} {publisher}." for start in starts for name in names for v in written]
            for kind, endings, whole in (("or-later", later, []), ("only", only, fixed)):
                SENTENCES[f"version-{version}-{kind}"] = endings
                SENTENCES[f"{family.lower()}-{version}-{kind}"] = [*whole, *(f"{t} {publisher}, {e}" for t in terms for e in endings)]
                RULES.extend([(f"{family}-{version}-{kind}", [f"{family.lower()}-terms", f"version-{version}-{kind}"]),
                              (f"{family}-{version}-{kind}", [f"{family.lower()}-{version}-{kind}"])])


def _add_gnu_names() -> None:
    """Add the names of the GNU licences with their versions as people write them, as in ``GPLv3`` or ``GNU GPL version 3``."""
    for family, (names, versions) in _GNU.items():
        for version in versions:
            written = {version, version.removesuffix(".0")}
            NAMES[f"{family}-{version}"] = [
                f"{name}{mark}{v}" for name in (family, f"GNU {family}", *names) for mark in ("v", " v", " ", " version ") for v in written]


_add_gnu_notices()
_add_gnu_names()

# Every known sentence that can name a licence has one of these, so a text with none needs no more reading.
CUES = r"(?i)licen[cs]e|permission|copyright|warrant|redistribut|free\s+software|unencumbered|\bcc0\b|creative\s+commons" + (
    r"|\b(?:released|distributed|published|provided|available|covered)\W+(?:under|by)\W")

# An SPDX line holds one licence or several, each with or without an exception.
_SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)", re.IGNORECASE)
_SPDX_JOIN = re.compile(r"\s+(?:AND|OR)\s+", re.IGNORECASE)

# A line without letters or digits is blank: comments have their marks there.  A form feed ends a copyright line.
_SENTENCE_END = re.compile(r"(?<=[.;:!?])(?<! v\.)\s+|\n[\W_]*\n|\f")
_COPYRIGHT_LINE = re.compile(
    r"((?:(?i:copyright[ \t]*(?:\(c\)|©|\d))|\([cC]\)[ \t]*\d|©|\bCopyright[ \t]+(?!(?i:notice|holder|owner)))[^\n]*)\n")
_NOISE = re.compile(r"[\W_]+")
_LETTER = re.compile(r"[^\W_]")


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with one space between them."""
    return _NOISE.sub(" ", sentence.lower()).strip()


_KNOWN = {normalised(s): name for name, sentences in SENTENCES.items() for s in sentences}
_PATTERNS = {name: re.compile(pattern) for name, pattern in PATTERNS.items()}


_NAMED = {normalised(written): name for name, names in NAMES.items() for written in names}
_UNDER = re.compile(
    r"\b(?:licen[cs]ed|released|distributed|published|provided|available|covered) (?:under|by) (?:the |a |an )?(?:terms of )?(?:the )?"
    rf"({'|'.join(sorted(map(re.escape, _NAMED), key=len, reverse=True))})( (?:international )?(?:public )?licen[cs]e)?( international)?"
    r"(?P<later> or (?:\(?at your option\)? )?(?:any )?(?:later|newer))?(?= (?:and|or|see|which|as|by|with|in|from|for|to|copyright|https?|a copy)\b|$)")


def _identify(sentence: str) -> str | None:
    words = normalised(sentence)
    name = _KNOWN.get(words) or next((name for name, pattern in _PATTERNS.items() if pattern.search(words)), None)
    if name is None and (under := _UNDER.search(words)):
        name = f"named:{_NAMED[under[1]]}{'-or-later' if under['later'] else ''}"
    return name


def _spans(text: str, ends: re.Pattern):
    start = 0
    for end in ends.finditer(text):
        yield start, text[start:end.start()]
        start = end.end()
    yield start, text[start:]


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences in order; a line alone counts as a sentence too.

    Each licence of an SPDX line has the identifier ``spdx:`` and its name, one that a
    sentence says something is licensed under has ``named:`` and its name.
    """
    found = {}
    text += "\n"
    # A grant may start below a copyright line or within it, so both ways to read that line count.
    readings = {text, _COPYRIGHT_LINE.sub("\\1\f", text)}
    for ends, reading in (*((_SENTENCE_END, r) for r in readings), (re.compile("\n"), text)):
        for start, sentence in _spans(reading, ends):
            if name := _identify(sentence):
                found[start + _LETTER.search(sentence).start()] = [name]
    for line in _SPDX.finditer(text):
        found[line.start(1)] = [f"spdx:{name.strip('()')}" for name in _SPDX_JOIN.split(line[1])]
    return [name for start in sorted(found) for name in found[start]]


def match_rules(ids: list[str], rules=RULES) -> list[str]:
    """Licences whose rules match the identifiers, from left to right, each once."""
    licences, at = {}, 0
    while at < len(ids):
        if ids[at].startswith(("spdx:", "named:")):
            name, used = ids[at].partition(":")[2], 1
        else:
            name, used = next(((n, len(r)) for n, r in rules if ids[at:at + len(r)] == r), (None, 1))
        if name:
            licences[name] = True
        at += used
    return list(licences)


def _scan(batches):
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        ids: list[list[str]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(pc.match_substring_regex(texts, CUES)).to_pylist():
            ids[row] = sentence_ids(texts[row].as_py())
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([match_rules(i) for i in ids], kind), pa.array(ids, kind)],
            ["doc_id", "licences", "sentences"])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``licences`` and the known ``sentences`` of every row.

    Whole texts are cut into sentences; normalised, each is looked up among the
    sentences of known licences.  The sequence of identifiers is then matched
    against ordered rules.  A text without known sentences, or none at all, has
    empty lists.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = T.ArrayType(T.StringType())
    return docs.mapInArrow(_scan, T.StructType([
        docs.schema["doc_id"], T.StructField("licences", names), T.StructField("sentences", names)]))
