"""Find licences in texts by the sentences that licence notices consist of.

A text is normalised to lower-case words, known licence sentences are replaced
by their identifiers, and the sequence of identifiers is matched against ordered
rules: a rule fits where its sentences follow each other in its order with at
most ``GAP`` other words between two of them. Where several rules fit at one
place, the one with the most sentences counts.

All sentences are looked up in one pass, so more of them cost no more time. One
that lies within a longer one found there doesn't count: "version 2 or later" is
not also "version 2".
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

GAP = 60

# Known sentences of public licences and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-basis": "distributed under the License is distributed on an \"AS IS\" BASIS",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-condition": "The above copyright notice and this permission notice shall be included in",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "may be used to endorse or promote products derived from this software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any "
                 "purpose with or without fee is hereby granted",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                   "v. 2.0",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including "
                  "commercial applications, and to alter it and redistribute it freely",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}

# Licence and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", ("apache-notice", "apache-compliance", "apache-copy", "apache-basis")),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl2-header",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("BSL-1.0", ("boost-notice",)),
    ("Unlicense", ("unlicense",)),
    ("All-rights-reserved", ("reserved",)),
]

# Licences of the GNU family: short name, full name, versions.
GNU_LICENSES = [
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
]
LATER = ["or (at your option) any later version", "or any later version", "or later"]

# Creative Commons licences: what follows CC and what the full name says.
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

# Licences that notices name in full: identifier and names.
NAMED = [
    ("BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "New BSD License"]),
    ("ISC", ["ISC License"]),
    ("MPL-2.0", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"]),
    ("EPL-1.0", ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"]),
    ("EPL-2.0", ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"]),
]


def _add(license_: str, *texts: str) -> None:
    """Know ``texts`` as sentences that, following each other, state a licence."""
    names = tuple(" ".join(normalised(text).decode().split()) for text in texts)
    SENTENCES.update(zip(names, texts))
    RULES.append((license_, names))


def _add_families() -> None:
    for short, full, versions in GNU_LICENSES:
        for version in versions:
            spoken = {version, version.removesuffix(".0")}
            for number in spoken:
                for word in ("version ", "v", ""):
                    notice = f"under the terms of the {full} {word}{number}"
                    for text in (notice, notice.replace("terms of the ", "")):
                        _add(f"{short}-{version}-only", text)
                        for later in LATER:
                            _add(f"{short}-{version}-or-later", f"{text} {later}")
                grant = f"under the terms of the {full} as published by the Free Software Foundation"
                for after in (f"version {number} of the License", f"version {number}"):
                    _add(f"{short}-{version}-only", grant, after)
                    for later in ["or", *LATER]:
                        _add(f"{short}-{version}-or-later", grant, f"either {after} {later}")
                        _add(f"{short}-{version}-or-later", grant, f"{after} {later}")
    for short, full in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            _add(f"CC-{short}-{version}", f"Licensed under CC {short} {version}")
            _add(f"CC-{short}-{version}",
                 f"under a Creative Commons {full} {version} International License")
            _add(f"CC-{short}-{version}", f"under a Creative Commons {full} {version} Unported License")
    for license_, names in NAMED:
        for name in names:
            _add(license_, f"under the {name}")
            _add(license_, f"under the terms of the {name}")
    for license_ in sorted({name for name, _ in RULES if name != "All-rights-reserved"}):
        _add(license_, f"SPDX-License-Identifier: {license_}")


# Everything but ASCII letters and digits and bytes of other characters parts words.
_PARTING = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

FINDINGS = ("doc_id long, license string, sentences array<string>, "
            "first_word int, last_word int")


def normalised(text: str) -> bytes:
    return b" " + b" ".join(text.encode().lower().translate(_PARTING).split()) + b" "


_add_families()
_ORDERED = sorted(dict.fromkeys(RULES), key=lambda rule: -len(rule[1]))


def _searcher() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name, sentence in SENTENCES.items():
        words = normalised(sentence).decode("latin-1")
        found.add_word(words, (name, len(words), words.count(" ") - 2))
    found.make_automaton()
    return found


_KNOWN = _searcher()


def sentences(text: str) -> list[tuple[int, int, str]]:
    """First and last word number and identifier of each known sentence that is
    not part of a longer one."""
    data = normalised(text).decode("latin-1")
    places = sorted((end + 1 - size, -end, name, more) for end, (name, size, more) in _KNOWN.iter(data))
    found, words, before, reached = [], 0, 0, 0
    for at, end, name, more in places:
        if -end <= reached:
            continue
        reached = -end
        words += data.count(" ", before, at)
        before = at
        found.append((words, words + more, name))
    return found


def licenses(text: str) -> list[tuple[str, list[str], int, int]]:
    """Licence, sentences, first and last word of each finding, in order."""
    left, out = sentences(text), []
    while left:
        for license_, rule in _ORDERED:
            if rule[0] != left[0][2]:
                continue
            used = [0]
            for name in rule[1:]:
                last = left[used[-1]][1]
                used += next(([i] for i in range(used[-1] + 1, len(left))
                              if left[i][2] == name and left[i][0] - last <= GAP), [])
            if len(used) == len(rule):
                out.append((license_, list(rule), left[0][0], left[used[-1]][1]))
                left = [s for i, s in enumerate(left) if i not in used]
                break
        else:
            left = left[1:]
    return out


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence found in a text: ``doc_id, license, sentences,
    first_word, last_word``, words counted from 0 in the normalised text.

    Null, empty and other texts without a licence give no row; repeated rows
    give repeated findings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.int32(), pa.int32()]
        for batch in batches:
            rows = [(doc_id, *finding)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for finding in licenses(text.as_py() or "")]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "license", "sentences", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(run, FINDINGS)
