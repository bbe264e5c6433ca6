"""Licence notices in texts, by the sentences they are made of.

Texts are reduced to lower-case words and version numbers, with marks where a sentence may begin or
end. Line breaks and comment signs thus don't matter within a sentence. Known sentences of licences
are looked up there; the identifiers found, in order, are matched against rules: a licence is
recognised where its sentences follow each other in the rule's order, with at most some other words
in between.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from sitescore.llm.text import chunks, map_arrow

#: Known sentences of public licence texts and notices, by identifier. ``NAMES`` stand for any name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "software and associated documentation files (the \"Software\"), to deal in the Software "
                 "without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                 "to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "mit-notice-next": "The above copyright notice and this permission notice (including the next paragraph) "
                       "shall be included in all copies or substantial portions of the Software.",
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-is-licensed": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this permission "
                 "notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
                 "permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement:",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software without specific prior written "
                 "permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-named": "Licensed under the Apache License, Version 2.0.",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-named": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gnu-sample": "and each file should have at least the \"copyright\" line and a pointer to where the full notice "
                  "is found.",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-named": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-4-named": "Licensed under CC BY-ND 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                       "International License.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "To the extent possible under law, the person has waived all copyright and related or "
                  "neighboring rights to",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related "
                      "and neighboring rights to this software to the public domain worldwide.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "busl-title": "Business Source License 1.1",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Licences and the sentences that name them, in order. Longer rules are tried first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice-next")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-is-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("Apache-2.0", ("apache-title",)),
    ("Apache-2.0", ("apache-notice", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-named",)),
    ("GPL-3.0-only", ("gpl3-named",)),
    ("GPL-2.0-only", ("gpl2-named",)),
    ("MPL-1.1", ("mpl11-notice",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-4.0", ("cc-by-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-long",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4-named",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("BSL-1.0", ("boost-title",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BUSL-1.1", ("busl-title",)),
    ("Unlicense", ("unlicense",)),
)
#: GNU licences: start of their sentences' identifiers, licence, name, version, and date of the full text.
GNU = (
    ("gpl2", "GPL-2.0", "General", "2", "June 1991"),
    ("gpl3", "GPL-3.0", "General", "3", "29 June 2007"),
    ("lgpl2", "LGPL-2.0", "Library General", "2", "June 1991"),
    ("lgpl21", "LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("lgpl3", "LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("agpl3", "AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
#: Creative Commons licences: parts of the identifier and of the name.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Names by which short notices call a licence.
CALLED = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("BUSL-1.1", "Business Source License 1.1"),
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"),
)
#: How short notices begin that only name a licence.
OPENINGS = tuple(f"{subject}{verb} under{article}"
                 for subject in ("", "This work is ", "This project is ", "This software is ")
                 for verb in ("licensed", "released", "distributed") for article in (" the", " a", ""))


def _gnu_and_named() -> tuple[dict[str, str], list[tuple[str | None, tuple[str, ...]]], list[tuple[str, str]]]:
    """Sentences and rules of the GNU licences, and all names of licences."""
    sentences, rules, called = {}, [], list(CALLED)
    for key, licence, name, version, date in GNU:
        name, only, later = f"GNU {name} Public License", f"{licence}-only", f"{licence}-or-later"
        grant = f"This program is free software; you can redistribute it and/or modify it under the terms of the {name}"
        sentences |= {
            f"{key}-title": f"{name} Version {version}, {date}",
            f"{key}-free": f"{grant} as published by the Free Software Foundation; either version {version} of the "
                           "License, or (at your option) any later version.",
            f"{key}-free-only": f"{grant} version {version} as published by the Free Software Foundation.",
            f"{key}-free-version": f"{grant} as published by the Free Software Foundation; version {version} of the "
                                   "License.",
        }
        rules += [(only, (f"{key}-title",)), (only, (f"{key}-free-only",)), (only, (f"{key}-free-version",)),
                  (later, (f"{key}-free",)), (later, (f"{key}-free", "gpl-warranty")),
                  # Full texts end with a sample of this notice, which says nothing about the text itself.
                  (None, ("gnu-sample", f"{key}-free", "gpl-warranty"))]
        for number in sorted({version, licence.split("-")[1]}):
            for wording in (f"{name}, version {number}", f"{name} v{number}"):
                called.append((only, wording))
                called += [(later, f"{wording} {end}") for end in (
                    "or later", "or newer", "or any later version", "or (at your option) any later version")]
    for part, name in CREATIVE_COMMONS:
        for version, port in (("4.0", "International"), ("3.0", "Unported")):
            called += [(f"CC-{part}-{version}", wording) for wording in (
                f"CC {part} {version}", f"Creative Commons {name} {version} {port} License",
                f"Creative Commons {name} {version}")]
    return sentences, rules, called


#: So many other words may stand between two sentences of a rule.
MAX_BETWEEN = 100
#: Phrases of the known sentences that stand for any name of up to ``NAME_WORDS`` words.
NAMES = ("this program", "the copyright holder", "the person", "the author s")
NAME_WORDS = 12

# Words, each with all signs before it; the end counts as one, so that no sign is read twice.
_WORDS = re.compile(r"([\W_]*)(\d+(?:\.\d+)*|[^\W\d_]+|\Z)")
_SIGNS = re.compile("[ ,|]")
# Words that mark a comment line.
_REMARK = re.compile(r"^[ \t]*(?:dnl|REM|rem)\b", re.MULTILINE)
# A sentence may begin after these signs, after an empty line (but for comment signs), and in a line
# that starts with a list mark.
_BEGIN = re.compile(r"[.!?:;()<>\"|]|\n[^\w\n]*\n|\n\s*[*-]")


def normalise(text: str) -> str:
    """Lower-case words, each after a sign: ``|`` where a sentence may begin, and so end before it,
    ``,`` where one may only end, and a blank elsewhere."""
    parts = []
    for gap, word in _WORDS.findall(_REMARK.sub("", text)):
        if not word:
            break
        if gap in ("", " "):
            parts.append(" ")
        elif _BEGIN.search(gap) or "\n" in gap and not word[0].islower():
            parts.append("|")
        else:
            parts.append("," if gap.strip(" \t-/") else " ")
        parts.append(word.lower())
    return "|" + "".join(parts)[1:].replace("licence", "license") + "|"


def _pattern(sentence: str) -> str:
    words = " ".join(re.split("[ ,|]+", normalise(sentence).strip("|")))
    for name in NAMES:
        words = words.replace(name, "*", 1)
    any_name = rf"[^ ,|]+(?:[ ,|][^ ,|]+){{0,{NAME_WORDS - 1}}}?"
    return "[ ,|]".join(any_name if word == "*" else re.escape(word) for word in words.split())


def _any_of(texts) -> str:
    """Longer ones are tried first: some begin like a shorter one."""
    return "|".join(sorted(map(_pattern, set(texts)), key=len, reverse=True))


_sentences, _rules, _called = _gnu_and_named()
SENTENCES = _sentences | SENTENCES
NAMED = {f"{licence.lower()}-named": [text for other, text in _called if other == licence]
         for licence, _ in _called}
ORDERED_RULES = sorted((*RULES, *_rules, *((licence, (f"{licence.lower()}-named",)) for licence, _ in _called)),
                       key=lambda rule: -len(rule[1]))
BY_LENGTH = sorted(SENTENCES, key=lambda name: -len(SENTENCES[name]))
_led = [name for name in BY_LENGTH if SENTENCES[name].lower().startswith(NAMES)]
_fixed = [name for name in BY_LENGTH if name not in _led]
_names = sorted(((_pattern(text), name) for name, texts in NAMED.items() for text in texts),
                key=lambda pair: -len(pair[0]))
IDENTIFIERS = [*_fixed, *(name for _, name in _names), *_led]
# "or later" after a version would make it another licence.
_END = r"(?![ ,|]or[ ,|](?:later|newer|any|at)[ ,|])(?=[,|]| (?:and|or) )"
# What begins with any name is only tried where one of the words after it follows.
KNOWN = re.compile(
    r"\|(?:(?:" + "|".join(f"({_pattern(SENTENCES[name])})" for name in _fixed) + ")" + _END
    + f"|(?:{_any_of(OPENINGS)})[ ,|](?:" + "|".join(f"({pattern})" for pattern, _ in _names) + ")" + _END
    + r"|(?=[^|]*[ ,]is[ ,](?:free|distributed)[ ,])(?:"
    + "|".join(f"({_pattern(SENTENCES[name])})" for name in _led) + ")" + _END + ")")


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """Numbers of the first word and of the word after the last, and identifier of each known sentence."""
    words, found, at, place = normalise(text), [], 0, 0
    for match in KNOWN.finditer(words):
        place += len(_SIGNS.findall(words, at, match.start()))
        length = len(_SIGNS.findall(words, match.start(), match.end()))
        found.append((place, place + length, IDENTIFIERS[match.lastindex - 1]))
        at, place = match.end(), place + length
    return found


def recognise(found: list[tuple[int, int, str]]) -> list[str]:
    """Licences whose rules match the identifiers, in order; each sentence serves one rule."""
    licences, at = [], 0
    while at < len(found):
        for licence, rule in ORDERED_RULES:
            own = found[at:at + len(rule)]
            if tuple(name for *_, name in own) == rule and all(
                    after[0] - before[1] <= MAX_BETWEEN for before, after in zip(own, own[1:])):
                if licence:
                    licences.append(licence)
                at += len(rule)
                break
        else:
            at += 1
    return licences


def _scan_batches(batches):
    for rows, texts in chunks(batches):
        found = [sentence_ids(text) for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()),
             pa.array([sorted(set(recognise(x))) for x in found], pa.list_(pa.string())),
             pa.array([[name for *_, name in x] for x in found], pa.list_(pa.string()))],
            ["doc_id", "licences", "sentences"])


def scan_licences(documents: DataFrame) -> DataFrame:
    """Recognise licences in every whole text.

    Returns one row per input row: ``doc_id``, ``licences`` (sorted SPDX identifiers, each once) and
    ``sentences`` (identifiers of all known sentences, in order). A null or empty text, or one without
    a notice, has none. Other columns are left out.
    """
    return map_arrow(documents.select("doc_id", "text"), _scan_batches,
                     "doc_id long, licences array<string>, sentences array<string>")
