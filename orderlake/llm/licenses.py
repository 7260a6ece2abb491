"""Recognise license notices by conditional compression.

A notice compresses far better when the compressor already knows its wording. Around each
legal cue word, every known notice is laid over the text so that their cue words meet. So a
notice is found wherever it stands, also amid other text or broken into lines. The piece of
text that it covers is compressed alone and with the license's notices as a raw zstandard
dictionary, and has to get much smaller. Candidates are ranked by the bytes that knowing the
license saves. The first one that the wording confirms wins: a few changed words (a name, a
year, a spelling) are accepted, but not where they tell licenses apart, as names, variants
and versions do.

Every document returns one row. Null and empty texts have no notice.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame

from orderlake.llm.documents import map_documents

# Usual wording of notices, one sentence a line, by SPDX identifier.
NOTICES = {
    "MIT": """Released under the MIT License.
Licensed under the MIT license.
This project is licensed under the terms of the MIT license.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
Released under the Apache License 2.0.""",
    "BSD-3-Clause": """Released under the BSD 3-Clause License.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.
Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.
Released under the GNU General Public License version 2.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
Released under the GNU General Public License version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This library is licensed under the GNU Lesser General Public License, version 3.
Released under the GNU Lesser General Public License version 3.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Licensed under the Mozilla Public License 2.0.""",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related rights to this work.
Dedicated to the public domain under CC0 1.0.""",
}
CUE = re.compile(r"licen[cs]e|copyright|permission is|redistribut|public domain|creative commons", re.I)
# Notices lie within so many characters on each side of their cue.
REACH = 400
MIN_REDUCTION = 0.3
# Differing words accepted, as a share of the notice's words.
MAX_CHANGED = 0.2

SCHEMA = "licenses array<struct<license: string, start: long, end: long, reduction: double, changed_words: long>>"
_WORD = re.compile(r"[\w.+-]*\w")
# Names, variants and versions, in lower-case words joined by spaces. Years are no versions.
_TELLING = re.compile(r"\b(?:mit|apache|[234]-clause|bsd|gnu|lesser|affero|general|(?<=gnu )library|mozilla|cc|cc0|sa|nc|nd"
                      r"|attribution|share-?alike|non-?commercial|no-?deriv\w*)\b|(?<![\w.])(?<!\d-)v?(\d{1,2}(?:\.\d+)*)(?![\w-])")
_CLOSING = re.compile(r"[.)\"']*")


def cue_places(text: str, starts: list[int]) -> list[int]:
    """Which words, given by their starts, hold the cues of ``text``."""
    return sorted({bisect_right(starts, cue.start()) - 1 for cue in CUE.finditer(text)})


def telling_words(words: list[str]) -> list[str]:
    """The words that tell licenses apart, in order; version 3.0 is the same as 3."""
    return [re.sub(r"(\.0)+$", "", m[1]) if m[1] else m[0].replace("-", "") for m in _TELLING.finditer(" ".join(words))]


def known_notices() -> list[tuple[str, list[str], list[int]]]:
    """License, words and places of cue words of every notice."""
    found = []
    for name, notices in NOTICES.items():
        for line in notices.split("\n"):
            words = list(_WORD.finditer(line))
            found.append((name, [w[0].lower() for w in words], cue_places(line, [w.start() for w in words])))
    return found


def covered_words(notice: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """Changed words of ``notice`` when it begins near ``words[start]``, and the first and last word it covers.

    Changed are words of the notice that the text lacks, and words put between those it has.
    """
    slack = int(MAX_CHANGED * len(notice))
    low = max(0, start - slack)
    near = words[low:max(0, start + len(notice) + slack)]
    same = [m for m in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return len(notice), start, start
    matched, first, end = sum(m.size for m in same), same[0], same[-1]
    changes = len(notice) - matched + max(0, end.b + end.size - first.b - (end.a + end.size - first.a))
    # Changed words at either end of the notice are covered too.
    return (changes, max(0, low + first.b - first.a),
            min(len(words), low + end.b + len(notice) - end.a) - 1)


def recognise(texts: Iterable[str | None]) -> Iterator[tuple]:
    plain = zstandard.ZstdCompressor(level=3)
    knowing = {name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
        notices.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, notices in NOTICES.items()}
    known = known_notices()
    for text in texts:
        found, done = [], 0
        for cue in CUE.finditer(text or ""):
            if cue.start() < done:
                continue
            spans = list(_WORD.finditer(text, max(done, cue.start() - REACH), cue.end() + REACH))
            words = [w[0].lower() for w in spans]
            at, present, ranked = bisect_right([w.start() for w in spans], cue.start()) - 1, set(words), []
            for name, notice, places in known:
                accepted = MAX_CHANGED * len(notice)
                if sum(word not in present for word in notice) > accepted:
                    continue
                for place in places:
                    changes, first, last = covered_words(notice, words, at - place)
                    if changes > accepted:
                        continue
                    start, end = spans[first].start(), _CLOSING.match(text, spans[last].end()).end()
                    raw = text[start:end].encode()
                    alone = len(plain.compress(raw))
                    saved = alone - len(knowing[name].compress(raw))
                    if saved >= MIN_REDUCTION * alone:
                        ranked.append((saved, -changes, saved / alone, name, start, end, words[first:last + 1], notice))
            for _, changes, reduction, name, start, end, covered, notice in sorted(ranked, reverse=True):
                if telling_words(covered) == telling_words(notice):
                    found.append({"license": name, "start": start, "end": end, "reduction": reduction, "changed_words": -changes})
                    done = end
                    break
        yield (found,)


def license_notices(docs: DataFrame) -> DataFrame:
    """Per document the recognised notices: license, place in code points, size reduction, changed words."""
    return map_documents(docs, recognise, SCHEMA)
