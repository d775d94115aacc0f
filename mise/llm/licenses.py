"""Find license statements by how well known wordings compress them.

A wording that is repeated with few changes keeps some piece of it word by
word, so unchanged pieces show where a statement may stand, on however many
lines. The words around a piece are compressed with the wording as a
zstandard raw-content dictionary, and a word-by-word comparison confirms the
statement and reports the words that differ. Where several wordings fit, the
one that saves most bytes is taken.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.llm.common import values

# What one-line statements call each license, by SPDX identifier.
NAMES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPLv3", "AGPL-3.0 License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License',
                     "2-Clause BSD License", "BSD-2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
                     "3-Clause BSD License", "BSD-3-Clause License"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0 License",
                  "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0 License",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0 License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "CC-BY-ND-4.0 License",
                     "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0 License",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0-1.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPLv2", "GPL-2.0 License"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPLv3", "GPL-3.0 License"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPLv3",
                 "LGPL-3.0 License"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0 License"),
    "Unlicense": ("Unlicense",),
}
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the "
               "terms of the {} as published by the Free Software Foundation")
_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
# Public notices and file headers, as far as they tell the license.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", _BSD_NOTICE),
    ("BSD-3-Clause", _BSD_NOTICE + """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((spdx, _GNU_HEADER.format(name) + end)
      for spdx, name, version in (("AGPL-3.0", "GNU Affero General Public License", 3),
                                  ("GPL-2.0", "GNU General Public License", 2),
                                  ("GPL-3.0", "GNU General Public License", 3),
                                  ("LGPL-3.0", "GNU Lesser General Public License", 3))
      for end in (f", either version {version} of the License, or (at your option) any later "
                  "version.", f", version {version} of the License.")),
    *((spdx, _GNU_HEADER.format(f"GNU General Public License version {version}"))
      for spdx, version in (("GPL-2.0", 2), ("GPL-3.0", 3))),
)
TEMPLATES: tuple[tuple[str, str], ...] = NOTICES + tuple(
    (spdx, f"{start} {name}.") for spdx, names in NAMES.items() for name in names
    for start in ("Licensed under the", "Licensed under", "Released under the",
                  "This work is licensed under the", "This work is licensed under a",
                  "under the terms of the"))

# Numbers of list items, which follow a sentence or colon, are not words.
_WORD = re.compile(r"([^\W_]+(?:[.-][^\W_]+)*)|(?<!\bv)[.:;]\s[\s*#/;(-]{0,40}\d[.)]\s")
_NUMBER = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
_WORD_CACHE = 1 << 18
_TAG = re.compile(r"SPDX-License-Identifier:([^\r\n]*)", re.IGNORECASE)
_BY_TAG = {spdx.lower(): spdx for spdx in NAMES}


class _Plain(dict):
    """Words as they are compared: 'Licence' as 'license', 'v3.0' as '3', 'version' as ''."""

    def __missing__(self, word: str) -> str:
        if len(self) >= _WORD_CACHE:
            self.clear()
        plain = word.lower().replace("licence", "license")
        number = _NUMBER.fullmatch(plain)
        self[word] = plain = number[1] if number else "" if plain in ("version", "v") else plain
        return plain


def wording(text: str, plain: dict[str, str] | None = None) -> list[str]:
    plain = _Plain() if plain is None else plain
    return list(filter(None, map(plain.__getitem__, _WORD.findall(text))))


# Words that carry a license's identity; a difference in one of them, or in a number, refutes it.
_NAMES = frozenset(w for names in NAMES.values() for name in names for w in wording(name)
                   ) - {"international", "new", "or", "revised", "simplified"}


def _telling(word: str) -> bool:
    return word in _NAMES or bool(_NUMBER.fullmatch(word))


def differences(block: list[str], template: list[str]) -> tuple[list[str], list[str], int, int]:
    """Template words the block lacks, words it adds within, where the wording starts and ends."""
    parts = SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks()[:-1]

    def stray(part, gap: int) -> bool:
        return gap > part.size and not any(map(_telling, template[part.a:part.a + part.size]))

    while len(parts) > 1 and stray(parts[0], parts[1].b - parts[0].b - parts[0].size):
        del parts[0]
    while len(parts) > 1 and stray(parts[-1], parts[-1].b - parts[-2].b - parts[-2].size):
        del parts[-1]
    if not parts:
        return template, [], 0, 0
    start, end = parts[0].b, parts[-1].b + parts[-1].size
    kept_t = {i for p in parts for i in range(p.a, p.a + p.size)}
    kept_b = {i for p in parts for i in range(p.b, p.b + p.size)}
    return ([w for i, w in enumerate(template) if i not in kept_t],
            [block[i] for i in range(start, end) if i not in kept_b], start, end)


def _primed(text: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class LicenseScanner:
    """Compressors and unchanged pieces of every template; made once per task."""

    def __init__(self, templates=TEMPLATES, min_saving: float = 0.3, max_changed: float = 0.2):
        self.templates = [(name, text, wording(text)) for name, text in templates]
        self.min_saving = min_saving
        self.changes = [int(max_changed * len(words)) for _, _, words in self.templates]
        self.telling = [frozenset(filter(_telling, words)) for _, _, words in self.templates]
        self.plain, self.alone = _Plain(), zstandard.ZstdCompressor(level=19)
        self.primed = [_primed(text) for _, text, _ in self.templates]
        self.tags = {spdx: _primed(f"SPDX-License-Identifier: {spdx}") for spdx in NAMES}
        self.known: dict[tuple[int, str], tuple | None] = {}
        # n changes leave one of n + 1 pieces as it is; each is looked up by its longest word pair.
        self.pieces = defaultdict(lambda: defaultdict(list))
        for k, (_, _, words) in enumerate(self.templates):
            cuts = [len(words) * i // (self.changes[k] + 1) for i in range(self.changes[k] + 2)]
            for first, end in zip(cuts, cuts[1:]):
                lead = max(range(first, end - 1), key=lambda i: len(words[i] + words[i + 1]))
                self.pieces[words[lead], words[lead + 1]][lead - first, tuple(words[first:end])
                                                          ].append((k, first))

    def saving(self, text: str, primed: zstandard.ZstdCompressor) -> tuple[int, int]:
        """Bytes that a wording saves on a text, and the text's compressed size without it."""
        data = text.encode("utf-8", "surrogatepass")
        alone = len(self.alone.compress(data))
        return alone - len(primed.compress(data)), alone

    def judge(self, k: int, block: str) -> tuple | None:
        """Saved bytes, missing and added words, first and end word of a confirmed wording.

        The saved bytes are those of the statement alone, so that wordings can be compared.
        """
        _, text, template = self.templates[k]
        saving, alone = self.saving(block, self.primed[k])
        if saving < self.min_saving * min(alone, len(text)) / 2:
            return None
        missing, added, start, end = differences(wording(block, self.plain), template)
        if len(missing) + len(added) > self.changes[k] or any(map(_telling, missing + added)):
            return None
        spans = self.spans(block)
        statement = block[spans[start][0]:spans[end - 1][1]]
        return self.saving(statement, self.primed[k])[0], missing, added, start, end

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Where each word of ``wording`` starts and ends in the text."""
        return [m.span(1) for m in _WORD.finditer(text) if m[1] and self.plain[m[1]]]

    def places(self, words: list[str]) -> set[tuple[int, int]]:
        """(template, first word) wherever a piece of a template stands unchanged."""
        found = set()
        if self.pieces.keys().isdisjoint(zip(words, words[1:])):
            return found
        for i, pair in enumerate(zip(words, words[1:])):
            if pair in self.pieces:
                for (lead, piece), uses in self.pieces[pair].items():
                    if i >= lead and tuple(words[i - lead:i - lead + len(piece)]) == piece:
                        found.update((k, i - lead - first) for k, first in uses)
        return found

    def tagged(self, text: str) -> Iterator[dict]:
        """The licenses that SPDX tags name, also in expressions with AND, OR and WITH."""
        for tag in _TAG.finditer(text):
            parts = re.findall(r"[\w+-]+(?:\.[\w+-]+)*", tag[1])
            for i in range(0, len(parts), 2):
                joined = parts[i - 1].upper() if i else "AND"
                if joined not in ("AND", "OR", "WITH"):
                    break
                spdx = _BY_TAG.get(re.sub(r"(-only|-or-later|\+)$", "", parts[i].lower()))
                if spdx and joined != "WITH":
                    yield {"license": spdx, "offset": tag.start(), "missing": [], "added": [],
                           "saved_bytes": self.saving(tag[0].rstrip(), self.tags[spdx])[0]}

    def scan(self, text: str | None) -> list[dict]:
        words = wording(text or "", self.plain)
        found = {(x["offset"], x["license"]): x for x in self.tagged(text)
                 } if "spdx-license-identifier" in words else {}
        places = self.places(words)
        spans = self.spans(text) if places else []
        confirmed = []
        for k, first in places:
            low = max(0, first - self.changes[k])
            high = min(len(words), first + len(self.templates[k][2]) + self.changes[k])
            if self.telling[k].issubset(words[low:high]):
                key = k, text[spans[low][0]:spans[high - 1][1]]
                if key not in self.known:
                    if len(self.known) > 10_000:
                        self.known.clear()
                    self.known[key] = self.judge(*key)
                if self.known[key]:
                    saving, missing, added, start, end = self.known[key]
                    confirmed.append((-saving, len(missing) + len(added), k, low + start, low + end,
                                      missing, added))
        taken = set()
        for saving, _, k, start, end, missing, added in sorted(confirmed):
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                name, offset = self.templates[k][0], spans[start][0]
                found[offset, name] = {"license": name, "offset": offset, "saved_bytes": -saving,
                                       "missing": missing, "added": added}
        return [found[key] for key in sorted(found)]


_FOUND = pa.list_(pa.struct([
    ("license", pa.string()), ("offset", pa.int64()), ("saved_bytes", pa.int64()),
    ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))


def license_statements(text: Column) -> Column:
    """An array of license statements per text: license, offset, savings, differences.

    ``offset`` counts characters to the statement's first word. Null and empty
    texts have none; a statement repeated in a text or line is reported each
    time, and an SPDX tag once for each license it names.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner()
        for texts in batches:
            yield pa.array([scanner.scan(t) for t in values(texts)], _FOUND)

    return F.arrow_udf(scan, "array<struct<license string, offset bigint, saved_bytes bigint, "
                             "missing array<string>, added array<string>>>")(text)
