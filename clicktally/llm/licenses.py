"""License wording in texts, by templates with optional and replaceable parts.

Each template becomes an automaton over words.  A text holds the license if the
automaton accepts the words from some place on: every mandatory word must stand
there as in the template, optional parts may be missing, and replaceable parts,
such as the name of an owner, may hold any few words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.words import plain_words

#: Phrases that name a license, and their labels.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. %s This software is provided by {12} "as is" and any express or implied warranties, including, but not
limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
shall {12} be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but
not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption)
however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage
"""
#: License labels and their wording: [optional part], {n} for up to n words.
TEMPLATES = [
    ("mit", "released under the [terms of the] MIT license"),
    ("mit", "licensed under the [terms of the] MIT license"),
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of the
Software. The Software is provided "as is", without warranty of any kind, express or implied, including but not limited
to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall {12} be
liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out
of or in connection with the Software or the use or other dealings in the Software"""),
    ("isc", """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and {12} disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness. In no event shall {12} be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of this software"""),
    ("bsd-2-clause", _BSD % ""),
    ("bsd-3-clause", _BSD % """[3] Neither the name of {12} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""),
    ("apache-2.0", """
licensed under the Apache License, Version 2.0 [(the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0]"""),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    *((f"gpl-{n}.0", f"""
free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, either version {n} of the License, or (at your option) any later version""")
      for n in (2, 3)),
    *((f"cc-{kind}-{version}", f"licensed under [a] [Creative Commons] [CC] {kind} {version} [International] [License]")
      for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("3.0", "4.0")),
    *((name, f"SPDX License Identifier {name}") for name in (
        "mit", "isc", "bsd-2-clause", "bsd-3-clause", "apache-2.0", "gpl-2.0", "gpl-3.0", "cc0-1.0")),
]


class Template:
    """An automaton over words; its states are sets of places in the template,
    worked out when a text first reaches them."""

    def __init__(self, markup: str):
        self.steps: list[bytes | None] = []  # the word that leads from each place to the next (None: any)
        skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\[\]{}]+", markup):
            if part == "[":
                opened.append(len(self.steps))
            elif part == "]":
                skips.setdefault(opened.pop(), []).append(len(self.steps))
            elif part[0] == "{":
                end = len(self.steps) + int(part[1:-1])
                for at in range(len(self.steps), end):
                    skips.setdefault(at, []).append(end)
                    self.steps.append(None)
            else:
                self.steps += plain_words(part.encode())
        self.reach = [frozenset([len(self.steps)])]
        for at in range(len(self.steps) - 1, -1, -1):
            self.reach.insert(0, frozenset([at]).union(*(self.reach[to - at - 1] for to in skips.get(at, ()))))
        self.words = {w for w in self.steps if w is not None}
        self.moves: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}
        #: The first words, which are mandatory, tell where to start the automaton.
        self.start = b" ".join(self.steps[: min(skips, default=len(self.steps))][:4])

    def _move(self, state: frozenset[int], word: bytes | None) -> frozenset[int]:
        ahead = [self.reach[at + 1] for at in state if at < len(self.steps) and self.steps[at] in (word, None)]
        return frozenset().union(*ahead)

    def end(self, words: list[bytes], at: int) -> int | None:
        """Where the longest accepted run of words from ``at`` on ends."""
        state, found = self.reach[0], None
        while state:
            if len(self.steps) in state:
                found = at
            if at == len(words):
                break
            key = state, words[at] if words[at] in self.words else None
            if key not in self.moves:
                self.moves[key] = self._move(*key)
            state, at = self.moves[key], at + 1
        return found


class LicenseFinder:
    """Finds the mentions and the templates in texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.mentions = {k.encode(): v for k, v in MENTIONS.items()}
        self.starts: dict[bytes, list[tuple[str, Template]]] = {}
        for label, markup in templates:
            template = Template(markup)
            self.starts.setdefault(template.start, []).append((label, template))

    @staticmethod
    def _places(line: bytes, phrases: Iterable[bytes]) -> list[tuple[int, bytes]]:
        """(word, phrase) wherever a phrase stands in the words of ``line``."""
        found = []
        for phrase in phrases:
            at = word = counted = 0
            while (at := line.find(b" " + phrase + b" ", at)) >= 0:
                word += line.count(b" ", counted, at)
                found.append((word, phrase))
                counted = at
                at += 1
        return sorted(found)

    def find(self, text: bytes | None) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int]]]:
        """The number of words, the mentions (label, word) and the licenses
        (label, first word, end)."""
        words = plain_words(text)
        line = b" %s " % b" ".join(words)
        mentions = [(self.mentions[phrase], at) for at, phrase in self._places(line, self.mentions)]
        licenses = [
            (label, at, end)
            for at, start in self._places(line, self.starts)
            for label, template in self.starts[start]
            if (end := template.end(words, at)) is not None
        ]
        return len(words), mentions, licenses


def _scan(templates: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(templates)
        mention = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        license_ = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [finder.find(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([[{"label": a, "word": b} for a, b in f[1]] for f in found], mention),
                 pa.array([[{"label": a, "word": b, "end": c} for a, b, c in f[2]] for f in found], license_)],
                ["doc_id", "n_words", "mentions", "licenses"],
            )

    return run


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licenses that every whole text names or states.

    One row per input row: ``doc_id``, ``n_words``, ``mentions`` (places where
    a phrase of ``MENTIONS`` stands: its label and first word) and ``licenses``
    (wording that a template accepts: label, first word and the word after the
    last).  Words count from 0, A-Z in lower case.

    Null and empty texts have no words.  Repeated rows give repeated results, a
    null doc_id is like any other, and other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scan(templates),
        "doc_id bigint, n_words bigint, mentions array<struct<label: string, word: bigint>>, "
        "licenses array<struct<label: string, word: bigint, end: bigint>>",
    )
