"""License wording against plain searches.  All texts but the license notices are made up."""

from __future__ import annotations

import re

import pytest

from clicktally.llm.licenses import MENTIONS, TEMPLATES, LicenseFinder, Template, find_licenses

FINDER = LicenseFinder(TEMPLATES)


def labels(text):
    return {label for label, *_ in FINDER.find(text.encode())[2]}


def written_out(markup, replacement="Anna & Co"):
    return re.sub(r"\{\d+\}", replacement, markup).replace("[", "").replace("]", "")


@pytest.mark.parametrize(("label", "markup"), TEMPLATES)
def test_every_template_accepts_its_own_text(label, markup):
    assert label in labels(f"before {written_out(markup)} after")
    assert label in labels(re.sub(r"\[[^]]*\]", "", written_out(markup) if "[" not in markup else re.sub(r"\{\d+\}", "X", markup)))


def test_mandatory_wording_must_match_exactly():
    text = written_out(next(m for label, m in TEMPLATES if label == "isc"))
    assert labels(text) == {"isc"} and not labels(text.replace("with or without fee", "without fee"))
    assert not labels(text.replace("Anna & Co", "many " * 13)) and labels(text.replace("Anna & Co", "many " * 12))


def test_optional_and_replaceable_parts_against_a_pattern():
    template = Template("a [b [c] d] {2} e [f]")
    pattern = re.compile(r"a (b (c )?d )?([a-g] ){0,2}e( f)?")
    texts = {""}
    for _ in range(7):
        texts |= {t + w for t in texts for w in "abcdef"} if len(texts) < 20_000 else set()
    for text in texts:
        words = [w.encode() for w in text]
        line, ends = " ".join(text), []
        for end in range(1, len(words) + 1):
            if pattern.fullmatch(line[: 2 * end - 1]):
                ends.append(end)
        assert template.end(words, 0) == max(ends, default=None)


def test_mentions_match_a_plain_search(spark):
    texts = [
        "MIT License. The mit\nlicense, MIT license", "submit license", None, "", "Apache License, Version 2.0",
        "Licensed under the GNU General Public License, version 3.", "mit license " * 40_000,
        "Licensed under CC BY-NC 4.0.", "Released under the MIT license.", "under the general public licenses",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in find_licenses(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = [(label, at) for at in range(len(words)) for phrase, label in MENTIONS.items()
                if words[at : at + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, [tuple(m) for m in got[i].mentions]) == (len(words), want)
    assert [x.label for i in (5, 7, 8) for x in got[i].licenses] == ["gpl-3.0", "cc-by-nc-4.0", "mit"]
    assert find_licenses(docs.limit(0)).count() == 0
