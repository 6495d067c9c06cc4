"""Fill-in-the-middle forms against a plain statement of the cuts.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

from clicktally.llm.fill_in_middle import fill_in_middle, rearranged, restored, with_restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    *(f"One  word, {'übrig ' * i}日本 😀\n\tlast{' ' * (i % 3)}" for i in range(60)),
    None, "", " ", "\n\n ", "a", "has <M> inside", "<P", "a <P b> <S c", "x " * 30_000,
]


def expected(doc_id, text):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_their_rule_and_give_the_text_back(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS * 3)] + [(3, TEXTS[3], "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    got = with_restored_text(fill_in_middle(docs)).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in got:
        assert tuple(r)[1:-1] == expected(r.doc_id, texts[r.doc_id])
        assert r.text == texts[r.doc_id]
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_cut_can_be_undone():
    text = "ab <P é>".encode()
    for form in ("psm", "spm"):
        for second in range(len(text) + 1):
            for first in range(second + 1):
                assert restored(rearranged(text, first, second, form), form) == text


def test_a_row_without_an_id(spark):
    row = fill_in_middle(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).first()
    assert row.doc_id is None and row.n == 3
