"""Every stage of the document pipeline on small tables with odd rows.

All texts, labels and benchmark items here are made up for the test.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from clicktally.session import TEXT_BATCH

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"
RUN = "this line of more than sixty characters stands in two of the documents\nand so does the one below it"


def words(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(3, 8))) for _ in range(n))


def row(doc_id, text, source="web"):
    return doc_id, text, "en", source, None, "x", None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    plain = [row(i, words(i) + (" vilest" if i % 4 == 0 else "")) for i in range(1, 81)]
    odd = [
        row(101, f"{words(101)}\n{RUN}"), row(102, f"{RUN}\n{words(102)}"),
        row(103, words(103, 200)), row(104, words(103, 200) + " more"),
        row(105, f"{words(105)} {words(900, 12).upper()}"),
        row(106, words(106), None), row(106, words(106), None),
        row(107, None), row(108, ""), row(109, words(109, 20_000), "books"), row(None, words(110)),
    ]
    spark.createDataFrame(plain + odd, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, None, int(i % 4 == 0)) for i in range(1, 61)] + [(61, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality double, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("a", words(900, 12)), (None, None), ("b", ""), ("short answer", words(1).split()[0])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("toxicity", set(range(4, 81, 4))),
        ("repeated lines", set()),
        ("near duplicates", {104}),
        ("benchmark passages", {105}),
    ],
)
def test_filters_drop_what_they_look_for_and_nothing_else(spark, folder, name, gone):
    docs, kept = stage(spark, folder, name)
    assert kept.columns == docs.columns
    left = [i for i in ids(docs) if i not in gone]
    # Of document 106, which was delivered twice, one row is a duplicate.
    assert ids(kept) == (list(dict.fromkeys(left)) if name == "near duplicates" else left)


@pytest.mark.parametrize("name", ["toxicity", "near duplicates", "benchmark passages"])
def test_workers_get_few_texts_at_once(spark, folder, name):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stage(spark, folder, name)

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    sizes = [r.n for r in spark.range(0, 3000, 1, 1).mapInArrow(rows, "n long").collect()]
    assert sum(sizes) == 3000 and max(sizes) <= TEXT_BATCH


def test_repeated_lines_leave_the_later_document_only(spark, folder):
    texts = {r.doc_id: r.text for r in stage(spark, folder, "repeated lines")[1].collect()}
    assert texts[101].endswith(RUN) and texts[102] == words(102) and texts[107] is None


def test_of_two_documents_that_differ_in_one_line_no_fragment_stays(spark, folder):
    lines = [words(700 + i, 12) for i in range(20)]
    other = [*lines[:7], words(750, 12), *lines[8:]]
    docs = spark.createDataFrame([row(1, "\n".join(lines)), row(2, "\n".join(other)), row(3, words(760))], DOCUMENTS)
    for name in ("repeated lines", "near duplicates"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert {r.doc_id: r.text for r in docs.collect()} == {1: "\n".join(lines), 3: words(760)}


def test_mix_uses_equal_rows_alike(spark, folder):
    docs, mixed = stage(spark, folder, "source mix")
    rows = mixed.collect()
    uses = {i: sum(r.doc_id == i for r in rows) for i in {r.doc_id for r in rows}}
    assert uses[106] % 2 == 0 and uses[109] >= 1 and not {None, 107, 108} & set(uses)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in rows)


def test_all_stages_in_a_row(spark, folder):
    left = set(ids(corpus_pipeline.run(spark, folder)))
    assert left and not left & {*range(4, 81, 4), 104, 105, 107, 108, None}


def test_stages_on_empty_documents(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, empty, folder).count() == 0, name
