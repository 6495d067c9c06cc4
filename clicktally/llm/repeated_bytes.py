"""Repeated byte strings across documents, found from sampled suffixes.

Comparing every suffix of a corpus with every other means sorting them all.  A
difference cover needs only a sample: positions chosen so that any two equal
strings have a sampled position at the same offset in both.  Here the text
itself chooses: of each 100-byte string, the position whose 48 following bytes
hash lowest.  Equal strings choose alike, and neighbouring strings mostly share
their choice, so about one position in 27 is sampled.

The strings that share a sampled position form a run.  Each sampled position
is named by its 48 bytes and by the whole stretch its run covers.  Positions
are sorted by these names and compared with their neighbours in that order: a
stretch seen before is repeated as a whole; where stretches only share the 48
bytes, the remaining suffixes, one for each string of the run, are named and
sorted in the same way.

Each task compares its own positions first.  What they settle goes on under a
name of its own, and only the first position of a name meets those of other
tasks, so text that very many documents share doesn't pile up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.hashing import mix, running_hash, slice_hash
from clicktally.llm.staging import staged

#: Bytes that sampled positions are chosen and first compared by.
GRAM = 48
#: Bits of a position within a text; the others hold the hash that chooses.
_PLACE = np.uint64(30)
#: What tells texts apart: a doc_id may come with several texts.
_TEXT = ("document", "version")


def _runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of each run of strings that share a sampled
    position, the name of its bytes there, and the name of the whole stretch."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    running = running_hash(np.frombuffer(text, np.uint8))
    at = np.arange(len(text) - GRAM + 1)
    names = slice_hash(running, at, at + GRAM)
    lowest = (names >> _PLACE << _PLACE) | at.astype(np.uint64)
    # Sliding minimum over the positions of a string, by doubling.
    width, step = length - GRAM + 1, 1
    while 2 * step <= width:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    if width > step:
        lowest = np.minimum(lowest[: step - width], lowest[width - step :])
    chosen = (lowest & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    sampled = chosen[first]
    whole = slice_hash(running, first, last + length) + (sampled - first).astype(np.uint64)
    return first, last, names[sampled], whole


#: What a task knows of a position: nothing yet; it repeats an earlier one; its
#: strings must be compared singly; the same, and so must all of its name.
_OPEN, _REPEATED, _SINGLY, _ALL_SINGLY = range(4)


def _settle(name: np.ndarray, whole: np.ndarray, doc: np.ndarray, version: np.ndarray, place: np.ndarray):
    """Compare the positions of one task: which rows to pass on, their names
    (settled ones get one of their own), and what is known of them."""
    order = np.lexsort((place, version, doc, whole, name))
    new = lambda *columns: np.concatenate([[True], np.any([np.diff(c[order].view(np.int64)) != 0 for c in columns], axis=0)])
    if not len(order):
        return order, name, np.zeros(0, np.int8)
    starts_name, starts_whole = new(name), new(name, whole)
    # A text that was delivered again doesn't repeat itself.
    distinct = new(name, whole, doc, version, place)
    group = np.cumsum(starts_name) - 1
    several = np.bincount(group, starts_whole)[group] > 1
    known = np.where(starts_whole, np.where(several, np.where(starts_name, _ALL_SINGLY, _SINGLY), _OPEN), _REPEATED)
    order, known = order[distinct], known[distinct].astype(np.int8)
    own = mix(doc[order].astype(np.uint64) * np.uint64(1_000_003) + place[order].astype(np.uint64))
    return order, np.where((known == _REPEATED) | (known == _SINGLY), own, name[order]), known


#: Positions that a task compares at a time.
_AT_ONCE = 2_000_000


def _rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Settled rows of (name, whole, doc_id, version, place) arrays."""
    name, whole, doc, version, place = (np.concatenate(c) for c in zip(*found, strict=True))
    order, name, known = _settle(name, whole, doc, version, place)
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (name.view(np.int64), whole[order].view(np.int64), doc[order], version[order], place[order], known)],
        ["name", "whole", *_TEXT, "place", "known"],
    )


def _positions(describe):
    """A task of texts: ``describe`` gives the names, wholes and places of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            texts, runs = batch.column("text").cast(pa.binary()), batch.column("runs") if "runs" in batch.schema.names else None
            docs, versions = (batch.column(c).to_numpy() for c in _TEXT)
            for i in range(batch.num_rows):
                name, whole, place = describe(texts[i].as_py(), runs and runs[i].values.to_numpy())
                found.append((name, whole, np.full(len(name), docs[i]), np.full(len(name), versions[i]), place))
                size += len(name)
                if size >= _AT_ONCE:
                    yield _rows(found)
                    found, size = [], 0
        if found:
            yield _rows(found)

    return run


def _sample(length: int):
    def describe(text: bytes, _) -> tuple[np.ndarray, ...]:
        first, last, gram, whole = _runs(text, length)
        return gram, whole, first * length + last - first

    return _positions(describe)


def _single(length: int):
    def describe(text: bytes, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        inside = np.zeros(len(text) + 1, np.int64)
        np.add.at(inside, runs // length, 1)
        np.add.at(inside, runs // length + runs % length + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside))
        names = slice_hash(running_hash(np.frombuffer(text, np.uint8)), starts, starts + length)
        return names, np.zeros(len(names), np.uint64), starts * length

    return _positions(describe)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs"), strict=True):
                runs = found.values and found.values.to_numpy()
                edges = np.zeros(len(text) + 1, np.int64)
                if runs is not None:
                    np.add.at(edges, runs // length, 1)
                    np.add.at(edges, runs // length + runs % length + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *columns],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


_POSITIONS = "name bigint, whole bigint, document bigint, version bigint, place bigint, known tinyint"


def _compared(positions: DataFrame) -> DataFrame:
    """What is known of each position after comparing those of equal name."""
    # Plain columns only: whatever a window derives would be shuffled as well.
    # Names that are to be compared singly come first, so that all others see one.
    order = Window.partitionBy("name").orderBy(F.desc("known"), "whole", *_TEXT, "place")
    same = lambda c: F.lag(c).over(order).eqNullSafe(F.col(c))
    once = positions.withColumn("again", same("document") & same("version") & same("place")).where("NOT again")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {f"last_{c}": F.lag(c).over(order) for c in ("whole", "known")}
    columns |= {f"top_{c}": F.first(c).over(so_far) for c in (*_TEXT, "place")}
    repeated = (F.col("last_whole") == F.col("whole")) & (F.col("last_known") != _ALL_SINGLY)
    mark = lambda prefix, repeated: F.struct(*(F.col(prefix + c).alias(c) for c in (*_TEXT, "place")), F.lit(repeated).alias("repeated"))
    marks = (
        F.when((F.col("known") == _REPEATED) | (F.col("known") == _OPEN) & repeated, F.array(mark("", True)))
        .when(F.col("known") != _OPEN, F.array(mark("", False)))
        .when(F.col("last_known").isNotNull(), F.array(mark("", False), mark("top_", False)))
    )
    return once.withColumns(columns).select(F.explode(marks).alias("mark")).select("mark.*")


def repeated_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of starts of strings of ``length`` bytes that also start earlier, for
    each ``doc_id`` and ``version`` that has any.  ``place`` holds both the first
    start, times ``length``, and the number of starts that follow it."""
    marks = staged(_compared(documents.mapInArrow(_sample(length), _POSITIONS)), "sampled-runs")
    unsure = marks.where("NOT repeated").groupBy(*_TEXT).agg(F.collect_set("place").alias("runs"))
    single = documents.join(unsure, [*_TEXT]).mapInArrow(_single(length), _POSITIONS)
    return marks.unionByName(_compared(single)).where("repeated").drop("repeated")


def cut_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts earlier: in a document with a smaller doc_id, or further up in the
    same one.  Strings are compared as they stand in the input.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs), ``kept_sha256`` and ``kept``, the remaining UTF-8
    bytes.  A null text is empty.  Rows that are equal in doc_id
    and text are one document delivered again and keep the same bytes; different
    texts of one doc_id come one after the other.  Rows without a doc_id are
    left as they are and hide nothing in others.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    documents = documents.select(F.col("doc_id").cast("bigint").alias("document"), text.alias("text"))
    # Only texts that share their doc_id with another one need a number of their own.
    digest = F.xxhash64("text")
    several = staged(
        documents.groupBy("document").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low < high").select("document", "low"),
        "ids-of-several-texts",
    )
    # The usual 0 is computed: a constant would give the joins below different keys.
    known, number = documents.where("document IS NOT NULL"), F.least(F.octet_length("text"), F.lit(0))
    if not several.isEmpty():
        known, number = known.join(several, "document", "left"), F.when(F.col("low").isNotNull(), digest).otherwise(0)
    known = known.select("document", number.cast("bigint").alias("version"), "text")
    # Both joins with the texts ask for the same rows, so Spark shuffles them once.
    runs = repeated_runs(known, length).groupBy(*_TEXT).agg(F.collect_list("place").alias("runs"))
    nameless = documents.where("document IS NULL").select(
        "document", F.lit(0).cast("bigint").alias("version"), "text", F.lit(None).cast("array<bigint>").alias("runs")
    )
    return known.join(runs, [*_TEXT], "left").unionByName(nameless).mapInArrow(
        _cut(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
