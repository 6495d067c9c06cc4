"""Benchmark passages in documents, found with an Aho-Corasick automaton.

Every word of the benchmark gets a character of its own and all other words
share one, so a text turns into a string with one character per word and the
automaton reads it once; a match at character i is a match at word i, whose
place in the original text is known.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.words import plain_words
from clicktally.session import limit_text_batches

#: Benchmark words for one automaton; further items go to further automata,
#: so a worker's memory doesn't grow with the benchmark.
BLOCK_WORDS = 50_000
_OTHER = "\x00"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class PassageFinder:
    """Finds windows of consecutive benchmark words in texts."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.code: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item, words in items:
            coded = "".join(self.code.setdefault(w, chr(len(self.code) + 1)) for w in words)
            for i in range(max(1, len(coded) - window + 1)):
                owners[coded[i : i + window]].add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, names in owners.items():
            self.automaton.add_word(passage, (len(passage), names))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Word ranges, as start, end, start, end, ..., and the items found."""
        code = self.code.get
        ranges: list[int] = []
        found: set[str] = set()
        for last, (length, names) in self.automaton.iter("".join([code(w, _OTHER) for w in words])):
            start = last + 1 - length
            if ranges and start <= ranges[-1]:
                # Matches come by their end; a longer one may reach further back.
                while len(ranges) > 2 and start <= ranges[-3]:
                    del ranges[-2:]
                ranges[-2:] = [min(start, ranges[-2]), last + 1]
            else:
                ranges += [start, last + 1]
            found |= names
        return ranges, found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.where("text IS NOT NULL").toLocalIterator():
        if words := plain_words(text.encode()):
            if block and size + len(words) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((item or "", words))
            size += len(words)
    yield block


def _scan(items: list[tuple[str, list[bytes]]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, window) if items else None
        for batch in batches:
            ranges, found = batch.column("ranges").to_pylist(), batch.column("items").to_pylist()
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist() if finder else []):
                more, names = finder.find(plain_words(text))
                if more:
                    ranges[i] += more
                    found[i] += names
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(ranges, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))],
                names=batch.schema.names,
            )

    return run


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_hit, spans = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            n_words.append(len(plain_words((text or "").encode())))
            merged: list[list[int]] = []
            for start, end in sorted(zip(ranges[::2], ranges[1::2], strict=True)):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            n_hit.append(sum(end - start for start, end in merged))
            places = [m.span() for m in _WORD.finditer(text)] if merged else []
            spans.append([{"start": places[a][0], "end": places[b - 1][1]} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
             batch.column("items"), pa.array(spans, kind)],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of an
    item that has fewer.  One row per input row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any passage), ``items`` (distinct ids, as sorted
    strings) and ``spans`` (where the passages stand in the text: characters
    from ``start`` up to ``end``).

    Null and empty texts, of documents or items, have no words and no hits;
    items without an id count under the empty string, items that share an id
    count once.  An empty benchmark hits nothing.  Other columns are ignored.
    """
    limit_text_batches(documents.sparkSession)
    scanned = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.expr("cast(array() as array<int>)").alias("ranges"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in _blocks(benchmark):
        scanned = scanned.mapInArrow(_scan(block, window), scanned.schema)
    return scanned.mapInArrow(
        _report,
        "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>",
    ).withColumn("items", F.array_sort(F.array_distinct("items")))


def _clean(items: list[tuple[str, list[bytes]]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, window) if items else None
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([not (finder and finder.find(plain_words(t))[0]) for t in texts], pa.bool_()))

    return run


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, shortest: int = 1) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage as
    :func:`benchmark_passages` defines it.  An item of fewer than ``shortest``
    words drops no document by itself."""
    limit_text_batches(documents.sparkSession)
    for block in _blocks(benchmark):
        block = [(item, words) for item, words in block if len(words) >= shortest]
        documents = documents.mapInArrow(_clean(block, window), documents.schema)
    return documents
