"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

All words of the labelled examples are indexed.  A word weighs the more, the
rarer it is in all documents and the more clearly the labels tie it to toxic
texts; words without such a tie keep a small weight.  The inverted index is cut
into blocks of like examples and stores each word's largest weight in a block,
so blocks that can't reach the current nearest examples are passed over and the
result is still exact.  The nearest examples vote by the square of their
similarity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.staging import staged
from clicktally.llm.words import plain_words
from clicktally.session import limit_text_batches

#: Labelled rows that are learned from, chosen by a hash of their id.
MAX_EXAMPLES = 2_000
NEIGHBOURS = 10
BLOCKS = 8
#: Words of more than this share of the examples are stored as whole rows; there
#: are at most as many as 1 / FREQUENT examples have different words.
FREQUENT = 1 / 8
#: Weight of words that the labels don't tie to toxic texts, next to the square
#: of the others' distance from chance in standard deviations.
PLAIN_WEIGHT = 0.1
#: Weight of the overall toxic share among the votes.
PRIOR_VOTES = 0.2


def word_weights(texts: Iterable[Counter], toxic: np.ndarray, idf: dict[bytes, float]) -> dict[bytes, float]:
    """The weight of each word of the labelled ``texts``."""
    share = toxic.mean() if len(toxic) else 0.0
    seen, bad = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        seen.update(words.keys())
        if label:
            bad.update(words.keys())
    # One deviation is taken off: a word of a single toxic text proves nothing.
    tie = lambda w: max(0.0, (bad[w] - seen[w] * share) / math.sqrt(1 + seen[w] * share * (1 - share)) - 1)
    return {w: idf.get(w, 1.0) * (PLAIN_WEIGHT + tie(w) ** 2) for w in seen}


class NearestExamples:
    """Exact cosine search over labelled examples, with block-wise bounds."""

    def __init__(self, idf: dict[bytes, float], texts: list[Counter] | ExampleTexts, toxic: list[int], ids: list[int]):
        toxic, ids = np.array(toxic, float), np.array(ids, np.int64)
        weights = word_weights(texts, toxic, idf)
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        self.number = {w: i for i, w in enumerate(weights)}
        self.weights = np.array(list(weights.values()))
        #: Weight of words that no example holds; they lengthen a text's vector.
        self.unknown = PLAIN_WEIGHT * max(idf.values(), default=1.0)
        vectors = [self.vector(t) for t in texts]
        # Like examples stand together, which keeps the bounds of most blocks low.
        order = sorted(range(len(texts)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, ids[i]))
        self.toxic, self.ids = toxic[order], ids[order]
        vectors = [vectors[i] for i in order]
        words = np.concatenate([np.zeros(0, int), *(v[0] for v in vectors)])
        at = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        weight = np.concatenate([np.zeros(0), *(v[1] for v in vectors)]).astype(np.float32)
        self.size = -(-len(vectors) // BLOCKS) or 1
        slot = words * BLOCKS + at // self.size
        self.bounds = np.zeros(len(weights) * BLOCKS, np.float32)
        np.maximum.at(self.bounds, slot, weight)
        self.bounds = self.bounds.reshape(-1, BLOCKS)
        frequent = np.bincount(words, minlength=len(weights)) > FREQUENT * len(vectors)
        #: The row of each frequent word in ``rows``, -1 for the others.
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((BLOCKS, frequent.sum(), self.size), np.float32)
        whole = frequent[words]
        self.rows[at[whole] // self.size, self.row[words[whole]], at[whole] % self.size] = weight[whole]
        sorting = np.argsort(slot[~whole], kind="stable")
        self.at, self.weight = (at[~whole][sorting] % self.size).astype(np.int32), weight[~whole][sorting]
        #: Where the entries of each other word and block begin.
        self.begin = np.searchsorted(slot[~whole][sorting], np.arange(len(weights) * BLOCKS + 1)).astype(np.int32)

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Known words and their weights in the text's unit vector."""
        known = [(i, n) for w, n in counts.items() if (i := self.number.get(w)) is not None]
        words = np.array([i for i, _ in known], int)
        weights = self.weights[words] * (1 + np.log([n for _, n in known]))
        length = math.sqrt(weights @ weights + self.unknown**2 * (len(counts) - len(known)))
        return words, weights / (length or 1.0)

    def nearest(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of the nearest examples, nearest first."""
        weights = weights.astype(np.float32)
        bound = weights @ self.bounds[words]
        row = self.row[words]
        whole = row >= 0
        row, row_weights, words, weights = row[whole], weights[whole], words[~whole], weights[~whole]
        best, places = np.zeros(0), np.zeros(0, int)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] < best[-1] - 1e-6:
                break
            begin, end = self.begin[words * BLOCKS + block], self.begin[words * BLOCKS + block + 1]
            length = end - begin
            entries = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
            scores = np.bincount(self.at[entries], np.repeat(weights, length) * self.weight[entries], self.size)
            scores = scores + row_weights @ self.rows[block][row]
            top = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
            top = top[scores[top] > 0]
            best, places = np.append(best, scores[top]), np.append(places, top + block * self.size)
            order = np.lexsort((places, -best))[:NEIGHBOURS]
            best, places = best[order], places[order]
        return best, places

    def score(self, text: list[bytes]) -> tuple[float, list[str], int | None]:
        """Score, the words that weigh most, and the id of the nearest example;
        a text without any known word gives no reason to suspect it and gets 0."""
        counts = Counter(text)
        words, weights = self.vector(counts)
        if not len(words):
            return 0.0, [], None
        near, places = self.nearest(words, weights)
        votes = near * near
        score = (votes @ self.toxic[places] + PRIOR_VOTES * self.share) / (votes.sum() + PRIOR_VOTES)
        known = [w for w in counts if w in self.number]
        heaviest = [known[i].decode(errors="replace") for i in np.argsort(-weights, kind="stable")[:3]]
        return min(1.0, max(0.0, float(score))), heaviest, int(self.ids[places[0]]) if len(places) else None


class ExampleTexts:
    """The word counts of the labelled texts, kept as Arrow columns ``words`` and
    ``counts``; only the text at hand is a Counter, which takes many times the memory."""

    def __init__(self, table: pa.Table):
        self.table = table

    def __len__(self) -> int:
        return self.table.num_rows

    def __iter__(self) -> Iterator[Counter]:
        for words, counts in zip(self.table["words"], self.table["counts"], strict=True):
            yield Counter(dict(zip(words.as_py(), counts.as_py(), strict=True)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Counter(plain_words(t)) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array([[*t] for t in texts], pa.list_(pa.binary())),
             pa.array([[*t.values()] for t in texts], pa.list_(pa.int64()))],
            ["doc_id", "toxic", "words", "counts"],
        )


def _text_counts(terms: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(terms.intersection(plain_words(text)))
                total += 1
        rows = [*found.items(), (b"", total)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())], ["term", "n"]
        )

    return run


def _rarity(documents: DataFrame, texts: ExampleTexts) -> dict[bytes, float]:
    """How rare each word of the labelled ``texts`` is in all ``documents``."""
    terms = frozenset(w for words in texts for w in words)
    found = (
        documents.select("text")
        .mapInArrow(_text_counts(terms), "term binary, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = dict(zip(found["term"].to_pylist(), found["n"].to_pylist(), strict=True))
    total = counts.pop(b"", 0)
    return {w: 1 + math.log((1 + total) / (1 + n)) for w, n in counts.items()}


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> NearestExamples:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts they name.

    At most ``MAX_EXAMPLES`` labelled rows are used; how common their words are
    is counted over all ``documents``.
    """
    limit_text_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    chosen = (
        labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
        .where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(MAX_EXAMPLES)
    )
    # Bounded by the limit above: two numbers for each example.
    examples = staged(
        documents.join(F.broadcast(chosen), "doc_id")
        .groupBy("text")
        .agg(F.min(F.struct("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))).alias("first"))
        .select("first.*", "text"),
        "labelled-texts",
    )
    counted = examples.mapInArrow(_word_counts, "doc_id bigint, toxic int, words array<binary>, counts array<bigint>")
    rows = counted.toArrow().sort_by("doc_id")
    texts = ExampleTexts(rows)
    return NearestExamples(_rarity(documents, texts), texts, rows["toxic"].to_pylist(), rows["doc_id"].to_pylist())


def _score(model: NearestExamples):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.score(plain_words(t)) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.float64()),
                 pa.array([r[1] for r in rows], pa.list_(pa.string())), pa.array([r[2] for r in rows], pa.int64())],
                ["doc_id", "score", "terms", "nearest_example"],
            )

    return run


def toxicity(documents: DataFrame, model: NearestExamples) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1 (higher: more
    likely toxic), the ``terms`` that weigh most and the ``nearest_example``.

    Null and empty texts score 0, like those without a word that an example
    holds.  One row per input row; other columns are ignored.
    """
    limit_text_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _score(model), "doc_id bigint, score double, terms array<string>, nearest_example bigint"
    )


def _below(model: NearestExamples, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(plain_words(t))[0] < threshold for t in texts], pa.bool_()))

    return run


def without_toxic(documents: DataFrame, model: NearestExamples, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns kept, that score below ``threshold``."""
    limit_text_batches(documents.sparkSession)
    return documents.mapInArrow(_below(model, threshold), documents.schema)
