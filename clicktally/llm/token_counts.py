"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Where a text leaves the trie, the greedy tokens of
what was read so far are known beforehand: each node stores how many tokens to
pop and the node that stands for the rest.  Every character is therefore read
once, and a word costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands before every word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 400_000


class GreedyCounter:
    """Counts greedy longest-match tokens of words over a set of pieces.

    A character that starts no piece counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        self.child: list[dict[str, int]] = [{}]
        token = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.child[node]:
                    self.child[node][char] = len(self.child)
                    self.child.append({})
                    token.append(False)
                node = self.child[node][char]
            token[node] = node > 0
        size = len(self.child)
        self.popped, self.link, self.rest = [0] * size, [0] * size, [0] * size
        level = [0]
        while level:
            below = []
            for parent in level:
                for char, node in self.child[parent].items():
                    if token[node]:
                        self.popped[node] = 1
                    elif parent:
                        self.link[node], more = self._step(self.link[parent], char)
                        self.popped[node] = self.popped[parent] + more
                    else:
                        self.popped[node] = len(char.encode())
                    self.rest[node] = self.popped[node] + self.rest[self.link[node]]
                    below.append(node)
            level = below

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """The node after ``char`` and the tokens that this completes."""
        done = 0
        while char not in self.child[node]:
            if not node:
                return 0, done + len(char.encode(errors="replace"))
            done += self.popped[node]
            node = self.link[node]
        return self.child[node][char], done

    def count(self, word: str) -> int:
        node = total = 0
        for char in word:
            node, done = self._step(node, char)
            total += done
        return total + self.rest[node]


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


def _count(pieces: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = GreedyCounter(pieces), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").split()
                for word in {w for w in words if w not in known}:
                    known[word] = counter.count(WORD_START + word)
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return run


def token_counts(documents: DataFrame, pieces: list[str]) -> DataFrame:
    """Words (split at white space) and tokens of every document's whole text.

    One row per input row, in any number: ``doc_id``, ``n_words``,
    ``n_tokens``.  Null, empty and blank texts have no tokens; a null doc_id
    stays null; other input columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _count(pieces), "doc_id bigint, n_words bigint, n_tokens bigint"
    )
