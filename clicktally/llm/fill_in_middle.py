"""Fill-in-the-middle training texts by rotating blocks in place.

A text is cut into prefix, middle and suffix at two places.  A mark goes before
each part, and then the parts change places inside the same buffer: two
neighbouring blocks are exchanged by reversing each and then both together.
The same rotations, run backwards, give the text back byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = (PREFIX, SUFFIX, MIDDLE)
_BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of UTF-8 ``text`` end: a word with the blanks before it,
    or the blanks at the end of the text."""
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~blank & np.append(blank[1:], True) | (np.arange(len(blank)) == len(blank) - 1)) + 1


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:border`` and ``border:end``."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` cut at the bytes ``first`` and ``second``, in the given form:
    "psm" puts prefix, suffix, middle, and "spm" suffix, prefix, middle."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + 3, second + 6
    exchange(buffer, middle, suffix, len(buffer))
    if form == "spm":
        exchange(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` was given, from its output alone."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    # No mark occurs in the text itself, so the first one found is the mark.
    for mark in _MARKS:
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _n_chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _transform(seed: int, share: int, suffix_first: int):
    def one(doc_id: int | None, text: bytes) -> tuple:
        ends = np.append(0, unit_ends(text))
        n = len(ends) - 1
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        h = [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]
        if not text or h[2] % 100 >= share or any(mark in text for mark in _MARKS):
            return n, "plain", None, None, text
        first, second = sorted(int(ends[x % (n + 1)]) for x in h[:2])
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        return n, form, _n_chars(text[:first]), _n_chars(text[first:second]), rearranged(text, first, second, form)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = [
                one(doc_id, text or b"")
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)
            ]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    return run


def fill_in_middle(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn ``share`` percent of the texts into fill-in-the-middle examples.

    One row per input row: ``doc_id``, ``n`` (units: words with the blanks
    before them), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    Of the examples, ``suffix_first`` percent have the form "spm", the others
    "psm"; texts left as they are have the form "plain" and null lengths.  Form
    and cuts follow from ``seed`` and doc_id alone, so any run gives the same.

    Null and empty texts, and texts that hold one of the marks already, stay
    plain; a null text gives an empty output.  Repeated rows give repeated
    results, a null doc_id is like any other, other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _transform(seed, share, suffix_first),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outputs = batch.column("output").cast(pa.binary()).to_pylist()
        texts = [restored(o or b"", form or "plain") for o, form in zip(outputs, batch.column("form").to_pylist(), strict=True)]
        yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))


def with_restored_text(examples: DataFrame) -> DataFrame:
    """Add ``text``, the text each example was made from, rebuilt from its
    ``output`` and ``form``; null outputs give an empty text."""
    return examples.mapInArrow(_restore, T.StructType([*examples.schema.fields, T.StructField("text", T.StringType())]))
