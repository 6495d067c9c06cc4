"""Hashes of the words and word runs of a text, computed on whole arrays.

A text's bytes get one running polynomial hash modulo 2**64; the hash of any
slice is a difference of two entries, so every word and every run of words
costs a few array operations whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: A random 64-bit number for each byte value, from a fixed seed.
_BYTE = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the longest text seen."""
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Entry ``i`` sums up the bytes before ``i``; see :func:`slice_hash`."""
    power, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=out[1:])
    return out


def slice_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``start`` to ``end``; equal bytes, equal hash."""
    _, inverse = _power_tables(len(running))
    return mix((running[end] - running[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of UTF-8 ``text``, A-Z in lower case; words are
    separated by spaces and the control characters tab to carriage return."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[data], [True]))))
    return slice_hash(running_hash(data), edge[::2], edge[1::2])


def shingle_hashes(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.  A text with
    fewer words has one, of all its words; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, min(len(words), width), np.uint64)
    for i in range(min(len(words), width)):
        total = (total ^ words[i : i + count]) * np.uint64(_BASE + 2 * i)
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))
