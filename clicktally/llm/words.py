"""Plain words of a text: A-Z in lower case, other ASCII but digits removed."""

from __future__ import annotations

_KEEP = set(range(48, 58)) | set(range(97, 123)) | set(range(128, 256))
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEEP else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text``; null has none."""
    return text.translate(_TABLE).split() if text else []
