"""Splitting text into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words in lower case (A-Z), separated by white space and ASCII punctuation."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def portions(texts: Iterable[str], most: int = 1_000_000) -> Iterator[list[str]]:
    """Lists of successive texts of about ``most`` characters together; a longer text comes by itself."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
