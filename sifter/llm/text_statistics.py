"""Counts over whole texts that the document classifiers share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Kinds of bytes in UTF-8 text.  Bytes of characters beyond ASCII count as letters.
LOWER, UPPER, DIGIT, SPACE, LINE, STOP, SHOUT, SYMBOL = range(8)

BYTE_KIND = np.full(256, LOWER, np.uint8)
BYTE_KIND[:128] = SYMBOL
for characters, kind in (
    (b"abcdefghijklmnopqrstuvwxyz", LOWER),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
    (b"0123456789", DIGIT),
    (b" \t\r\v\f", SPACE),
    (b"\n", LINE),
    (b".,;:'\"()-", STOP),
    (b"!?", SHOUT),
):
    BYTE_KIND[list(characters)] = kind

MOST_REMEMBERED = 200_000


def byte_kinds(text: str) -> np.ndarray:
    """Number of bytes of each kind."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.bincount(BYTE_KIND[data], minlength=8)


class WordCodes(dict):
    """Remembers a small integer for each word, as most words of a text occur again."""

    def __init__(self, code: Callable[[str], int]):
        super().__init__()
        self.code = code

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        """The codes of a text's words, in order."""
        return np.frombuffer(bytes(map(self.__getitem__, words)), np.uint8)
