"""Small helpers on text that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Every ASCII character but letters and digits parts words; A-Z become a-z.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def utf8(column: str | Column) -> Column:
    """The column's text as UTF-8 bytes; NULL becomes the empty text."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit("")).cast("binary")


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(LETTERS_AND_DIGITS).split()


class WordHashes(dict):
    """XXH64 of each word, remembered until the words take about ``room`` bytes."""

    def __init__(self, room: int = 80_000_000):
        super().__init__()
        self.room, self.held = room, 0

    def __missing__(self, word: bytes) -> int:
        if self.held >= self.room:
            self.clear()
            self.held = 0
        self.held += len(word) + 200  # with the objects around the word and its hash
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slices(texts: pa.Array, max_bytes: int = 8_000_000) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``max_bytes`` (a longer text comes alone)."""
    part: list[bytes] = []
    size = 0
    for value in texts:
        text = value.as_py() or b""
        if part and size + len(text) > max_bytes:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def fold(id_col: str | Column, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``; NULL ids count as the empty text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds
