"""Encode texts to the ids of a SentencePiece vocabulary and back, with a shared-prefix Viterbi search.

A text is cut into marked words: a word with the blanks before it. No piece crosses such a
cut, so the best segmentation of the text is that of its words. The distinct words of a
batch are sorted, which puts them in the order of a depth-first walk through their trie; the
search goes on from the prefix that a word shares with the one before it and keeps the
forward scores of that prefix.

Scores are used as the model has them, so for unigram models this is their usual encoding.
Characters without a piece become their UTF-8 bytes. Decoding returns every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKED_WORD = re.compile(r" *[^ \n]+| +|\n")
UNKNOWN_COST = 10.0  # below the worst piece


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: texts with blanks for word marks, scores, and the ids of single bytes."""

    texts: list[str]
    scores: list[float]
    byte_ids: list[int]  # 256 of them
    special: frozenset[int]  # ids that stand for no text

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model file with single-byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in byte_ids):
            raise ValueError(f"{model_file} has no pieces for single bytes")
        special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        return cls([n.replace("▁", " ") for n in names], [model.get_score(i) for i in ids], byte_ids, special)


class Encoder:
    """Finds the pieces of words; remembers them until they take about ``room`` bytes."""

    def __init__(self, pieces: Pieces, room: int = 150_000_000):
        self.pieces, self.room, self.held = pieces, room, 0
        self.known: dict[str, tuple[int, ...]] = {}
        self.unknown = min(pieces.scores) - UNKNOWN_COST
        self.trie: dict = {}
        skip = pieces.special | set(pieces.byte_ids)
        for i, text in enumerate(pieces.texts):
            if i not in skip:
                node = self.trie
                for c in text:
                    node = node.setdefault(c, {})
                node[""] = (i, pieces.scores[i])

    def learn(self, words: set[str]) -> None:
        """Add the pieces of all ``words``, walking their trie depth-first."""
        trie, unknown, byte_ids = self.trie, self.unknown, self.pieces.byte_ids
        before, best, back = "", [0.0], [(0, 0)]
        open_pieces: list[list] = [[]]  # by position: (start, trie node) of pieces that may go on
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], back[shared + 1 :], open_pieces[shared + 1 :]
            for at in range(shared, len(word)):
                c, going = word[at], []
                score, step = best[at] + unknown, (at, -1)
                for start, node in (*open_pieces[at], (at, trie)):
                    if (node := node.get(c)) is not None:
                        going.append((start, node))
                        if (piece := node.get("")) is not None and best[start] + piece[1] > score:
                            score, step = best[start] + piece[1], (start, piece[0])
                best.append(score)
                back.append(step)
                open_pieces.append(going)
            ids, end = [], len(word)
            while end:
                start, piece = back[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(byte_ids[b] for b in reversed(word[start:end].encode("utf-8", "replace")))
                end = start
            self.known[word] = tuple(reversed(ids))
            self.held += 250 + 4 * len(word) + 8 * len(ids)  # objects, characters, references to ids
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; None stays None and the empty text has no ids."""
        split = [MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        if self.held > self.room:
            self.known.clear()
            self.held = 0
        self.learn(set(chain.from_iterable(split)) - self.known.keys())
        get = self.known.__getitem__
        return [
            None if t is None else np.fromiter(chain.from_iterable(map(get, words)), np.int32)
            for t, words in zip(texts, split, strict=True)
        ]


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """What each id adds to a decoded text."""
    table = [b"" if i in pieces.special else t.encode() for i, t in enumerate(pieces.texts)]
    for byte, i in enumerate(pieces.byte_ids):
        table[i] = bytes([byte])
    return table


def _parts(texts: list[str | None], characters: int = 4_000_000) -> Iterator[list[str | None]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > characters:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    yield texts[start:]


def encode(documents: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ids) per document. A NULL text has NULL ids, the empty text none; repeated rows stay."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            at = 0
            for part in _parts(batch.column("text").to_pylist()):
                ids = pa.array(encoder.encode(part), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(part)), ids], ["id", "ids"])
                at += len(part)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, ids array<int>")


def decode(ids: str | Column, pieces: Pieces) -> Column:
    """The text that ``ids`` stand for. NULL stays NULL; ids that stand for no text are skipped."""
    table = piece_bytes(pieces)

    def of_batch(batch: pa.Array) -> pa.Array:
        out, get = [], table.__getitem__
        for x in batch:
            text = None if not x.is_valid else b"".join(map(get, x.values.to_numpy().tolist())).decode("utf-8", "replace")
            out.append(text and text[text.startswith(" ") :])
        return pa.array(out, pa.string())

    return F.arrow_udf(of_batch, "string")(F.col(ids) if isinstance(ids, str) else ids)
