"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents are placed longest first, each into the fullest sequence that still has room and
does not conflict. A sequence carries bitmaps of what it holds: one of duplicate clusters
and a few of sources. Two members of a cluster never share a sequence, and a source fills
at most ``per_source`` places in one. Open sequences are kept by the room they have left;
the search starts at the tightest that fits and goes on to the next until one is compatible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import utf8


@dataclass(frozen=True)
class PackingRules:
    """Sequence length in words, places per source, and documents per independent packing task."""

    capacity: int = 2048
    per_source: int = 4
    task_documents: int = 8192
    cluster_bits: int = 4096
    source_bits: int = 256


class Sequences:
    """Open sequences of one packing task, ordered by the room they have left."""

    def __init__(self, rules: PackingRules):
        self.rules = rules
        self.by_room: list[list[int]] = [[] for _ in range(rules.capacity + 1)]
        self.rooms = 0  # bit r is set if by_room[r] has sequences
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []

    def _insert(self, at: int, room: int) -> None:
        self.by_room[room].append(at)
        self.rooms |= 1 << room

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece in place; the sequence's number and the piece's start in it."""
        source_bit, cluster_bit = 1 << source % self.rules.source_bits, 1 << cluster % self.rules.cluster_bits
        room = length
        while later := self.rooms >> room:
            room += (later & -later).bit_length() - 1
            here = self.by_room[room]
            for i, at in enumerate(here):
                if self.clusters[at] & cluster_bit:
                    continue
                level = next((k for k, held in enumerate(self.sources[at]) if not held & source_bit), None)
                if level is None:
                    continue
                del here[i]
                if not here:
                    self.rooms ^= 1 << room
                self.clusters[at] |= cluster_bit
                self.sources[at][level] |= source_bit
                self._insert(at, room - length)
                return at, self.rules.capacity - room
            room += 1
        at = len(self.clusters)
        self.clusters.append(cluster_bit)
        self.sources.append([source_bit] + [0] * (self.rules.per_source - 1))
        self._insert(at, self.rules.capacity - length)
        return at, 0


def pack_group(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, rules: PackingRules) -> np.ndarray:
    """Rows (document, piece, first word, length, sequence, start) of one packing task.

    A document longer than a sequence is cut into full pieces and a rest.
    """
    pieces = [
        (min(rules.capacity, n - first), doc, first // rules.capacity, first)
        for doc, n in enumerate(lengths.tolist())
        for first in range(0, max(n, 1), rules.capacity)
    ]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    open_sequences, src, clu = Sequences(rules), sources.tolist(), clusters.tolist()
    return np.array(
        [(doc, piece, first, n, *open_sequences.place(n, src[doc], clu[doc])) for n, doc, piece, first in pieces],
        np.int64,
    ).reshape(-1, 6)


def word_count(text: str | Column) -> Column:
    """Words (runs of characters other than ASCII white space) of each text; NULL has none."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().split()) for t in texts], pa.int64())

    return F.arrow_udf(of_batch, "bigint")(utf8(text))


def pack(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         cluster: Column | None = None, words: Column | None = None, rules: PackingRules = PackingRules()) -> DataFrame:
    """One row (id, piece, first_word, n_words, sequence_id, start) per piece of a document.

    Lengths count the text's words and one end mark, so a NULL or empty text has length 1.
    ``words`` gives the texts' word counts if they are known already; with it and ``cluster``
    no text is needed. ``cluster`` names a row's duplicate cluster; without it, equal texts form one. NULL
    sources count as one source; a row with a NULL cluster is in none. Repeated rows are packed each. Every word of every row is
    placed exactly once. Rows are dealt to packing tasks by hash, so that a large cluster or
    source is spread evenly; the number of tasks follows the number of rows.
    """
    cluster = F.coalesce(F.col(text_col), F.lit("")) if cluster is None else cluster
    alone = F.xxhash64(F.monotonically_increasing_id())
    rows = documents.select(
        F.col(id_col).alias("id"),
        ((word_count(text_col) if words is None else words) + 1).alias("n"),
        F.xxhash64(F.coalesce(F.col(source_col).cast("string"), F.lit(""))).alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).otherwise(alone).alias("cluster"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    tasks = -(-rows.count() // rules.task_documents) or 1
    id_type = rows.schema["id"].dataType.simpleString()

    def pack_task(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        values = {c: table[c].to_numpy() for c in ("n", "source", "cluster", "task")}
        out = pack_group(values["n"], values["source"], values["cluster"], rules)
        sequence = values["task"][0].astype(np.int64) * (1 << 32) + out[:, 4]
        columns = [table["id"].combine_chunks().take(pa.array(out[:, 0])), *(pa.array(out[:, i]) for i in (1, 2, 3))]
        return pa.table([*columns, pa.array(sequence), pa.array(out[:, 5])], names=names)

    names = ["id", "piece", "first_word", "n_words", "sequence_id", "start"]
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("row"), F.lit(tasks)))
    schema = f"id {id_type}, piece bigint, first_word bigint, n_words bigint, sequence_id bigint, start bigint"
    return dealt.groupBy("task").applyInArrow(pack_task, schema)
