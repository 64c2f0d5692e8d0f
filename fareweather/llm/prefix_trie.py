"""The trie of turns that a set of conversations shares.

Conversations often start alike: a common opening, or one exchange continued in several
ways. Each distinct sequence of first turns is a node, so that a shared start needs to be
stored or trained on only once.

Most prefixes belong to one conversation. A count-min sketch over the digests of all
prefixes finds these without shuffling them: a prefix whose estimate is one is surely not
shared, and its node is written where it is read. Only prefixes that may be shared are
grouped exactly; an estimate that is too high costs a shuffled row, never a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from .text import utf8

SKETCH_ROWS = 4
# Nodes with this share of all prefixes or more are few, so their totals are broadcast.
HOT_NODES = 5_000


@dataclass(frozen=True)
class Trie:
    """``nodes``: (id, depth, parent_id, n_members, n_children, n_leaves, saved_words), the root at depth 0.

    ``id`` is the smallest conversation that starts with the node's turns; (id, depth) is the
    node's key and its last turn is turn ``depth`` of that conversation. ``saved_words`` counts
    the words that sharing saves in the node and all below it.

    ``ends``: (member, id, depth), the node at which each conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _cells(prefixes: int, most: int = 1 << 25) -> int:
    """Cells of a sketch row: a power of two, twice the prefixes or more, at most ``most`` (32 MB packed)."""
    return min(max(1 << max(2 * prefixes - 1, 1).bit_length(), 1 << 10), most)


def _turn_digests(roles: pa.Array, texts: pa.Array) -> pa.Array:
    digests, words = [], []
    for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
        digests.append(xxh3_128_digest(len(role).to_bytes(8, "little") + role + text))
        words.append(len(text.split()))
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(words, pa.int64())], ["digest", "words"])


def _prefixes(rows: DataFrame, id_type: str) -> DataFrame:
    """One row per conversation and depth, the empty prefix included.

    ``rows`` (id, digest, words) lie in order, a conversation's rows together and led by one
    without digest. A conversation is read as a stream, so its length needs no memory.
    """
    schema = f"id {id_type}, depth int, digest binary, before bigint, words bigint, next binary, next_ends boolean"
    kinds = [("id", None), ("depth", pa.int32()), ("digest", pa.binary()), ("before", pa.int64()), ("words", pa.int64()),
             ("next", pa.binary()), ("next_ends", pa.bool_())]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # the last two prefixes: what follows them is not known yet
        for batch in batches:
            out: list[tuple] = []
            key = batch.schema.field("id").type
            for name, digest, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not waiting or waiting[-1][0] != name:
                    out += closed(waiting)
                    waiting = [(name, 0, bytes(16), 0, 0)]
                if digest is None:
                    continue
                last = waiting[-1]
                waiting.append((name, last[1] + 1, xxh3_128_digest(last[2] + digest), last[4], last[4] + words))
                if len(waiting) == 3:
                    out.append((*waiting[0], waiting[1][2], False))
                    del waiting[0]
            yield table(out, key)
        if waiting:
            yield table(closed(waiting), key)

    def closed(waiting: list[tuple]) -> list[tuple]:
        return [(*p, n[2] if n else None, True if n else None) for p, n in zip(waiting, [*waiting[1:], None], strict=True)] if waiting else []

    def table(out: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        arrays = [pa.array(c, k or key) for c, (_, k) in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [n for n, _ in kinds])

    return rows.select("id", "digest", "words").mapInArrow(chain, schema)


def _places(digests: list[bytes], cells: int) -> np.ndarray:
    """Cell of each digest in every row of the sketch, rows one after the other."""
    words = np.frombuffer(b"".join(digests), "<u4").reshape(-1, SKETCH_ROWS) & np.uint32(cells - 1)
    return words.astype(np.int64) + np.arange(SKETCH_ROWS) * cells


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])


def _sketch(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Count-min counters that stop at two, as two rows of bits: counted once or more, and twice or more."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for batch in batches:
            if batch.num_rows:
                at, times = np.unique(_places(batch.column("digest").to_pylist(), cells), return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(times, 2), 2)
        bits = np.stack([np.packbits(counts > 0), np.packbits(counts > 1)])
        yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], ["bits"])

    # As many sketches as cores can work on at once, however many partitions there are.
    tasks = prefixes.select("digest").coalesce(prefixes.sparkSession.sparkContext.defaultParallelism)
    found = tasks.mapInArrow(of_partition, "bits binary").rdd
    return found.map(lambda r: np.frombuffer(r["bits"], np.uint8).reshape(2, -1)).treeReduce(_merged)


def _screened(prefixes: DataFrame, cells: int) -> DataFrame:
    """``prefixes`` with ``shared`` and ``next_shared``: false if the sketch proves a single member.

    A prefix's estimate is the least of its counters. It is one only if the prefix occurred
    once and has some cell to itself.
    """
    twice = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, cells)[1])

    def maybe_shared(digests: pa.Array) -> pa.Array:
        known = digests.drop_null().to_pylist()
        out = np.zeros(len(digests), bool)
        if known:
            at = _places(known, cells)
            bits = (twice.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            out[digests.is_valid().to_numpy(zero_copy_only=False)] = bits.all(1)
        return pa.array(out)

    check = F.arrow_udf(maybe_shared, "boolean")
    # Every conversation starts at the root.
    return prefixes.withColumns({"shared": check("digest") | (F.col("depth") == 0), "next_shared": check("next")})


def _with_totals(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with their node's smallest member, member count and count of conversations ending there.

    A node with a large share of all prefixes would put its rows into one task of a join.
    There are at most ``HOT_NODES`` such nodes, so they are joined by broadcast.
    """
    nodes = rows.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.count_if(F.col("next").isNull()).alias("n_ends")
    )
    least = total // HOT_NODES + 1
    hot, rest = nodes.filter(F.col("n") >= least), nodes.filter(F.col("n") < least)
    common = rows.join(F.broadcast(hot), "digest")
    return common.unionByName(rows.join(F.broadcast(hot), "digest", "left_anti").join(rest, "digest"))


def build_trie(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    members: DataFrame | None = None,
) -> Trie:
    """The trie of all conversations in ``turns``, compared by role and text.

    Turns come in the order of ``turn_col``, NULL first; the order of turns with the same
    number depends on their content alone. A NULL role or text counts as empty, rows with a
    NULL id are left out. ``members`` may name further conversations by ``id_col``, which have
    no turns and end at the root. Repeated rows are turns like any other. Without any
    conversation both tables are empty. Other columns are ignored, whatever their names.
    """
    id_type = turns.schema[id_col].dataType.simpleString()
    digests = F.arrow_udf(_turn_digests, "struct<digest:binary,words:bigint>")(utf8(role_col), utf8(text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), digests.alias("d"))
    rows = rows.select("id", F.lit(1).alias("part"), "turn", "d.digest", "d.words")
    if members is not None:
        none = [F.lit(0).alias("part"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "words")]]
        rows = rows.union(members.select(F.col(id_col).cast(id_type).alias("id"), *none))
    ordered = rows.filter("id IS NOT NULL").repartition("id").sortWithinPartitions("id", "part", "turn", "digest")
    prefixes = _prefixes(ordered, id_type).checkpoint()
    total = prefixes.count()
    if not total:
        nodes = f"id {id_type}, depth int, parent_id {id_type}, n_members bigint, n_children bigint, n_leaves bigint, saved_words bigint"
        empty = turns.sparkSession.createDataFrame
        return Trie(empty([], nodes), empty([], f"member {id_type}, id {id_type}, depth int"))
    screened = _screened(prefixes, _cells(total))

    # Nodes below a node with a single member have that member alone, too.
    lone_child = F.col("next").isNotNull() & ~F.col("next_shared")
    one = F.lit(1).cast("long")
    child = [
        "id", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_id"), one.alias("n_members"),
        (~F.col("next_ends")).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_words"),
    ]
    alone = screened.filter(~F.col("shared")).withColumn("first", F.col("id"))
    grouped = _with_totals(screened.filter("shared").checkpoint(), total).checkpoint()

    # A conversation adds the turns after those that it shares with a smaller one.
    mine, other = F.col("first") == F.col("id"), F.col("first") != F.col("id")
    of_one = Window.partitionBy("id")
    downwards = of_one.orderBy("depth")
    parent = F.when(F.lag("depth").over(downwards) == F.col("depth") - 1, F.lag("first").over(downwards))
    ends = F.col("next").isNull()
    placed = grouped.withColumns(
        {
            "parent": F.when(F.col("depth") > 0, F.coalesce(parent, F.col("id"))),
            "starts": F.coalesce(F.max(F.when(other, F.col("depth"))).over(of_one) + 1, F.lit(0)),
            "known": F.coalesce(F.max(F.when(other, F.col("words"))).over(of_one), F.lit(0)),
            "leaf": F.coalesce(F.max(F.when(ends, (mine & (F.col("n") == F.col("n_ends"))).cast("int"))).over(of_one), F.lit(1)),
        }
    )
    shared = placed.groupBy("digest", "depth", "first", "before", "n").agg(
        F.max(F.when(mine, F.col("parent"))).alias("parent_id"),
        F.count_if(~ends & (F.col("starts") <= F.col("depth") + 1)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(other, F.col("known") - F.col("before")).otherwise(0)).alias("saved_words"),
    )
    nodes = shared.select("first", "depth", "parent_id", "n", "n_children", "n_leaves", "saved_words").toDF(
        "id", "depth", "parent_id", "n_members", "n_children", "n_leaves", "saved_words"
    )
    nodes = nodes.union(grouped.filter(lone_child).select(*child)).union(alone.filter(lone_child).select(*child))
    end = [F.col("id").alias("member"), F.col("first").alias("id"), "depth"]
    return Trie(nodes, grouped.filter(ends).select(*end).union(alone.filter(ends).select(*end)))


def ending_digests(ends: DataFrame, block: int = 8) -> DataFrame:
    """(id, depth, ends_sha256) per node with ends: SHA-256 of its members' ids, ascending and comma-joined.

    Two versions of a corpus have the same digest where the same conversations end. The ids
    must be integers. They are joined in blocks of up to 2**``block`` neighbouring ids, which are
    then hashed one after the other, so that a node's list is never held as a whole.
    """
    texts = F.array_join(F.array_sort(F.collect_list("member")), ",")
    blocks = ends.groupBy("id", "depth", F.shiftright("member", block).alias("block")).agg(texts.alias("ids"))
    ordered = blocks.repartition("id", "depth").sortWithinPartitions("id", "depth", "block")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for name, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("id", "depth", "ids")), strict=True):
                if node == (name, depth):
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (name, depth), hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int32(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "depth", "ends_sha256"])

    return ordered.select("id", "depth", "ids").mapInArrow(digests, "id bigint, depth int, ends_sha256 string")
