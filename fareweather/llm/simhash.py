"""Near-duplicate texts by SimHash fingerprints, found through a pivot distance table.

A text's fingerprint has 64 bits. Two fingerprints link at two or fewer differing bits.
To find links without comparing all pairs, the Hamming distances from every fingerprint
to fixed reference fingerprints (pivots) are computed once:

* Distances to a pivot differ by at most two between linked fingerprints, so a pair with
  a larger difference in any coordinate is discarded; survivors are compared in full.
* The pivots come in four families. Those of a family differ from one base pivot only
  inside their own quarter of the bits, so their distances relative to the base depend on
  that quarter alone. Two differing bits leave at least two quarters as they are, hence
  linked fingerprints agree in all relative distances of two families: these are the join
  keys, and no link is lost.

Keys that very many fingerprints share (large groups of near copies) would give pairs in
the square of their number. Their fingerprints are linked in an equally exact way whose
cost is linear: two fingerprints differ in at most two bits if and only if changing at
most one bit of each can give the same value.
"""

from __future__ import annotations

import random
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .graph import connected_components
from .text import utf8

LINK_BITS = 2
FAMILIES = LINK_BITS + 2
FAMILY_PIVOTS = 8
CROWDED = 64


def _pivots(seed: int = 7) -> list[int]:
    """The base pivot, then each family's pivots, as signed 64-bit numbers."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    out = [base]
    width = 64 // FAMILIES
    for family in range(FAMILIES):
        for _ in range(FAMILY_PIVOTS):
            out.append(base ^ sum(1 << (family * width + bit) for bit in rng.sample(range(width), width // 2)))
    return [p - (1 << 64) if p >> 63 else p for p in out]


def text_fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash over the text's word shingles of ``width`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(width)] if len(words) > width else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*parts, strict=False))
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        counts += np.unpackbits(hashes[start : start + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
    return int(np.packbits(2 * counts > n).view(np.int64)[0])


def fingerprint(text: str | Column, width: int = 3) -> Column:
    """Column of 64-bit fingerprints. A-Z count as a-z; NULL and texts without words give 0."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), width) for t in texts], pa.int64())

    return F.arrow_udf(of_batch, "bigint")(utf8(text))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all of ``fingerprints`` (distinct ``fp``) within two bits.

    Uncrowded keys give every linked pair, crowded keys enough pairs to connect their groups.
    """
    distance = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))) for p in _pivots()]
    family = [distance[1 + i * FAMILY_PIVOTS :][:FAMILY_PIVOTS] for i in range(FAMILIES)]
    keys = [
        F.xxhash64(F.lit(i), *[d - distance[0] for f in pair for d in family[f]])
        for i, pair in enumerate(combinations(range(FAMILIES), 2))
    ]
    table = fingerprints.select(
        "fp", F.array(*[d.cast("tinyint") for d in distance]).alias("distances"), F.explode(F.array(*keys)).alias("key")
    )
    shared = table.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    table = table.join(shared, "key").checkpoint()

    few = table.filter(F.col("n") <= CROWDED)
    apart = F.zip_with("x.distances", "y.distances", lambda x, y: F.abs(x - y))
    pairs = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp")))
        .filter(F.array_max(apart) <= LINK_BITS)
        .filter(F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= LINK_BITS)
        .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    )

    flips = F.array(F.lit(0).cast("bigint"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)])
    meeting = (
        table.filter(F.col("n") > CROWDED)
        .select("fp")
        .distinct()
        .select("fp", F.explode(flips).alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("met"))
        .agg(F.collect_set("fp").alias("fps"))  # at most 65 values: "met" and its one-bit changes
        .filter(F.size("fps") > 1)
    )
    return pairs.union(meeting.select(F.array_min("fps"), F.explode("fps")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """One row (id, text_hash, fp, root, component) per row of ``documents``.

    ``component`` is the smallest id reachable over links, the row's own included; ``root``
    names the group itself. Texts with equal fingerprints link, also those without words
    (fingerprint 0). Rows with a NULL id take part and get the component of their group,
    NULL if no member has an id. Repeated rows stay repeated. Other columns are ignored, so
    their names cannot clash. Empty input gives no rows.
    """
    marked = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), fingerprint(text_col, width).alias("fp")
    ).checkpoint()
    groups = marked.groupBy("fp").agg(F.min("id").alias("lowest")).checkpoint()
    roots = connected_components(fingerprint_links(groups.select("fp"))).withColumnRenamed("node", "fp")
    rooted = groups.join(roots, "fp", "left").select("fp", "lowest", F.coalesce("root", "fp").alias("root"))
    component = rooted.groupBy("root").agg(F.min("lowest").alias("component"))
    found = marked.join(rooted.join(component, "root").select("fp", "root", "component"), "fp")
    return found.select("id", "text_hash", "fp", "root", "component")


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays; rows without an id come last, and of rows with equal
    id and text one stays.
    """
    found = near_duplicates(documents, id_col, text_col, width)
    first = found.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "text_hash")).alias("s"))
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key")
    survivors = first.select(F.coalesce(F.col("s.id").cast("string"), F.lit("")).alias("key"), "s.text_hash")
    rows = documents.select(F.struct("*").alias("row"), key, F.xxhash64(text_col).alias("text_hash"))
    kept = rows.join(survivors, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"])
    return kept.select("row.*")
