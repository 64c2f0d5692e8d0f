"""Near-duplicate vectors by hashing random projections to E8 lattice points.

Each of several tables projects the unit vectors to 16 dimensions and finds, in both halves,
the nearest point of the E8 lattice. Near vectors mostly fall to the same pair of points; to
catch those on either side of a boundary, every vector also probes the nearest neighbouring
points. Vectors that meet in a table are compared in full, in double precision.

A large group of near-equal vectors would give pairs in the square of its size. So vectors of
one fine cell that lie within half the linking angle of its first vector form a ball: by the
triangle inequality they all link with each other. Two balls are compared by their centres and
radii, which settles all their pairs at once unless the linking angle runs between them; only
then are their vectors compared one by one.

At the default settings a pair at cosine 0.9, the hardest, meets in some table with a
probability of about 0.97, and a pair at 0.95 with more than 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components

HALF = 8  # dimensions of the lattice
SKETCH_BITS = 128
HOME_TABLES = 2  # tables whose cells together hold only near vectors
SLACK = 1e-6  # radians, far above rounding errors of angles


@dataclass(frozen=True)
class LatticeRules:
    """Cosine that links, number of tables, projection scale (finer cells when larger), points probed per half."""

    cosine: float = 0.9
    tables: int = 8
    scale: float = 4.0
    probes: int = 3
    seed: int = 5


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: to a lattice point they lead to its neighbours."""
    whole = [
        [s if k == i else t if k == j else 0 for k in range(HALF)]
        for i, j in combinations(range(HALF), 2)
        for s, t in product((1, -1), repeat=2)
    ]
    halves = [v for v in product((0.5, -0.5), repeat=HALF) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + [list(v) for v in halves], float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole coordinates of even sum, or all of them shifted by a half."""
    whole, shifted = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - shifted) ** 2).sum(1)
    return np.where(nearer[:, None], whole, shifted)


def _point_keys(points: np.ndarray) -> np.ndarray:
    factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(HALF)], np.uint64)
    return ((2 * points).astype(np.int64).view(np.uint64) * factors).sum(-1, dtype=np.uint64)


def cell_keys(units: np.ndarray, rules: LatticeRules) -> np.ndarray:
    """Keys of the cells each unit vector meets: (vectors, tables, probes squared), its own cell first.

    Vectors of different lengths have no cells in common.
    """
    rng, neighbours, tables = np.random.default_rng(rules.seed), _shortest(), []
    for table in range(rules.tables):
        # Random directions at right angles where the vectors have enough dimensions.
        directions = np.linalg.qr(rng.normal(size=(max(units.shape[1], 2 * HALF), 2 * HALF)))[0][: units.shape[1]]
        projected = units @ directions * rules.scale
        halves = []
        for part in (projected[:, :HALF], projected[:, HALF:]):
            own = nearest_point(part)
            away = 2.0 - 2.0 * (part - own) @ neighbours.T
            near = np.argsort(away, 1)[:, : rules.probes - 1]
            halves.append(_point_keys(np.concatenate([own[:, None], own[:, None] + neighbours[near]], 1)))
        mixed = halves[0][:, :, None] * np.uint64(0xC2B2AE3D27D4EB4F) + halves[1][:, None, :] + np.uint64(table + rules.tables * units.shape[1])
        tables.append((mixed ^ (mixed >> np.uint64(29))).reshape(len(units), -1))
    return np.stack(tables, 1).view(np.int64)


def unit_vectors(vectors: pa.Array) -> list[np.ndarray | None]:
    """The vectors scaled to length one; None for those that cannot link."""
    values, alike = vectors.to_pylist(), {}
    for i, v in enumerate(values):
        if v and None not in v:
            alike.setdefault(len(v), []).append(i)
    units: list[np.ndarray | None] = [None] * len(values)
    for rows in alike.values():
        x = np.array([values[i] for i in rows], float)
        largest = np.abs(x).max(1)
        good = np.isfinite(x).all(1) & (largest > 0)
        x = x[good] / largest[good, None]
        for i, unit in zip(np.array(rows)[good], x / np.linalg.norm(x, axis=1, keepdims=True), strict=True):
            units[i] = unit
    return units


def _sizes(vectors: pa.Array) -> np.ndarray:
    return np.diff(vectors.offsets.to_numpy())


def _matrix(vectors: pa.Array, rows: np.ndarray) -> np.ndarray:
    """The given rows, all of one size."""
    return vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)


def _by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each size."""
    sizes = _sizes(vectors)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, _matrix(vectors, rows)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    rules: LatticeRules = LatticeRules()) -> DataFrame:
    """One row (id, n_links, component) per row of ``vectors``.

    ``n_links`` counts the other rows whose cosine is at least ``rules.cosine``, as far as
    they were found; ``component`` is the smallest id reachable over such links. Vectors that
    are NULL, empty, zero or hold a NULL or non-finite component link with nothing, and others
    only with vectors of as many components. Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pa.array(unit_vectors(batch.column("vector")), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), units], ["id", "unit"])

    id_type = rows.schema["id"].dataType.simpleString()
    marked = rows.mapInArrow(scaled, f"id {id_type}, unit array<double>")
    marked = marked.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))).checkpoint()
    distinct = marked.filter("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("lowest"), F.any_value("unit").alias("unit")
    )

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, sketch = np.empty(len(batch), np.int64), np.empty((len(batch), 2), np.int64)
            for at, units in _by_size(batch.column("unit")):
                planes = np.random.default_rng(rules.seed + 1).normal(size=(units.shape[1], SKETCH_BITS))
                own = cell_keys(units, replace(rules, tables=HOME_TABLES, probes=1))[:, :, 0].view(np.uint64)
                home[at] = (own * np.arange(1, 2 * HOME_TABLES, 2, dtype=np.uint64)).sum(1, dtype=np.uint64).view(np.int64)
                sketch[at] = np.packbits(units @ planes > 0, axis=1).view(np.int64)
            added = [pa.array(c) for c in (home, sketch[:, 0], sketch[:, 1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "home", "s1", "s2"])

    def cosine(x: pa.Array, y: pa.Array) -> pa.Array:
        found, sizes = np.full(len(x), -1.0), np.where(_sizes(x) == _sizes(y), _sizes(x), 0)
        for size in np.unique(sizes[sizes > 0]):
            at = np.flatnonzero(sizes == size)
            found[at] = np.einsum("ij,ij->i", _matrix(x, at), _matrix(y, at))
        return pa.array(found)

    cosine_of = F.arrow_udf(cosine, "double")
    angle = float(np.arccos(np.clip(rules.cosine, -1, 1)))
    most_away = max(angle / 2 - SLACK, 0.0)
    vectors_of = f"node bigint, copies bigint, lowest {id_type}, unit array<double>, home bigint, s1 bigint, s2 bigint"
    housed = distinct.mapInArrow(homes, vectors_of).checkpoint()
    first = F.min_by(F.struct("node", "unit", "s1", "s2"), "node").alias("first")
    # Stored, so that the join can split the rows of a crowded home over many tasks.
    shared = housed.groupBy("home").agg(first, F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint()
    inside = F.col("away") <= most_away
    placed = (
        housed.join(shared, "home", "left")
        .withColumn("away", F.acos(F.least(cosine_of("unit", F.coalesce("first.unit", "unit")), F.lit(1.0))))
        .withColumn("inside", F.col("first").isNotNull() & inside)
        .select(
            "node", "copies", "lowest", "unit",
            F.when(F.col("inside"), F.col("first.node")).otherwise(F.col("node")).alias("ball"),
            F.when(F.col("inside") & (F.col("node") != F.col("first.node")), F.col("away")).otherwise(0.0).alias("away"),
            F.when(F.col("inside"), most_away).otherwise(0.0).alias("reach"),  # no less than the ball's radius
            *(F.when(F.col("inside"), F.col(f"first.{c}")).otherwise(F.col(c)).alias(c) for c in ("s1", "s2")),
        )
        .checkpoint()
    )
    balls = placed.groupBy("ball").agg(
        F.sum("copies").alias("copies"),
        F.min("lowest").alias("lowest"),
        F.max("away").alias("radius"),
        F.any_value(F.when(F.col("node") == F.col("ball"), F.col("unit")), True).alias("centre"),
    ).checkpoint()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                for at, units in _by_size(part.column("unit")):
                    keys = cell_keys(units, rules)
                    own = np.zeros(keys.shape, bool)
                    own[:, :, 0] = True
                    columns = [np.repeat(part.column(c).to_numpy()[at], keys[0].size) for c in ("ball", "s1", "s2", "reach")]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c) for c in columns), pa.array(keys.ravel()), pa.array(own.ravel())],
                        ["ball", "s1", "s2", "reach", "cell", "own"],
                    )

    met = (
        placed.select("ball", "s1", "s2", "reach", "unit")
        .mapInArrow(cells, "ball bigint, s1 bigint, s2 bigint, reach double, cell bigint, own boolean")
        .groupBy("ball", "s1", "s2", "reach", "cell")
        .agg(F.max("own").alias("own"))
    )
    # Signs of random projections go along with the cells; they tell nearly all chance meetings
    # apart (six standard deviations above what the linking angle lets expect) before vectors are fetched.
    differ = F.least((F.lit(angle) + F.col("x.reach") + F.col("y.reach")) / np.pi, F.lit(1.0))
    most = SKETCH_BITS * differ + 6 * F.sqrt(SKETCH_BITS * differ * (1 - differ)) + 1
    bits = F.bit_count(F.col("x.s1").bitwiseXOR(F.col("y.s1"))) + F.bit_count(F.col("x.s2").bitwiseXOR(F.col("y.s2")))
    candidates = (
        met.filter("own").alias("x")
        .join(met.alias("y"), (F.col("x.cell") == F.col("y.cell")) & (F.col("x.ball") != F.col("y.ball")))
        .filter(bits <= most)
        .select(F.least("x.ball", "y.ball").alias("a"), F.greatest("x.ball", "y.ball").alias("b"))
        .distinct()
    )

    def side(name: str) -> DataFrame:
        return balls.select(F.col("ball").alias(name), F.col("centre").alias(f"c{name}"), F.col("radius").alias(f"r{name}"))

    radii, between = F.col("ra") + F.col("rb"), F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    all_link = F.when(radii == 0, F.col("cosine") >= rules.cosine).otherwise(between + radii <= angle - SLACK)
    some_may = (radii > 0) & (between - radii <= angle + SLACK)
    judged = (
        candidates.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("cosine", cosine_of("ca", "cb"))
        .select("a", "b", all_link.alias("all_link"), some_may.alias("some_may"))
        .filter("all_link OR some_may")
        .checkpoint()
    )
    whole = judged.filter("all_link").select("a", "b")

    def members(name: str) -> DataFrame:
        columns = {"ball": name, "node": f"n{name}", "unit": f"u{name}", "copies": f"copies_{name}"}
        return placed.select(*(F.col(c).alias(to) for c, to in columns.items()))

    single = (
        judged.filter("NOT all_link")
        .join(members("a"), "a")
        .join(members("b"), "b")
        .filter(cosine_of("ua", "ub") >= rules.cosine)
        .select("a", "b", "na", "nb", "copies_a", "copies_b")
        .checkpoint()
    )
    beside = whole.union(whole.select("b", "a")).join(balls.select(F.col("ball").alias("b"), "copies"), "b")
    beside = beside.groupBy(F.col("a").alias("ball")).agg(F.sum("copies").alias("beside"))
    others = single.select("na", "copies_b").union(single.select("nb", "copies_a"))
    others = others.groupBy(F.col("na").alias("node")).agg(F.sum("copies_b").alias("others"))
    roots = connected_components(whole.union(single.select("a", "b").distinct())).withColumnRenamed("node", "ball")
    grouped = balls.select("ball", "copies", "lowest").join(beside, "ball", "left").join(roots, "ball", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "ball"))
    component = grouped.groupBy("root").agg(F.min("lowest").alias("component"))
    grouped = grouped.join(component, "root").select(
        "ball", (F.col("copies") - 1 + F.coalesce("beside", F.lit(0))).alias("near"), "component"
    )
    nodes = placed.select("node", "ball").join(grouped, "ball").join(others, "node", "left")
    nodes = nodes.select("node", (F.col("near") + F.coalesce("others", F.lit(0))).alias("n_links"), "component")
    found = marked.select("id", "node").join(nodes, "node", "left")
    alone = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component"))
    return found.select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), alone.alias("component"))
