"""Whitening of embeddings: decorrelated components of equal variance.

Vectors are first put on an integer grid, so that counts and sums over them are exact. The
covariance of the distinct grid vectors is split by spectral divide and conquer: the polar
factor of the covariance minus a shift is a matrix of signs, which gives a projector onto
the components above the shift and one onto those below it. Both invariant subspaces are
split again until single components remain. The polar factor comes from the QDWH iteration
(dynamically weighted Halley steps by QR decomposition), which takes about six steps.

Only matrices whose size depends on the vectors' length reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class GridRules:
    """A vector's entry c becomes floor(scale * c) + offset; at most ``components`` are given."""

    scale: float = 64.0
    offset: int = 1_000_000
    components: int = 16


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct grid vectors of one length.

    ``axes`` has a unit column per component, by falling variance; ``explained`` is each
    one's share of all variance. ``identity_error`` is the largest entry by which the
    whitened vectors' covariance differs from the identity.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix, by QDWH; of a symmetric one its matrix sign."""
    size = len(a)
    x, eye = a / max(np.linalg.norm(a), np.finfo(float).tiny), np.eye(size)
    low = max(np.linalg.norm(x, -2) * 0.9, EPS)  # a lower bound of the singular values
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, eye]))
        after = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        moved, x = np.linalg.norm(after - x), after
        low = min(low * (alpha + beta * low**2) / (1 + gamma * low**2), 1.0)
        if moved < 1e-10 and 1 - low < 10 * EPS:
            break
    return x


def _halves(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two subspaces that ``a`` maps into themselves."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    best = None
    # The mean eigenvalue lies between the smallest and largest; it is moved if it hits one.
    for step in (0.0, 0.05, -0.05, 0.15, -0.15, 0.3, -0.3, 0.5, -0.5):
        above = (np.eye(size) + polar_factor(a - (middle + step * spread) * np.eye(size))) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(above @ rng.standard_normal((size, rank)))
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        leak = np.linalg.norm(lower.T @ a @ upper)
        if best is None or leak < best[0]:
            best = leak, upper, lower
        if leak <= 10 * size * EPS * np.linalg.norm(a):
            break
    if best is None:  # only for a spread at the level of rounding: any split will do
        return np.eye(size)[:, :1], np.eye(size)[:, 1:]
    return best[1:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix by falling size, and its unit eigenvectors as columns."""
    rng, scale, done = np.random.default_rng(7), np.linalg.norm(a), []
    left = [np.eye(len(a))] if len(a) else []
    while left:
        basis = left.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        size = len(part)
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= size * EPS * scale:
            done.append(basis)
        else:
            left += [basis @ half for half in _halves(part, rng)]
    axes = np.hstack(done) if done else np.zeros((0, 0))
    # One correction of first order takes out what splitting left between close components.
    inner = axes.T @ a @ axes
    values = np.diag(inner)
    gap = values[None, :] - values[:, None]
    turn = np.where(np.abs(gap) > 1e-6 * scale, inner / np.where(gap == 0, 1, gap), 0.0)
    np.fill_diagonal(turn, 0.0)
    axes = axes + axes @ turn
    axes = axes @ (1.5 * np.eye(len(axes)) - 0.5 * axes.T @ axes)
    values = np.einsum("ij,ij->j", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


def _packed(rules: GridRules) -> Callable[[pa.Array], pa.Array]:
    """Grid vectors as bytes: the entry width, then all entries less the offset in that width."""

    def pack(vectors: pa.Array) -> pa.Array:
        out: list[bytes | None] = []
        for row in vectors:
            if not row.is_valid or row.values.null_count:
                out.append(None)
                continue
            entries = np.floor(row.values.to_numpy(zero_copy_only=False).astype(float) * rules.scale)
            if not np.all(np.abs(entries) < 2**62):  # also false for values that are not numbers
                out.append(None)
                continue
            most = np.abs(entries).max(initial=0)
            width = next(w for w in (1, 2, 4, 8) if most < 2 ** (8 * w - 1))
            out.append(bytes([width]) + entries.astype(f"<i{width}").tobytes())
        return pa.array(out, pa.binary())

    return pack


def _grid(rows: list[bytes]) -> np.ndarray:
    """Packed vectors of one length as a matrix of integers, without the offset."""
    return np.array([np.frombuffer(r, f"<i{r[0]}", offset=1) for r in rows], np.int64)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """Sum of ``part`` over batches of the packed vectors in ``fit``, added up in a tree of tasks."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for start in range(0, len(rows), 4096):
                found = part(_grid(rows[start : start + 4096]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = fit.select("packed").mapInArrow(of_partition, "total binary").rdd
    return parts.map(lambda r: np.frombuffer(r["total"], kind)).treeReduce(np.add)


def fit_whitening(fit: DataFrame, rules: GridRules = GridRules()) -> Whitening:
    """Learn from a table of distinct ``packed`` grid vectors, all of one length and at least one.

    It is read three times: for the exact sums, the covariance and the check of the result.
    """
    first = _total(fit, lambda x: np.append(x.sum(0), len(x)), np.int64)
    n, sums = int(first[-1]), first[:-1]
    size = len(sums)
    near = sums // n  # whole numbers near the mean: differences from them are exact
    rest = (sums - near * n) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near) - rest
        return (centred.T @ centred).ravel()

    covariance = _total(fit, products).reshape(size, size) / n
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    spread = max(float(np.trace(covariance)), 0.0)
    kept = [i for i in range(min(size, rules.components)) if values[i] > size * 16 * EPS * spread]
    values, axes = values[kept], axes[:, kept]
    error = 0.0
    if kept:
        scaled = axes / np.sqrt(values)

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = ((x - near) - rest) @ scaled
            return np.append(white.sum(0), (white.T @ white).ravel())

        found, k = _total(fit, whitened_products) / n, len(kept)
        means = found[:k]
        error = float(np.abs(found[k:].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())
    return Whitening(n, sums, values, axes, values / spread if spread else values, error)


def whiten(model: Whitening, packed: Column) -> Column:
    """Struct (deviation, whitened) of a packed vector: exact squared deviation from the mean, and its components.

    The deviation is n squared times the squared distance to the mean, NULL from 2**62 on.
    """
    n, sums = model.n, model.sums
    near, scaled = sums // n, model.axes / np.sqrt(model.variances)
    rest = (sums - near * n) / n

    def of_batch(rows: pa.Array) -> pa.Array:
        x = _grid(rows.to_pylist()).reshape(len(rows), len(sums))
        white = ((x - near) - rest) @ scaled
        exact = np.square(n * x - sums).sum(1)
        too_large = ((x - sums / n) ** 2).sum(1) * float(n) ** 2 > 2.0**62
        flat = pa.array(white.ravel(), pa.float64())
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], flat)
        return pa.StructArray.from_arrays([pa.array(exact, mask=too_large), lists], ["deviation", "whitened"])

    return F.arrow_udf(of_batch, "struct<deviation:bigint,whitened:array<double>>")(packed)


def whitened_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", rules: GridRules = GridRules()
) -> DataFrame:
    """One row (id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    Rows whose vector is NULL or empty, or has entries that are NULL, not finite or too large
    for a 64-bit grid, are left out.
    Repeated rows stay repeated but count once in what is learned. Vectors of different
    lengths are whitened apart, each length as a table of its own. Components without
    variance are left out, so equal vectors give no rows; neither does an empty table.
    Other columns are ignored, whatever their names.
    """
    grid = F.arrow_udf(_packed(rules), "binary")(F.col(vector_col))
    rows = vectors.select(F.col(id_col).alias("id"), grid.alias("packed"), F.size(vector_col).alias("size"))
    rows = rows.filter("packed IS NOT NULL AND size > 0")
    fit = rows.select("size", "packed").distinct().checkpoint()
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    out = vectors.sparkSession.createDataFrame([], schema)
    for (size,) in fit.select("size").distinct().orderBy("size").collect():
        model = fit_whitening(fit.filter(F.col("size") == size), rules)
        if not len(model.variances):
            continue
        shares = F.array(*[F.lit(float(s)) for s in model.explained])
        found = rows.filter(F.col("size") == size).select("id", whiten(model, F.col("packed")).alias("w"))
        found = found.select("id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
        out = out.unionByName(
            found.select(
                "id",
                (F.col("at") + 1).alias("component"),
                F.lit(model.n).cast("long").alias("n"),
                "deviation",
                "whitened",
                shares[F.col("at")].alias("explained"),
                F.lit(model.identity_error).alias("identity_error"),
            )
        )
    return out
