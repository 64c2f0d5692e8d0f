"""Whitened vectors against plain numpy on small tables."""

import numpy as np
import pytest

from fareweather.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, size string, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA)


def _expected(vectors, k=16):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(k, int((values > 1e-9).sum()))
    white = (x - sums / n) @ axes[:, :k] / np.sqrt(values[:k])
    return n, ((n * x - sums) ** 2).sum(1), white, values[:k] / values.sum()


@pytest.mark.parametrize("size", [3, 24])
def test_components_equal_those_of_a_dense_solver(spark, size):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((200, size)) * np.linspace(1, 3, size) + 5).tolist()
    vectors += vectors[:30]  # copies do not count twice in what is learned
    rows = whitening.whitened_vectors(_table(spark, vectors)).toPandas()
    n, deviation, white, explained = _expected(vectors)
    got = rows.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert got.shape == white.shape and set(rows["n"]) == {n}
    signs = np.sign((got * white).sum(0))
    assert np.abs(got * signs - white).max() < 1e-9
    assert (rows.groupby("id")["deviation"].first().to_numpy() == deviation.astype(np.int64)).all()
    assert np.allclose(rows.groupby("component")["explained"].first(), explained, rtol=1e-9)
    assert rows["identity_error"].max() < 1e-9


def test_split_of_close_and_repeated_components():
    rng = np.random.default_rng(5)
    for values in ([3.0, 2.0, 1.0], [2.0] * 6, [1e9, 1.0, 1.0, 1e-3, 0.0], [1 + 1e-9, 1.0, 5.0], [0.0, 0.0], [4.0]):
        q, _ = np.linalg.qr(rng.standard_normal((len(values),) * 2))
        a = q * values @ q.T
        found, axes = whitening.eigenvectors((a + a.T) / 2)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
        assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
        assert np.abs(a @ axes - axes * found).max() <= 1e-13 * max(values)


def test_odd_vectors(spark):
    good = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 1.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]]
    other_length = [[1.0, 2.0, 3.0], [3.0, 2.0, 1.0]]
    rows = whitening.whitened_vectors(_table(spark, good + odd + other_length)).toPandas()
    assert sorted(rows["id"]) == [0, 0, 1, 1, 2, 2, 3, 3, 9, 10]
    assert set(rows[rows["id"] < 4]["n"]) == {3} and set(rows[rows["id"] > 4]["n"]) == {2}


def test_tables_without_variance_or_rows(spark):
    assert whitening.whitened_vectors(_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_vectors(_table(spark, [])).count() == 0
