"""Whitening against exact integer sums and numpy's eigenvectors."""

from __future__ import annotations

import math

import numpy as np

from tallyline.llm import whitening


def expected(vectors, count=16):
    """n, deviations, eigenvalues, whitened values up to their sign, all variance."""
    x = [[math.floor(64 * float(np.float64(c))) + 1_000_000 for c in v] for v in vectors]
    fit = sorted(set(map(tuple, x)))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for v in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(count, int((values > 1e-12 * values[0]).sum()))
    rows = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for v in x])
    return n, [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in x], values[:kept], rows @ directions[:, :kept] / np.sqrt(values[:kept]), values.sum()


def check(spark, vectors, odd=(), count=16):
    table = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    docs = spark.createDataFrame(table, "vec_id long, embedding array<double>, n int").repartition(3)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(docs, count).collect()}
    n, deviation, values, white, total = expected(vectors, count)
    assert set(got) == {(i, k + 1) for i in range(len(vectors)) for k in range(len(values))}
    for k, value in enumerate(values):
        mine = np.array([got[i, k + 1].whitened for i in range(len(vectors))])
        assert min(np.abs(mine - white[:, k]).max(), np.abs(mine + white[:, k]).max()) < 1e-6
        for i in range(len(vectors)):
            row = got[i, k + 1]
            assert (row.n, row.deviation) == (n, deviation[i])
            assert math.isclose(row.explained, value / total, rel_tol=1e-9) and row.identity_error < 1e-9


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 24)) @ rng.normal(size=(24, 24)) + 3
    odd = [None, [], [1.0, None] + [0.0] * 22, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1e300] * 24]
    check(spark, np.concatenate([vectors, vectors[:50], vectors[:1].repeat(200, 0)]), odd)


def test_fewer_dimensions_than_components_and_large_entries(spark):
    rng = np.random.default_rng(3)
    flat = np.round(rng.normal(size=(100, 2)) * 100) @ np.array([[1, 0, 2, 1], [0, 1, 1, -1]])
    check(spark, flat)
    check(spark, np.round(rng.normal(size=(60, 3)) * 2**32))


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for table in ([], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        assert whitening.whiten(spark.createDataFrame(table, schema)).count() == 0


def test_components_keep_small_eigenvalues_exact():
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    scale = 10.0 ** -(np.arange(8) / 2)
    matrix = (np.diag(scale) @ (turn @ turn.T + 0.1 * np.ones((8, 8))) @ np.diag(scale))
    values, directions = whitening.jacobi(whitening.pivoted_cholesky(matrix))
    assert np.allclose(directions * values @ directions.T, matrix, rtol=1e-12, atol=0)
