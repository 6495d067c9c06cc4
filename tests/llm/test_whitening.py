"""Whitening against a library's eigenvectors.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clicktally.llm.whitening import eigenvalues_below, leading_components, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitened_vectors(spark):
    pick = np.random.default_rng(4)
    plain = (pick.normal(size=(300, 9)) @ pick.normal(size=(9, 9)) / 4).tolist()
    odd = [None, [], [None] + [1.0] * 8, [math.nan] * 9, [math.inf] + [0.0] * 8, [1.0, 2.0]]
    vectors = plain + plain[:50] + [plain[0]] * 40 + odd
    got = whiten(frame(spark, vectors)).collect()
    x = np.floor(np.array(plain + plain[:50] + [plain[0]] * 40) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x)
    by = {(r.vec_id, r.component): r for r in got}
    for k in range(1, 5):
        want = (x - fit.mean(axis=0)) @ vectors[:, -k] / math.sqrt(values[-k])
        have = np.array([by[i, k].whitened for i in range(len(x))])
        assert np.allclose(have * np.sign(have[1] * want[1]), want, atol=1e-9)
        assert by[0, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    n, total = len(fit), fit.sum(axis=0)
    assert all(int(r.deviation) == ((n * x[r.vec_id] - total) ** 2).sum() and r.n == n for r in got)
    assert max(r.identity_error for r in got) < 1e-9


def test_deviation_beyond_64_bits(spark):
    vectors = [[1e9, 0.0], [-1e9, 1.0], [3e9, 5.0]]
    got = {r.vec_id: int(r.deviation) for r in whiten(frame(spark, vectors)).collect()}
    x = [[int(c * 256) for c in v] for v in vectors]
    total = [sum(c) for c in zip(*x, strict=True)]
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, total, strict=True)) for i, v in enumerate(x)}


def test_tables_without_variance(spark):
    assert whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(frame(spark, [None])).count() == 0
    assert {r.component for r in whiten(frame(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()} == {1}


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0, 0.5], [4.0, 4.0 - 1e-12, 3.0, 3.0, 1e-3], [2.0], [3.0, 1.0], [1.0, 1.0, 0.0, 0.0, 0.0]])
def test_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_components(matrix, 4)
    assert np.allclose(found, [v for v in values[:4] if v], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10)
    diagonal, off, _ = tridiagonal(matrix)
    assert eigenvalues_below(diagonal, off, 2.5) == sum(v < 2.5 for v in values)
