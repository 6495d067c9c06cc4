"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of the distinct vectors is summed up where the vectors are; only
one matrix, as wide as a vector is long, reaches the driver.  There Householder
reflections bring it to three diagonals, bisection with Sturm counts finds the
leading eigenvalues, and inverse iteration their vectors, those of close
eigenvalues being kept at right angles.  The few components then go to every
task, which projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.staging import staged

#: Vectors that a task turns into one matrix at a time.
_CHUNK = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, vectors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        vectors.append(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), vectors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues are less than ``x``: the negative pivots of the
    matrix with ``x`` taken from its diagonal."""
    tiny = np.finfo(float).tiny * max(1.0, np.square(off).max(initial=0.0))
    count, pivot = 0, 1.0
    for d, e in zip(diagonal, np.append(0.0, off), strict=True):
        pivot = d - x - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> list[float]:
    """The ``count`` largest eigenvalues, falling, each by bisection."""
    around = np.append(0.0, np.abs(off)) + np.append(np.abs(off), 0.0)
    lowest, highest = float((diagonal - around).min()), float((diagonal + around).max())
    found = []
    for i in range(1, count + 1):
        low, high = lowest, np.nextafter(found[-1] if found else highest, np.inf)
        while low < (middle := (low + high) / 2) < high:
            if len(diagonal) - eigenvalues_below(diagonal, off, middle) >= i:
                low = middle
            else:
                high = middle
        found.append(float(low))
    return found


def _solver(diagonal: np.ndarray, off: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solve for a matrix of three diagonals, exchanging rows for large pivots."""
    n = len(diagonal)
    rows = np.zeros((n, 3))
    rows[:, 0] = diagonal
    rows[:-1, 1] = off
    below, swaps, factors = off, np.zeros(n, bool), np.zeros(n)
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) or 1.0
    for i in range(n - 1):
        following = np.array([below[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(following[0]) > abs(rows[i, 0]):
            swaps[i] = True
            rows[i], following = following, rows[i].copy()
        rows[i, 0] = rows[i, 0] or tiny
        factors[i] = following[0] / rows[i, 0]
        rows[i + 1] = [*(following[1:] - factors[i] * rows[i, 1:]), 0.0]
    if abs(rows[-1, 0]) < tiny:
        rows[-1, 0] = tiny

    def solve(b: np.ndarray) -> np.ndarray:
        x = np.append(b, [0.0, 0.0])
        for i in range(n - 1):
            if swaps[i]:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factors[i] * x[i]
        for i in range(n - 1, -1, -1):
            x[i] = (x[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
        return x[:n]

    return solve


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and a row with the unit
    eigenvector of each.  Eigenvalues that rounding can't tell from 0 are left
    out, so there may be fewer than ``count``."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    scale = values[0] if values else 0.0
    values = [v for v in values if v > len(diagonal) * np.finfo(float).eps * scale]
    vectors: list[np.ndarray] = []
    start = np.random.default_rng(1)
    for i, value in enumerate(values):
        solve = _solver(diagonal - value, off)
        close = [w for v, w in zip(values[:i], vectors, strict=True) if v - value <= 1e-3 * scale]
        x = start.normal(size=len(diagonal))
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            for _ in range(2):
                for other in close:
                    x = x - (x @ other) * other
        vectors.append(x / np.linalg.norm(x))
    for x in vectors:
        for k in range(len(reflections) - 1, -1, -1):
            x[k + 1 :] -= 2 * (reflections[k] @ x[k + 1 :]) * reflections[k]
    return np.array(values), np.array(vectors).reshape(len(values), len(diagonal))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            part = batch.slice(at, _CHUNK)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sum_products(size: int, scale: np.ndarray, shift: np.ndarray):
    """Sums of ``y`` and of its products with itself, ``y`` being the centred
    vector times ``scale``; row ``size`` of the result holds the plain sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((scale.shape[1] + 1, scale.shape[1]))
        for _, x in _matrices(batches, size):
            y = (x - shift) @ scale
            total[:-1] += y.T @ y
            total[-1] += y.sum(axis=0)
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel())], ["i", "j", "total"]
        )

    return run


def _covariance(distinct: DataFrame, n: int, shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Covariance over all distinct vectors, each centred before multiplying."""
    width = scale.shape[1]
    sums = np.zeros((width + 1, width))
    summed = distinct.mapInArrow(_sum_products(len(shift), scale, shift), "i bigint, j bigint, total double")
    for i, j, total in summed.groupBy("i", "j").agg(F.sum("total")).collect():
        sums[i, j] = total
    return sums[:-1] / n - np.outer(sums[-1], sums[-1]) / n**2


def _project(n: int, sums: list[int], largest: int, values: np.ndarray, components: np.ndarray, share: np.ndarray, error: float):
    mean = np.array([s / n for s in sums])
    scale = components.T / np.sqrt(values)
    # Whole numbers of 64 bits hold the deviation unless there are very many vectors.
    kind = np.int64 if len(sums) * (2 * n * largest) ** 2 < 2**63 else object
    totals = np.array(sums, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, x in _matrices(batches, len(sums)):
            apart = x.astype(kind) * n - totals
            deviation = (apart * apart).sum(axis=1)
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k)))),
                 pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                 pa.array(np.full(rows * k, n)),
                 pa.array([str(d) for d in np.repeat(deviation, k)], pa.string()),
                 pa.array(((x - mean) @ scale).ravel()),
                 pa.array(np.tile(share, rows)),
                 pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Project all vectors on their leading components, each of variance 1.

    Entries are first rounded down to whole ``steps`` of 1.  Mean, covariance
    and components come from the distinct vectors, each taken once.  One row
    per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the exact sum of
    squares of n times the vector less the sum of all), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity at most).

    Vectors that are null, empty, or hold null or non-finite entries are left
    out, as are those whose length isn't the most common one (of equally common
    ones, the longest).  Components without variance have no rows, so a table
    of equal vectors, like an empty one, gives an empty result.  Repeated rows
    give repeated results, a null vec_id is like any other, and other columns
    are ignored.
    """
    result = "vec_id bigint, component int, n bigint, deviation string, whitened double, explained double, identity_error double"
    entries = F.col("embedding").cast("array<double>")
    whole = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("v") > 0)
    rows = (
        embeddings.select(F.col("vec_id").cast("bigint"), entries.alias("v"))
        .where(whole)
        .select("vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))
    )
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.array_max(F.transform("x", F.abs))).alias("largest")
    )
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    exact = lambda frame: frame.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
    if common is None:
        return exact(embeddings.sparkSession.createDataFrame([], result))
    size, n = common["size"], common["n"]
    rows, distinct = (frame.where(F.size("x") == size) for frame in (rows, distinct))
    by_place = distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast("decimal(38,0)")))
    sums = [int(total) for _, total in sorted(by_place.collect())]
    mean = np.array([s / n for s in sums])
    covariance = _covariance(distinct, n, mean, np.eye(size))
    values, vectors = leading_components(covariance, components)
    if not len(values):
        return exact(embeddings.sparkSession.createDataFrame([], result))
    whitened = _covariance(distinct, n, mean, vectors.T / np.sqrt(values))
    error = float(np.abs(whitened - np.eye(len(values))).max())
    share = values / np.trace(covariance)
    return exact(rows.mapInArrow(_project(n, sums, common["largest"], values, vectors, share, error), result))
