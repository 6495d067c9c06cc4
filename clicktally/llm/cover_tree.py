"""Near-duplicate embeddings by dual traversal of cover trees.

A cover tree holds nested sets of its points, each half as far apart as the
one before, and for every node the distance of its furthest descendant.  Two
trees are compared level by level; a node that stands further from every node
of the other tree than the link distance and both covering distances is dropped
with all points below it, so all links are among the points that remain.

Vectors are dealt into groups of bounded size, and each pair of groups is one
task's work.  It reports link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.components import connected_components
from clicktally.llm.staging import staged

#: Vectors in a group, and points in a tree.
GROUP, TREE = 6_000, 500
RADII = (1.0, 0.5, 0.25, 0.125)


class CoverTree:
    """Levels of unit vectors, by farthest-first traversal."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = np.sqrt(np.maximum(0, 2 - 2 * (points @ points.T)))
        order, gaps = [0], [4.0]
        nearest = apart[0].copy()
        while (gap := nearest[furthest := nearest.argmax()]) > RADII[-1]:
            order.append(int(furthest))
            gaps.append(gap)
            np.minimum(nearest, apart[furthest], out=nearest)
            nearest[furthest] = 0
        order, gaps = np.array(order), np.array(gaps)
        self.levels = []  # nodes, their parents in the level above, their covering distances
        above = order[:1]
        for radius in RADII:
            nodes = order[: np.count_nonzero(gaps > radius)]
            # The nodes of the level above come first and are their own parents.
            added = apart[np.ix_(nodes[len(above) :], above)].argmin(axis=1)
            self.levels.append([nodes, np.concatenate([np.arange(len(above)), added]), None])
            above = nodes
        self.leaf_parent = owner = apart[:, above].argmin(axis=1)
        for level in reversed(self.levels):
            nodes, parents, _ = level
            level[2] = np.zeros(len(nodes))
            np.maximum.at(level[2], owner, apart[np.arange(len(points)), nodes[owner]] + 1e-7)
            owner = parents[owner]


def linked_points(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b`` and the matrix of links between them."""
    reach = math.sqrt(2 - 2 * cosine) + 1e-7
    # Nodes are ruled out in single precision, whose products are off by less
    # than this; what counts as a link is decided in double precision.
    slack = 2e-6 * (a.points.shape[1] + 5)
    alive_a = alive_b = np.ones(1, bool)
    for (nodes_a, parents_a, cover_a), (nodes_b, parents_b, cover_b) in zip(a.levels, b.levels, strict=True):
        rows, columns = np.flatnonzero(alive_a[parents_a]), np.flatnonzero(alive_b[parents_b])
        # Unit vectors x and y are within p + q when x.y + (p + q)^2 / 2 >= 1;
        # three more columns make the square part of the product.
        p, q = reach + cover_a[rows], cover_b[columns]
        x = np.column_stack([a.points[nodes_a[rows]], p * p / 2, p, np.ones(len(p))]).astype(np.float32)
        y = np.column_stack([b.points[nodes_b[columns]], np.ones(len(q)), q, q * q / 2]).astype(np.float32)
        near = x @ y.T >= 1 - slack
        alive_a, alive_b = np.zeros(len(nodes_a), bool), np.zeros(len(nodes_b), bool)
        alive_a[rows], alive_b[columns] = near.any(axis=1), near.any(axis=0)
        if not alive_a.any():
            return np.zeros(0, int), np.zeros(0, int), np.zeros((0, 0), bool)
    rows, columns = np.flatnonzero(alive_a[a.leaf_parent]), np.flatnonzero(alive_b[b.leaf_parent])
    return rows, columns, a.points[rows] @ b.points[columns].T >= cosine


def _trees(ids: np.ndarray, points: np.ndarray) -> list[tuple[np.ndarray, CoverTree]]:
    """Trees over neighbouring points."""
    if not len(ids):
        return []
    pivots = points[:: max(1, len(points) // 32)]
    order = np.lexsort((ids, (points @ pivots.T).argmax(axis=1)))
    return [(ids[part], CoverTree(points[part])) for part in np.split(order, range(TREE, len(order), TREE))]


def _compare(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy()
        points = np.stack(rows["unit"].to_numpy())
        first = (rows["part"] == key[0]).to_numpy()
        left = _trees(ids[first], points[first])
        right = left if key[0] == key[1] else _trees(ids[~first], points[~first])
        found = []
        for i, (ids_a, a) in enumerate(left):
            for ids_b, b in right[i:] if left is right else right:
                at, to, links = linked_points(a, b, cosine)
                if a is b:
                    links &= ids_a[at][:, None] != ids_b[to][None, :]
                if not links.any():
                    continue
                # The smallest id each vector reaches within this pair of trees.
                low_a, low_b = ids_a[at].copy(), ids_b[to].copy()
                top = np.iinfo(np.int64).max
                while True:
                    new_a = np.minimum(low_a, np.where(links, low_b[None, :], top).min(axis=1))
                    new_b = np.minimum(low_b, np.where(links, new_a[:, None], top).min(axis=0))
                    if (new_a == low_a).all() and (new_b == low_b).all():
                        break
                    low_a, low_b = new_a, new_b
                found.append((ids_a[at], links.sum(axis=1), low_a))
                if a is not b:
                    found.append((ids_b[to], links.sum(axis=0), low_b))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        out = pd.DataFrame(dict(zip(("vec_id", "n_links", "lowest"), columns, strict=True)), dtype="int64")
        return out[out["n_links"] > 0].groupby(["vec_id", "lowest"], as_index=False)["n_links"].sum()

    return run


def _divided(vector: str, merge: Callable, divisor: Callable) -> Column:
    """The ``vector`` divided by a number that ``merge`` gathers from its components.

    Spark evaluates whatever stands in a lambda once per component, so the
    number is gathered first and only its value gets there.
    """
    divide = lambda gathered: F.transform(vector, lambda x: x / divisor(gathered))
    return F.aggregate(vector, F.lit(0.0), merge, divide)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """Every usable vector ``v`` at length 1: ``vec_id``, ``dimension``, ``unit``."""
    largest = F.array_max(F.transform("v", F.abs))
    usable = F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (largest > 0)
    scaled = rows.where(usable).dropDuplicates(["vec_id"]).withColumn(
        "v", _divided("v", lambda most, x: F.greatest(most, F.abs(x)), lambda most: most)
    )
    unit = _divided("v", lambda total, x: total + x * x, F.sqrt)
    return scaled.select("vec_id", F.size("v").alias("dimension"), unit.alias("unit"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors with at least this ``cosine``, in double precision.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable, itself
    included) and ``kept`` (whether it is that vector).  Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without a
    vec_id, link with nothing; so do vectors of different length.  Repeated
    rows share one result; other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
    units = staged(unit_vectors(rows), "unit-vectors")
    parts = -(-units.count() // GROUP) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    dealt = units.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = staged(
        dealt.groupBy(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "dimension")
        .applyInPandas(_compare(cosine), "vec_id bigint, lowest bigint, n_links bigint"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("id")).agg(F.sum("n_links").alias("links"))
    result = rows.select("vec_id").join(counts.join(groups, "id", "left"), F.col("vec_id") == F.col("id"), "left")
    return result.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
