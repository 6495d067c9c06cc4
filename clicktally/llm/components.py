"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's neighbours under its smallest neighbour, with
one aggregation and one join, so no neighbour list is ever gathered in a task
and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node under its smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.where("v > u")
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(smallest, "a")
        .select(F.inline(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))))
        .where("a <> m")
        .select("a", F.col("m").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node: ``(id, component)``.

    ``edges`` holds two node columns ``a`` and ``b``; order, repeats and
    self-links don't matter, and links with a null end are ignored.
    ``component`` is the smallest id that the node reaches.
    """
    edges = staged(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = staged(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
