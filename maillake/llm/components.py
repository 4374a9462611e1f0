"""Connected components of a graph given as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize


def _point_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its least neighbour."""
    near = edges if not upward else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = near.join(least, "a")
    if upward:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    return linked.filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
        least.select("a", F.col("root").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; an edge of a node to itself says nothing. Each
    step shortens all paths at once, so the number of steps follows the logarithm of the longest
    path. Every step is stored in the checkpoint folder.
    """
    stars = materialize(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = materialize(_point_to_least(_point_to_least(stars, True), False), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
