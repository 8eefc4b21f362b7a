"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(edges: DataFrame, above_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("lowest")).withColumn("lowest", F.least("u", "lowest"))
    near = edges.join(lowest, "u")
    if above_only:
        near = near.where("v > u")
    return near.select(F.col("v").alias("u"), F.col("lowest").alias("v")).where("u != v")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is its smallest node.

    Large-star and small-star steps alternate: each node links its larger neighbours, then
    its smaller ones, to the smallest node it sees. Both keep components and never add
    edges, and the table ends as one star per component after a number of rounds that grows
    with the logarithm of the longest chain. Edges with a null end are left out.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ends = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    alone = ends.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    stars = ends.where("u != v")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both, above_only=True).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("v"))
        stars = _towards_smallest(large, above_only=False).unionByName(lowest).distinct().checkpoint()
        after = state(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
