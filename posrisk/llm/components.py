"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrisk.llm.tables import Scratch


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) for every node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of any orderable type; direction,
    repeats, loops and null ends do not matter.  Each round links all neighbours
    of a node to the smallest of them, first the larger ones, then the smaller
    ones, until nothing changes.  The number of rounds grows with the logarithm
    of the longest path, and no node's neighbours are ever gathered in one place:
    the minimum is a partial aggregate, and the join back on it can be split.
    """

    def oriented(frame: DataFrame) -> DataFrame:
        return frame.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def relink(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        joined = both.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = scratch.write(oriented(edges))
    before = state(current)
    while before[0]:
        larger = relink(current, True).distinct()
        following = scratch.write(oriented(relink(larger, False)))
        after = state(following)
        scratch.drop(current)
        current = following
        if after == before:
            break
        before = after
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
