"""Connected components of an edge table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its
    smallest node. Nodes may be numbers or texts; edges from a node to itself are left out.

    Each round links the neighbours of a node to its smallest one, first the larger
    neighbours and then the smaller ones, until every edge points to the smallest node. A
    round keeps at most one edge per node and edge and is written to the shared folder, so
    neither the graph nor its lineage grows, and long chains take few rounds.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    stars = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        small = (large.join(smallest(large), "a")
                 .select(F.explode(F.array(
                     F.struct(F.col("a"), F.col("low").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        stars = stored(small, "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
