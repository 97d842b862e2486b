"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) as (node, root): each node's smallest connected node.

    Every round hangs the larger neighbours of each node, and then the smaller
    ones, below the smallest. Edges never grow in number, and the depth of the
    trees halves at least, so few rounds are needed. Roots themselves have no row.
    """
    def hang(neighbours: DataFrame, towards_larger: bool) -> DataFrame:
        """Link each neighbour b of a to the smallest one, which may be a itself."""
        neighbours = materialize(neighbours, "edges")
        least = materialize(neighbours.groupBy("a").agg(
            F.least(F.min("b"), F.col("a")).alias("root")), "smallest")
        linked = neighbours.join(least, "a")
        moved = linked.where("b > a") if towards_larger else linked
        pairs = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not towards_larger:
            pairs = pairs.unionByName(least.select("a", F.col("root").alias("b")))
        return pairs.where("a > b").distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    down = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct(), "edges")
    before = None
    while (now := state(down)) != before:
        before = now
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = materialize(hang(hang(both, True), False), "edges")
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
