"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); a component is named by its smallest node.

    Each pass hangs every node's neighbours below the smallest one, first the larger neighbours,
    then the smaller ones, until all edges lead from a node to its component's smallest; the number of
    passes grows with the logarithm of the longest path. Only edges are moved, never a node's
    neighbour list, and each pass is written to the shared folder.
    """
    current = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct(), "edges")
    while not _are_stars(current):
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        current = materialise(hung.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                              .union(least.select("a", "least")).distinct(), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge down or only edges from above."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()
