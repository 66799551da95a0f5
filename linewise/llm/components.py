"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has the columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node hands its smallest neighbour to its larger neighbours,
    then to its smaller ones. The number of rounds grows with the logarithm of
    the graph, and each round's edges are stored, so a lost executor costs one
    round at most.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = materialize(_to_smaller(_to_larger(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, tied to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
