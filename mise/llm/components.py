"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import written


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them, one star per node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    linked = edges.join(least, "a")
    if larger_only:
        linked = linked.where("b > a")
    stars = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        stars = stars.union(least.select("a", F.col("least").alias("b")))
    return stars.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    The component is its smallest node. Rounds of two steps shrink the graph
    to stars (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): first every larger neighbour is linked to the smallest one, then
    every smaller neighbour. The edge count never grows, each round is one
    written table, and the number of rounds grows with the logarithm of the
    longest path. Self links, repeated edges and an empty table are fine.
    """
    edges = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both, larger_only=True)
        edges = written(_hook(large, larger_only=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
