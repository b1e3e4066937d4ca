"""Connected components of an edge table, in a number of rounds that grows with the logarithm
of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.plans.materialize import discard, keep


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest id the node can see."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(low, "u")
                .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours on the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(low, "a").filter(F.col("b") > F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of the undirected graph with an edge per row: (node, component), where
    ``component`` is the smallest node id reachable from ``node``.

    Two alternating steps turn every component into a star around its smallest id; a chain of
    n nodes needs about log(n) rounds. Each round's edges are written to the shared checkpoint
    folder and the previous round's are removed. Edges with a null end and loops are ignored;
    nodes without an edge do not appear.
    """
    now = keep(edges.filter(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark, old = seen, now
        now = keep(_small_star(_large_star(old)))
        discard(old)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
