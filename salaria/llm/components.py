"""Connected components of an undirected graph too large for one machine.

Alternating large-star and small-star steps re-link every node to the smallest
node it can see until each component is a star around its smallest node.  Both steps
are aggregations and joins on edges, so a node with many neighbours is never
gathered in one place.  The smallest neighbours are stored before they are joined,
because Spark splits a node's many edges only between two plain shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")).checkpoint()
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them; here ``a > b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    moved = edges.join(least, "a").where("b > m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; links with a null end
    are ignored.  Each round is written to the shared checkpoint folder.
    """
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"),
                         (F.col(first).isNotNull() & F.col(second).isNotNull()).alias("ok"))
    stars = edges.where("ok and a != b").select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        stars = _small_star(_large_star(stars)).checkpoint()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
