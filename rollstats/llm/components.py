"""Connected components of a link table, by alternating star contraction.

Every round links each node's larger neighbours to its smallest neighbour, and
then its smaller ones. The number of links never grows, chains of any length
shrink to stars in about log(length) rounds, and all links stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstats.llm.store import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, component.

    ``edges`` has comparable, non-null columns a and b; self links and repeated
    links change nothing. Nodes that are their own component's smallest are left out.
    """
    current = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        current = stored(_small_star(_large_star(current)), "links")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
