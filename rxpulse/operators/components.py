"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.sources.tables import stored


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, of type BIGINT) with the smallest node it is connected to.

    Returns ``node`` and ``component``.  Nodes are hung below smaller ones in
    alternating steps (first all larger neighbours of a node, then all smaller
    ones, go below its smallest), until nothing changes: about the logarithm
    of the longest chain in rounds.  Edges stay in tables; only a count and a
    checksum reach the driver.
    """
    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    for _ in range(rounds):
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        moved = large.join(least.select(F.col("a").alias("u"), F.col("b").alias("m")), F.col("a") == F.col("u"))
        down = stored(moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct(), "edges")
        now = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        before = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
