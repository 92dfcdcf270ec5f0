"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) of every node that edges ``a, b`` (long) name.

    Alternating star contraction: each pass hangs the neighbours of every node below
    the smallest of them, until the edges are stars. The passes are joins and partial
    aggregates over the edge table, so a node with very many neighbours is no task of
    its own, and their number grows with the logarithm of the graph's size. Each pass
    is stored, so a lost executor repeats one pass. Nulls and loops are ignored.
    """
    stars = edges.where("a <> b").select("a", "b").distinct()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "stars")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    heads = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
