"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``a, b``.

    In every pass each node's neighbours are linked to the smallest of them
    instead, first the larger neighbours and then the smaller ones, until only
    stars are left.  No pass makes more edges than the one before, and the
    number of passes grows with the logarithm of the graph's size.
    """
    def spread(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        linked = pairs.join(least, "a")
        if larger:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b")

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(spread(spread(both, True).distinct(), False).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
