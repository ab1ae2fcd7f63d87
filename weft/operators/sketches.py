"""Approximate counts with stated error bounds.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged
  map-side; they stay small and exact for groups of a few values;
* quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna style
  summaries) with rank error ``1/accuracy``;
* frequent items use ``approx_top_k``, a mergeable frequent-items sketch;
* triangles use wedge sampling (Seshadhri et al., 2013).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.common import materialize, top_k
from weft.operators.triangles import oriented_edges, simple_edges


def approx_distinct(df: DataFrame, col: str, precision: int = 17, name: str = "n") -> DataFrame:
    """Estimated distinct values of ``col``, from a sketch of ``2^precision``
    registers (relative standard error about ``0.83 / 2^(precision / 2)``)."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, precision)).cast("double").alias(name))


def approx_distinct_by(df: DataFrame, key: str, col: str, precision: int = 14, name: str = "n") -> DataFrame:
    """Estimated distinct ``col`` for each ``key``, in one pass over ``df``."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, precision)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float],
                     accuracy: int = 10000, name: str | None = None) -> DataFrame:
    """Values of ``col`` at ``probabilities`` with rank error at most
    ``1/accuracy`` of the row count: ``q, <name>``.  Each value occurs in
    the data."""
    name = name or col
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = df.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias(name))))


def approx_top_items(items: DataFrame, col: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` items with the largest estimated counts: ``position, <col>,
    n``.  The sketch tracks at most ``tracked`` items at a time."""
    found = items.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("top"))
    rows = found.select(F.inline("top")).toDF(col, "n")
    return top_k(rows, k, [F.col("n").desc(), F.col(col).asc()], [col, "n"])


def approx_triangle_count(edges: DataFrame, samples: int = 500_000, seed: int = 17) -> DataFrame:
    """Estimated undirected triangles: ``n``.

    With every edge pointing to its end of higher degree, each triangle has
    exactly one corner with two outgoing edges.  Those pairs of edges (wedges)
    are counted exactly; about ``samples`` of them are drawn evenly, and the
    share that a third edge closes gives the estimate.  If a share ``p`` is
    closed, the relative standard error is ``sqrt((1 - p) / (p * samples))``.
    """
    simple = materialize(simple_edges(edges).select("x", "y", "fwd", "bwd"))
    ends = materialize(oriented_edges(simple).groupBy("u").agg(F.sort_array(F.collect_list("v")).alias("ends"))
                       .withColumn("d", F.size("ends").cast("bigint")).where("d > 1")
                       .withColumn("wedges", F.expr("d * (d - 1) / 2")))
    total = ends.agg(F.sum("wedges")).first()[0] or 0.0

    def drawn(s):
        first = F.pmod(F.xxhash64("u", s, F.lit(seed)), F.col("d"))
        second = F.pmod(first + 1 + F.pmod(F.xxhash64("u", s, F.lit(seed + 1)), F.col("d") - 1), F.col("d"))
        return F.struct(F.get("ends", first.cast("int")).alias("a"), F.get("ends", second.cast("int")).alias("b"))

    chance = F.pmod(F.xxhash64("u", F.lit(seed + 2)), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("wedges") * (samples / max(total, 1.0)) + chance)
    pairs = ends.withColumn("times", times).where("times > 0").select(
        F.explode(F.transform(F.sequence(F.lit(1).cast("bigint"), "times"), drawn)).alias("p"))
    closed = (pairs.select(F.least("p.a", "p.b").alias("x"), F.greatest("p.a", "p.b").alias("y"))
              .join(simple.select("x", "y", F.lit(1).alias("closed")), ["x", "y"], "left"))
    return closed.agg(F.coalesce(F.try_divide(F.lit(float(total)) * F.count("closed"), F.count(F.lit(1))), F.lit(0.0)).alias("n"))
