"""Graph shapes over a directed edge table ``(src, dst)``: transpose,
undirected views, adjacency and two-hop patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.common import DEFAULT_SLICE_ROWS, materialize, maybe_broadcast, salted_join


def non_null(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("dst").isNotNull()).select("src", "dst")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """One reversed pair per row, as a bag; a null target becomes a null source."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every row with a target, duplicates kept.

    Written as ``inline`` over a two-element array so the input is scanned
    once rather than twice as a union would.
    """
    e = non_null(edges)
    return e.select(F.inline(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """The set U of ordered pairs ``(src, dst)`` adjacent in either direction,
    self-follows kept as ``(x, x)``."""
    return symmetrize_edges(edges).distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Every endpoint's neighbour entries in both directions, ascending,
    duplicates kept: ``id, neighbors``."""
    return (symmetrize_edges(edges)
            .groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def adjacency_sets(edges: DataFrame) -> DataFrame:
    """Distinct undirected neighbours, ascending: ``id, neighbors``.  The set
    is built by partial aggregation, which drops duplicates map-side."""
    return (symmetrize_edges(edges)
            .groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_set("dst")).alias("neighbors")))


def adjacency_entries(edges: DataFrame) -> DataFrame:
    """``id, neighbor, count``: every account's undirected neighbours as rows, with
    their number of follow records in either direction, for accounts whose
    neighbour list would not fit one row.  A self-follow counts twice.

    Two accounts are counted together before both directions are written, which
    halves the groups that a task holds.
    """
    turned = F.col("src") > F.col("dst")
    pairs = (non_null(edges).groupBy(F.when(turned, F.col("dst")).otherwise(F.col("src")).alias("a"),
                                     F.when(turned, F.col("src")).otherwise(F.col("dst")).alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))

    def entry(of: str, to: str, n: Column) -> Column:
        return F.struct(F.col(of).alias("id"), F.col(to).alias("neighbor"), n.alias("count"))
    n = F.col("n")
    return pairs.select(F.inline(F.when(F.col("a").eqNullSafe(F.col("b")), F.array(entry("a", "b", 2 * n)))
                                 .otherwise(F.array(entry("a", "b", n), entry("b", "a", n)))))


def common_target_wedge_count(edges: DataFrame) -> DataFrame:
    """``id, wedges``: how many rows :func:`common_target_wedges` lists with each
    middle account, which is the square of its follow records."""
    n = F.count(F.lit(1))
    return non_null(edges).groupBy(F.col("dst").alias("id")).agg((n * n).alias("wedges"))


def common_target_wedges(edges: DataFrame, broadcast: bool = False,
                         slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """All ``a -> b <- c`` as a bag (pairs of rows sharing a target, a row
    paired with itself included): ``a, b, c``.

    The output has ``sum(indegree(b)^2)`` rows.  Popular targets are split
    into slices so one target's square is spread over many tasks; with
    ``broadcast=True`` the right side is broadcast instead when it is small.
    """
    e = non_null(edges)
    left = e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    right = e.select(F.col("dst").alias("b"), F.col("src").alias("c"))
    if broadcast:
        rb = maybe_broadcast(right, True)
        return left.join(rb, "b").select("a", "b", "c")
    return salted_join(left, right, "b", slice_rows).select("a", "b", "c")


def common_neighbor_pairs(edges: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Distinct ordered pairs sharing an undirected neighbour, each account
    paired with itself included: ``a, b``."""
    u = materialize(undirected_pairs(edges))
    left = u.select(F.col("src").alias("m"), F.col("dst").alias("a"))
    right = u.select(F.col("src").alias("m"), F.col("dst").alias("b"))
    return salted_join(left, right, "m", slice_rows).select("a", "b").distinct()


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` following each other, found with one
    aggregation over the pair rather than a self-join."""
    e = non_null(edges).where(F.col("src") != F.col("dst"))
    return (e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.max(F.col("src") < F.col("dst")).alias("fwd"),
                 F.max(F.col("src") > F.col("dst")).alias("bwd"))
            .where("fwd AND bwd").select("a", "b"))


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct ids that are a source or a non-null target: ``id``."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())
