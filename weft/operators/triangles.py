"""Triangle patterns of a follow graph.

All patterns are derived from one enumeration of the simple undirected
graph's triangles.  Each edge is oriented from the endpoint with the lower
``(degree, id)`` to the higher one; every node then has at most
``sqrt(2m)`` out-neighbours, so the work is bounded by ``O(m^1.5)`` even
around accounts with millions of followers (Suri and Vassilvitskii, 2011).
A triangle ``u < v < w`` (in that order) is found exactly once, at its
oriented edge ``u -> v``, as a common out-neighbour ``w`` of ``u`` and ``v``.

Triangles are found from lists of ids alone.  The direction-sensitive patterns
then join the follow directions of the three edges to the triangles as plain
columns.  Patterns
that let ids coincide (through self-follows) add those cases from the loop
table separately; they are linear in the degrees of looped nodes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.common import DEFAULT_BROADCAST_ROWS, fits, materialize
from weft.operators.graph import non_null

STRATEGIES = ("auto", "shuffle", "broadcast")


def directed_multiplicity(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs with their row counts: ``src, dst, m``."""
    return non_null(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple edges ``x < y`` with ``fwd`` = rows ``x -> y`` and
    ``bwd`` = rows ``y -> x``; self-follows dropped."""
    e = non_null(edges).where(F.col("src") != F.col("dst"))
    return (e.groupBy(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
            .agg(F.sum(F.when(F.col("src") < F.col("dst"), 1).otherwise(0)).cast("bigint").alias("fwd"),
                 F.sum(F.when(F.col("src") > F.col("dst"), 1).otherwise(0)).cast("bigint").alias("bwd")))


def loops(edges: DataFrame) -> DataFrame:
    """Self-following ids with their number of self-follow rows: ``id, m``."""
    return (non_null(edges).where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("m")))


def simple_degrees(simple: DataFrame) -> DataFrame:
    """Distinct neighbours other than itself per node: ``id, degree``."""
    return (simple.select(F.explode(F.array("x", "y")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def oriented_edges(simple: DataFrame) -> DataFrame:
    """Edges oriented from lower to higher ``(degree, id)``: ``u, v, f, b``
    with ``f`` = rows ``u -> v`` and ``b`` = rows ``v -> u``."""
    deg = simple_degrees(simple)
    dx = deg.select(F.col("id").alias("x"), F.col("degree").alias("dx"))
    dy = deg.select(F.col("id").alias("y"), F.col("degree").alias("dy"))
    j = simple.join(dx, "x").join(dy, "y")
    x_first = (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    return j.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("u"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("v"),
        F.when(x_first, F.col("fwd")).otherwise(F.col("bwd")).alias("f"),
        F.when(x_first, F.col("bwd")).otherwise(F.col("fwd")).alias("b"))


def _out_neighbors(oriented: DataFrame) -> DataFrame:
    """The ids of each node's out-neighbours."""
    return oriented.groupBy("u").agg(F.collect_list("v").alias("out"))


def _side(neighbors: DataFrame, entries: DataFrame, strategy: str, max_entries: int) -> DataFrame:
    """Broadcast the neighbour lists only when asked and when their total
    number of entries (one per oriented edge) is proven small."""
    if strategy == "broadcast" and fits(entries, max_entries):
        return F.broadcast(neighbors)
    return neighbors


def _check(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")


class Prepared:
    """The simple undirected edges and their orientation, each written once
    so the branches of a pattern read them instead of re-aggregating the
    edge table."""

    def __init__(self, edges: DataFrame):
        self.simple = materialize(simple_edges(edges))
        self.oriented = materialize(oriented_edges(self.simple))


def _with_common(prep: Prepared, strategy: str, max_rows: int) -> DataFrame:
    """Oriented edges with the common out-neighbours of their ends: ``u, v, f,
    b, common``.  Only ids travel in the lists, at most ``sqrt(2m)`` in one."""
    edges = prep.oriented
    out = _side(_out_neighbors(edges), edges, strategy, max_rows)
    of_u = out.select("u", F.col("out").alias("out_u"))
    of_v = out.select(F.col("u").alias("v"), F.col("out").alias("out_v"))
    return (edges.join(of_v, "v").join(of_u, "u")
            .select("u", "v", "f", "b", F.array_intersect("out_u", "out_v").alias("common")))


def triangle_count(edges: DataFrame, strategy: str = "auto",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Undirected triangles on three distinct ids, each once: one row ``n``.

    ``strategy='broadcast'`` broadcasts the out-neighbour lists when they hold
    at most ``max_broadcast_rows`` entries in all (else it shuffles);
    ``'shuffle'`` and ``'auto'`` leave the joins to the planner.
    """
    _check(strategy)
    found = _with_common(Prepared(edges), strategy, max_broadcast_rows)
    return found.agg(F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("n"))


def triangles(edges: DataFrame, strategy: str = "auto",
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, prep: Prepared | None = None) -> DataFrame:
    """Every undirected triangle once: ``u, v, w``."""
    _check(strategy)
    found = _with_common(prep or Prepared(edges), strategy, max_broadcast_rows)
    return found.select("u", "v", F.explode("common").alias("w"))


def directed_triangles(edges: DataFrame, strategy: str = "auto",
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every undirected triangle once as ``u, v, w`` with the directed
    multiplicities of its edges: ``uv``/``vu``, ``uw``/``wu``, ``vw``/``wv`` (rows in
    that direction).  The edge a triangle was found at brings its own; the
    other two are joined."""
    _check(strategy)
    prep = Prepared(edges)
    found = (_with_common(prep, strategy, max_broadcast_rows)
             .select("u", "v", F.col("f").alias("uv"), F.col("b").alias("vu"), F.explode("common").alias("w")))
    for p, q in (("u", "w"), ("v", "w")):
        edge = prep.oriented.select(F.col("u").alias(p), F.col("v").alias(q),
                                    F.col("f").alias(p + q), F.col("b").alias(q + p))
        found = found.join(edge, [p, q])
    return found.select("u", "v", "w", "uv", "vu", "uw", "wu", "vw", "wv")


def _mult(p: str, q: str) -> Column:
    """Directed multiplicity ``p -> q`` between two triangle corners."""
    return F.col(p + q)


def _permutations(columns: tuple[str, str, str] = ("u", "v", "w")) -> list[tuple[str, str, str]]:
    return list(itertools.permutations(columns))


def node_triangle_count(edges: DataFrame, strategy: str = "auto", prep: Prepared | None = None) -> DataFrame:
    """Triangles through every endpoint, 0 if none: ``id, triangles``."""
    from weft.operators.graph import endpoints
    prep = prep or Prepared(edges)
    per_node = (triangles(edges, strategy, prep=prep).select(F.explode(F.array("u", "v", "w")).alias("id"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (endpoints(edges).join(per_node, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def clustering_coefficient(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Local clustering coefficient: ``id, degree, triangles, coefficient``
    (null coefficient below degree 2)."""
    prep = Prepared(edges)
    deg = simple_degrees(prep.simple)
    t = node_triangle_count(edges, strategy, prep)
    d = F.coalesce(F.col("degree"), F.lit(0)).cast("bigint")
    return (t.join(deg, "id", "left")
            .select("id", d.alias("degree"), "triangles",
                    F.when(d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - 1)))
                    .cast("double").alias("coefficient")))


def edge_common_neighbors(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Ids adjacent to both ends of every simple edge ``a < b``:
    ``a, b, common``.  ``common`` is the number of triangles on the edge."""
    prep = Prepared(edges)
    t = triangles(edges, strategy, prep=prep)
    on_edges = (t.select(F.explode(F.array(
        F.struct(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")),
        F.struct(F.least("u", "w").alias("a"), F.greatest("u", "w").alias("b")),
        F.struct(F.least("v", "w").alias("a"), F.greatest("v", "w").alias("b")))).alias("e"))
        .groupBy(F.col("e.a").alias("a"), F.col("e.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("common")))
    simple = prep.simple.select(F.col("x").alias("a"), F.col("y").alias("b"))
    return (simple.join(on_edges, ["a", "b"], "left")
            .select("a", "b", F.coalesce("common", F.lit(0)).cast("bigint").alias("common")))


def triangle_edges(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Distinct adjacent ordered pairs ``(a, b)`` of U with a common
    neighbour ``m`` (``(m, a)`` and ``(m, b)`` in U).

    For ``a != b`` that is an edge on a triangle, or an edge with a
    self-following end (which is its own neighbour); ``(a, a)`` qualifies for
    every self-following ``a``.
    """
    prep = Prepared(edges)
    t = triangles(edges, strategy, prep=prep)
    in_tri = t.select(F.explode(F.array(
        F.struct(F.col("u").alias("a"), F.col("v").alias("b")),
        F.struct(F.col("v").alias("a"), F.col("u").alias("b")),
        F.struct(F.col("u").alias("a"), F.col("w").alias("b")),
        F.struct(F.col("w").alias("a"), F.col("u").alias("b")),
        F.struct(F.col("v").alias("a"), F.col("w").alias("b")),
        F.struct(F.col("w").alias("a"), F.col("v").alias("b")))).alias("e")).select("e.a", "e.b")
    lp = loops(edges).select("id")
    simple = prep.simple
    looped_x = simple.join(lp.withColumnRenamed("id", "x"), "x", "left_semi")
    looped_y = simple.join(lp.withColumnRenamed("id", "y"), "y", "left_semi")
    looped_edges = looped_x.unionByName(looped_y).select(F.inline(F.array(
        F.struct(F.col("x").alias("a"), F.col("y").alias("b")),
        F.struct(F.col("y").alias("a"), F.col("x").alias("b")))))
    self_pairs = lp.select(F.col("id").alias("a"), F.col("id").alias("b"))
    return in_tri.unionByName(looped_edges).unionByName(self_pairs).distinct()


def ordered_triangle_triples(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Distinct ``(a, b, c)`` with ``(a, b), (a, c), (b, c)`` in U and
    ``c != b``: the six orderings of every triangle, plus ``(a, a, c)`` and
    ``(a, c, a)`` for each self-following ``a`` and neighbour ``c != a``."""
    prep = Prepared(edges)
    t = triangles(edges, strategy, prep=prep)
    perms = t.select(F.inline(F.array(*[
        F.struct(F.col(p).alias("a"), F.col(q).alias("b"), F.col(r).alias("c"))
        for p, q, r in _permutations()])))
    lp = loops(edges).select("id")
    simple = prep.simple
    nbrs = simple.select(F.inline(F.array(
        F.struct(F.col("x").alias("id"), F.col("y").alias("c")),
        F.struct(F.col("y").alias("id"), F.col("x").alias("c")))))
    looped = nbrs.join(lp, "id", "left_semi").select(F.inline(F.array(
        F.struct(F.col("id").alias("a"), F.col("id").alias("b"), F.col("c").alias("c")),
        F.struct(F.col("id").alias("a"), F.col("c").alias("b"), F.col("id").alias("c")))))
    return perms.unionByName(looped)


def transitive_triads(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Distinct ``(a, b, c)`` with ``a -> b``, ``c -> b`` and ``a -> c`` among
    the distinct directed pairs, self-follows kept (ids may coincide)."""
    t = directed_triangles(edges, strategy)
    structs = [F.when((_mult(a, b) > 0) & (_mult(c, b) > 0) & (_mult(a, c) > 0),
                      F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c")))
               for a, b, c in _permutations()]
    distinct_part = (t.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("t"))
                     .select("t.a", "t.b", "t.c"))
    s = materialize(non_null(edges).select("src", "dst").distinct())
    lp = loops(edges).select("id")
    # a = c: a loops and a -> b (b may be a).
    a_eq_c = s.join(lp.withColumnRenamed("id", "src"), "src", "left_semi").select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("src").alias("c"))
    # b = c: b loops and a -> b (a may be b).
    b_eq_c = s.join(lp.withColumnRenamed("id", "dst"), "dst", "left_semi").select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("dst").alias("c"))
    # a = b: a loops and c -> a and a -> c (c may be a).
    mutual = (s.alias("p").join(s.alias("q"), (F.col("p.src") == F.col("q.dst")) & (F.col("p.dst") == F.col("q.src")))
              .select(F.col("p.src").alias("a"), F.col("p.dst").alias("c")))
    a_eq_b = mutual.join(lp.withColumnRenamed("id", "a"), "a", "left_semi").select(
        "a", F.col("a").alias("b"), "c")
    loop_part = a_eq_c.unionByName(b_eq_c).unionByName(a_eq_b).distinct()
    return distinct_part.unionByName(loop_part)


def transitive_triad_count(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Matches of rows ``(a, b), (c, b), (c, a)`` with multiplicity: one row
    ``n``.  Each duplicate row is a separate match and ids may coincide."""
    t = directed_triangles(edges, strategy)
    weight = sum((_mult(a, b) * _mult(c, b) * _mult(c, a) for a, b, c in _permutations()), F.lit(0))
    distinct_part = t.agg(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("n"))
    dm = directed_multiplicity(edges)
    lp = loops(edges).withColumnRenamed("m", "ml")
    off = dm.where(F.col("src") != F.col("dst"))
    # a = c != b: m(a,b)^2 * m(a,a);  a = b != c: m(c,a)^2 * m(a,a).
    out_sq = off.join(lp.withColumnRenamed("id", "src"), "src").select(
        (F.col("m") * F.col("m") * F.col("ml")).alias("w"))
    in_sq = off.join(lp.withColumnRenamed("id", "dst"), "dst").select(
        (F.col("m") * F.col("m") * F.col("ml")).alias("w"))
    # b = c != a: m(a,b) * m(b,b) * m(b,a).
    back = off.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("m").alias("mb"))
    recip = (off.join(back, ["src", "dst"]).join(lp.withColumnRenamed("id", "dst"), "dst")
             .select((F.col("m") * F.col("mb") * F.col("ml")).alias("w")))
    cubes = lp.select((F.col("ml") * F.col("ml") * F.col("ml")).alias("w"))
    loop_part = (out_sq.unionByName(in_sq).unionByName(recip).unionByName(cubes)
                 .agg(F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n")))
    return (distinct_part.crossJoin(loop_part.withColumnRenamed("n", "n2"))
            .select((F.col("n") + F.col("n2")).alias("n")))
