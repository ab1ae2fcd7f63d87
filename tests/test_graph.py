import itertools

import pytest
from frames import edges_df

from weft.operators import graph as g
from weft.operators import triangles as t

# (edges, wedge rows, triad matches, triad rows, ordered triples, triangle pairs, triangles)
PATTERNS = {
    "path": ([(1, 2), (2, 3)], 2, 0, 0, 0, 0, 0),
    "cycle": ([(1, 2), (2, 3), (3, 1)], 3, 0, 0, 6, 6, 1),
    "transitive": ([(1, 2), (2, 3), (1, 3)], 5, 1, 1, 6, 6, 1),
    "duplicate": ([(1, 2), (1, 2), (2, 3), (1, 3)], 8, 2, 1, 6, 6, 1),
    "mutual": ([(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)], 12, 6, 6, 6, 6, 1),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 9, 2, 2, 12, 10, 2),
    "four-clique": ([(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], 14, 4, 4, 24, 12, 4),
    "self-loop": ([(1, 2), (2, 2)], 4, 2, 2, 2, 3, 0),
}


def _brute(pairs):
    """Direct definitions over Python sets, for comparison."""
    e = [p for p in pairs if p[1] is not None]
    s = set(e)
    u = s | {(b, a) for a, b in s}
    ids = {x for p in u for x in p}
    wedges = sum(1 for (a, b), (c, d) in itertools.product(e, e) if b == d)
    matches = sum(1 for (a, b), (c, d), (x, y) in itertools.product(e, e, e) if b == d and x == c and y == a)
    triads = {(a, b, c) for (a, b) in s for (c, d) in s if d == b and (a, c) in s}
    triples = {(a, b, c) for (a, b) in u for (x, c) in u if x == a and c != b and (b, c) in u}
    pairs_in = {(a, b) for (a, b) in u if any((m, a) in u and (m, b) in u for m in ids)}
    simple = {(min(a, b), max(a, b)) for a, b in u if a != b}
    tri = sum(1 for x, y, z in itertools.combinations(sorted(ids), 3)
              if (x, y) in simple and (y, z) in simple and (x, z) in simple)
    return wedges, matches, triads, triples, pairs_in, tri


@pytest.mark.parametrize("name", sorted(PATTERNS))
def test_pattern_table(spark, name):
    pairs, wedges, matches, triads, triples, pairs_in, tri = PATTERNS[name]
    df = edges_df(spark, pairs)
    want_wedges, want_matches, want_triads, want_triples, want_pairs, want_tri = _brute(pairs)
    assert (want_wedges, want_matches, len(want_triads), len(want_triples), len(want_pairs), want_tri) == (wedges, matches, triads, triples, pairs_in, tri)
    assert g.common_target_wedges(df).count() == wedges
    assert g.common_target_wedges(df, slice_rows=1).count() == wedges
    assert t.transitive_triad_count(df).first()["n"] == matches
    assert {tuple(r) for r in t.transitive_triads(df).collect()} == want_triads
    assert {tuple(r) for r in t.ordered_triangle_triples(df).collect()} == want_triples
    assert {tuple(r) for r in t.triangle_edges(df).collect()} == want_pairs
    for strategy in t.STRATEGIES:
        assert t.triangle_count(df, strategy).first()["n"] == tri


def test_documented_examples(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (1, 3)])
    assert [tuple(r) for r in t.transitive_triads(df).collect()] == [(1, 3, 2)]
    loop = edges_df(spark, [(1, 2), (2, 2)])
    assert sorted(tuple(r) for r in t.transitive_triads(loop).collect()) == [(1, 2, 2), (2, 2, 2)]
    assert sorted(tuple(r) for r in t.ordered_triangle_triples(loop).collect()) == [(2, 1, 2), (2, 2, 1)]


def test_wheel_triangles_and_laws(spark):
    n = 7
    ring = [(i, i % n + 1) for i in range(1, n + 1)]
    hub = [(0, i) for i in range(1, n + 1)]
    df = edges_df(spark, ring + hub + [(3, 3), (2, 1), (0, 4)])
    tri = t.triangle_count(df).first()["n"]
    assert tri == n
    assert sum(r.triangles for r in t.node_triangle_count(df).collect()) == 3 * tri
    assert sum(r.common for r in t.edge_common_neighbors(df).collect()) == 3 * tri
    coef = {r.id: r.coefficient for r in t.clustering_coefficient(df).collect()}
    assert coef[1] == pytest.approx(2 / 3)
    assert all(0 <= c <= 1 for c in coef.values() if c is not None)
    flipped = edges_df(spark, [(b, a) for a, b in ring + hub])
    assert t.triangle_count(flipped).first()["n"] == n


def test_shapes(spark):
    pairs = [(1, 2), (1, 2), (2, 2), (3, None)]
    df = edges_df(spark, pairs)
    def order(r):
        return (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in g.reverse_edges(df).collect()), key=order) == [
        (2, 1), (2, 1), (2, 2), (None, 3)]
    assert sorted(tuple(r) for r in g.symmetrize_edges(df).collect()) == [(1, 2), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    lists = {r.id: r.neighbors for r in g.adjacency_lists(df).collect()}
    assert lists == {1: [2, 2], 2: [1, 1, 2, 2]}
    sets = {r.id: r.neighbors for r in g.adjacency_sets(df).collect()}
    assert sets == {1: [2], 2: [1, 2]}
    pairs_out = {tuple(r) for r in g.common_neighbor_pairs(df, slice_rows=1).collect()}
    assert pairs_out == {(1, 1), (2, 2), (1, 2), (2, 1)}
    mutual = edges_df(spark, [(1, 2), (2, 1), (2, 1), (3, 3), (4, 5)])
    assert [tuple(r) for r in g.mutual_follows(mutual).collect()] == [(1, 2)]


def test_salted_join_equals_plain_join(spark):
    from weft.operators.common import salted_join
    left = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(50))], "k bigint, a bigint")
    right = spark.createDataFrame([(k % 4, -k) for k in range(20)], "k bigint, b bigint")
    plain = sorted(tuple(r) for r in left.join(right, "k").collect())
    for rows in (1, 5, 1000):
        assert sorted(tuple(r) for r in salted_join(left, right, "k", rows).collect()) == plain


def test_salted_join_splits_keys_that_are_hot_on_the_right(spark):
    from weft.operators.common import salted_join
    left = spark.createDataFrame([(1, 0), (2, 0)], "k bigint, a bigint")
    right = spark.range(5000).selectExpr("1L AS k", "id AS b").union(spark.createDataFrame([(2, -1)], "k bigint, b bigint"))
    joined = salted_join(left, right, "k", 1000)
    assert sorted(tuple(r) for r in joined.collect()) == sorted(tuple(r) for r in left.join(right, "k").collect())


def test_adjacency_entries_count_a_pair_once_for_both(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (2, 1), (3, 3), (4, None), (None, 5)])
    entries = g.adjacency_entries(edges)
    assert sorted(map(tuple, entries.collect()), key=str) == sorted(
        [(1, 2, 3), (2, 1, 3), (3, 3, 2), (5, None, 1), (None, 5, 1)], key=str)
    # Both directions come out of the counted pairs, so only half as many groups are held.
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan[:plan.index("Aggregate")]
