"""Random small inputs against direct definitions, and plan shape checks."""

import contextlib
import io
import itertools

from frames import edges_df, lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weft.operators import graph as g
from weft.operators import ranks as R
from weft.operators import text
from weft.operators import triangles as t

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

edge_lists = st.lists(st.tuples(st.integers(1, 7), st.one_of(st.none(), st.integers(1, 7))),
                      min_size=0, max_size=18)
texts = st.lists(st.text(alphabet=" \t\r\f\x0ba,Bé 　", max_size=12), min_size=0, max_size=8)


def _simple(pairs):
    return {(min(a, b), max(a, b)) for a, b in pairs if b is not None and a != b}


def _triangles(pairs):
    s = _simple(pairs)
    ids = sorted({x for p in s for x in p})
    return [c for c in itertools.combinations(ids, 3)
            if (c[0], c[1]) in s and (c[1], c[2]) in s and (c[0], c[2]) in s]


@SETTINGS
@given(edge_lists, st.integers(1, 5))
def test_triangles_match_definition(spark, pairs, parts):
    df = edges_df(spark, pairs).repartition(parts)
    tri = _triangles(pairs)
    assert t.triangle_count(df).first()["n"] == len(tri)
    per_node = {r.id: r.triangles for r in t.node_triangle_count(df).collect()}
    ids = {a for a, _ in pairs} | {b for _, b in pairs if b is not None}
    assert set(per_node) == ids
    assert all(per_node[i] == sum(1 for c in tri if i in c) for i in ids)
    common = {(r.a, r.b): r.common for r in t.edge_common_neighbors(df).collect()}
    assert set(common) == _simple(pairs)
    assert all(n == sum(1 for c in tri if a in c and b in c) for (a, b), n in common.items())


@SETTINGS
@given(edge_lists)
def test_direction_duplicates_and_loops_do_not_change_triangles(spark, pairs):
    base = t.triangle_count(edges_df(spark, pairs)).first()["n"]
    noisy = [(b, a) if b is not None else (a, b) for a, b in pairs] + pairs[:3] + [(1, 1), (4, 4)]
    assert t.triangle_count(edges_df(spark, noisy)).first()["n"] == base


@SETTINGS
@given(edge_lists)
def test_mutual_and_wedges(spark, pairs):
    df = edges_df(spark, pairs)
    s = {(a, b) for a, b in pairs if b is not None}
    want = {(a, b) for a, b in s if a < b and (b, a) in s}
    assert {tuple(r) for r in g.mutual_follows(df).collect()} == want
    e = [(a, b) for a, b in pairs if b is not None]
    assert g.common_target_wedges(df, slice_rows=2).count() == sum(1 for x, y in itertools.product(e, e)
                                                                   if x[1] == y[1])


@SETTINGS
@given(texts, st.integers(1, 4))
def test_word_counts_match_python(spark, lines, parts):
    import re
    df = lines_df(spark, lines).repartition(parts)
    want = {}
    for line in lines:
        for tok in re.split("[ \t\n\r\f]+", line):
            if tok:
                want[tok] = want.get(tok, 0) + 1
    assert {r.word: r.n for r in text.word_count(df).collect()} == want
    want_ss = {}
    for line in lines:
        for tok in _java_split(line):
            want_ss[tok] = want_ss.get(tok, 0) + 1
    assert {r.word: r.n for r in text.word_count_single_space(df).collect()} == want_ss


def _java_split(line):
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 6)), min_size=1, max_size=15))
def test_pagerank_sums_to_one(spark, pairs):
    out = {r.id: r.rank for r in R.pagerank(edges_df(spark, pairs), sink_id=0, iterations=4).collect()}
    assert abs(sum(out.values()) - 1.0) < 1e-12
    assert 0 not in out


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (1, 3), (3, 3)])
    lines = lines_df(spark, ["a b", "c"])
    plans = [t.transitive_triads(df), t.ordered_triangle_triples(df), t.triangle_edges(df),
             t.transitive_triad_count(df), g.common_neighbor_pairs(df), g.adjacency_sets(df),
             text.word_count(lines), text.word_count_single_space(lines)]
    for p in plans:
        shown = _plan(p)
        assert "EvalPython" not in shown and "CartesianProduct" not in shown


def test_broadcast_only_when_asked(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (1, 3)])
    assert "BroadcastExchange" in _plan(g.common_target_wedges(df, broadcast=True))
    forced = t.triangle_count(df, "broadcast", max_broadcast_rows=1)
    assert t.triangle_count(df, "broadcast").first()["n"] == forced.first()["n"] == 1
