import pytest
from frames import edges_df

from weft.operators import ranks as R
from weft.operators.generate import chain_graph, initial_ranks

UNEVEN_LINKS = [(1, 2), (1, 3), (2, 3), (2, 0), (3, 0), (4, 1)]
UNEVEN_RANKS = [(1, 0.4), (2, 0.3), (3, 0.2), (5, 0.1)]


def _ranks(spark, rows):
    return spark.createDataFrame(rows, "id bigint, rank double")


def _as_dict(df):
    return {r.id: r.rank for r in df.collect()}


def test_chain_generators(spark):
    assert sorted(tuple(r) for r in chain_graph(spark, 3).collect()) == [
        (1, 2), (2, 3), (3, 0), (4, 5), (5, 6), (6, 0), (7, 8), (8, 9), (9, 0)]
    init = _as_dict(initial_ranks(spark, 3))
    assert init[0] == 0.0 and all(init[i] == pytest.approx(1 / 9) for i in range(1, 10))


def test_chain_values(spark):
    links, ranks = chain_graph(spark, 3), initial_ranks(spark, 3)
    stats = R.dangling_stats(links, ranks).first()
    assert stats.n_dangling == 3 and stats.mass == pytest.approx(1 / 3)
    by_mass = _as_dict(R.rank_step_by_mass(links, ranks))
    assert set(by_mass) == {1, 2, 4, 5, 7, 8}
    assert all(v == pytest.approx(0.116667, abs=1e-6) for v in by_mass.values())
    by_count = _as_dict(R.rank_step_by_count(links, ranks))
    assert by_count[0] == pytest.approx(0.144444, abs=1e-6)
    assert all(by_count[i] == pytest.approx(0.161111, abs=1e-6) for i in range(1, 10))
    one = _as_dict(R.pagerank(links, ranks, iterations=1, sink_id=0))
    ten = _as_dict(R.pagerank(links, ranks, iterations=10, sink_id=0))
    assert 0 not in ten and len(ten) == 9
    for pages, v1, v10 in (((1, 4, 7), 0.048148, 0.061433), ((2, 5, 8), 0.142593, 0.113733),
                           ((3, 6, 9), 0.142593, 0.158168)):
        for p in pages:
            assert one[p] == pytest.approx(v1, abs=1e-6)
            assert ten[p] == pytest.approx(v10, abs=1e-6)


def test_uneven_ranks(spark):
    links, ranks = edges_df(spark, UNEVEN_LINKS), _ranks(spark, UNEVEN_RANKS)
    assert _as_dict(R.rank_step_by_mass(links, ranks)) == pytest.approx({1: 0.35125, 2: 0.27625})
    assert _as_dict(R.rank_step_by_count(links, ranks)) == pytest.approx(
        {1: 0.3475, 2: 0.3325, 3: 0.3175, 4: 0.2875, 5: 0.3025})
    stats = R.dangling_stats(links, _ranks(spark, UNEVEN_RANKS[:3])).first()
    assert (stats.n_dangling, stats.mass) == (2, pytest.approx(0.5))
    state = {r.id: (r.links, r.rank) for r in R.page_state(links, ranks).collect()}
    assert state == {1: ([2, 3], 0.4), 2: ([0, 3], 0.3), 3: ([0], 0.2), 4: ([1], 0.0), 5: ([], 0.1)}
    contrib = sorted(tuple(r) for r in R.rank_contributions(links, ranks).collect())
    assert contrib == [(1, 0.4, False), (1, 0.4, False), (2, 0.3, False), (2, 0.3, True), (3, 0.2, True)]
    assert [r.id for r in R.rank_head(ranks, 2).collect()] == [1, 2]


def test_pagerank_examples_and_laws(spark):
    tri = _as_dict(R.pagerank(edges_df(spark, [(1, 2), (2, 3), (1, 3)])))
    assert [tri[i] for i in (1, 2, 3)] == pytest.approx([0.197583, 0.281553, 0.520865], abs=1e-6)
    cycle = _as_dict(R.pagerank(edges_df(spark, [(1, 2), (2, 3), (3, 1)])))
    assert all(v == pytest.approx(1 / 3) for v in cycle.values())
    links = edges_df(spark, UNEVEN_LINKS + [(6, 6), (1, 2)])
    for iterations in (1, 3, 10):
        out = _as_dict(R.pagerank(links, _ranks(spark, UNEVEN_RANKS), iterations=iterations, sink_id=0))
        assert sum(out.values()) == pytest.approx(1.0, abs=1e-12)
        assert min(out.values()) >= 0.15 / len(out) - 1e-15


def test_pagerank_resume_matches_uninterrupted(spark, out_dir):
    links, ranks = edges_df(spark, UNEVEN_LINKS + [(6, 1), (3, 6)]), _ranks(spark, UNEVEN_RANKS)
    full = _as_dict(R.pagerank(links, ranks, sink_id=0, use_stored_ranks=True))
    state = out_dir + "/state"
    assert R.pagerank_resumable(links, ranks, state, stop_after=4) is None
    assert R.pagerank_resumable(links, ranks, state, stop_after=0) is None
    assert [k for k, _ in R.finished_passes(spark, state)] == [1, 2, 3, 4]
    resumed = _as_dict(R.pagerank_resumable(links, ranks, state))
    assert resumed == pytest.approx(full, rel=1e-12)
    again = _as_dict(R.pagerank_resumable(links, ranks, state))
    assert again == pytest.approx(full, rel=1e-12)
    assert [k for k, _ in R.finished_passes(spark, state)] == list(range(1, 11))


def _power_iteration(edges, pages, passes):
    """PageRank by its definition, in plain Python."""
    n = len(pages)
    rank = {p: 1 / n for p in pages}
    out = {p: sum(s == p for s, _ in edges) for p in pages}
    for _ in range(passes):
        shared = sum(rank[p] for p in pages if not out[p]) / n
        rank = {p: 0.15 / n + 0.85 * (shared + sum(rank[s] / out[s] for s, d in edges if d == p)) for p in pages}
    return rank


def test_converged_is_a_fixed_point(spark):
    edges = UNEVEN_LINKS + [(6, 1), (3, 6), (7, 0), (5, 1)]
    links = edges_df(spark, edges)
    fixed = _as_dict(R.pagerank_until(links, None, 0, lambda n: R.converged_error(n, 1e-7)))
    assert fixed == pytest.approx(_power_iteration([(s, d) for s, d in edges if d], range(1, 8), 300), rel=1e-6)
    uniform = _as_dict(R.uniform_ranks(links))
    assert uniform[0] == 0.0 and sum(uniform.values()) == pytest.approx(1.0)


def test_pushed_ranks_are_near_in_few_rounds(spark, monkeypatch):
    edges = [(i, i % 60 + 1) for i in range(1, 61)] + [(i, 1) for i in range(2, 61)]
    rounds, send = [], R.RankGraph.incoming
    monkeypatch.setattr(R.RankGraph, "incoming", lambda graph, shares: rounds.append(1) or send(graph, shares))
    got = _as_dict(R.pagerank_by_pushing(edges_df(spark, edges), None, 0))
    assert got == pytest.approx(_power_iteration(edges, range(1, 61), 300), rel=0.05)
    assert len(rounds) <= 40


def test_source_with_very_many_links_is_split(spark):
    links = edges_df(spark, [(1, d) for d in range(2, 60)] + [(1, 2), (2, 1), (3, 1), (4, 0)])
    graph = R.prepare_graph(links, None, 0, partitions=4, slice_rows=10)
    assert graph.links.where("src = 1").select("slice").distinct().count() > 1
    assert graph.links.rdd.getNumPartitions() == 4
    state = R.start_ranks(graph)
    for _ in range(3):
        state = R.pagerank_pass(graph, state)
    assert _as_dict(state) == pytest.approx(_as_dict(R.pagerank(links, None, sink_id=0, iterations=3)), rel=1e-12)


def test_passes_needed_bounds_any_graph():
    for n in (10, 10 ** 8):
        error = R.converged_error(n)
        k = R.passes_needed(error)
        assert 2 * 0.85 ** k <= error < 2 * 0.85 ** (k - 1)


def test_near_equal_ranks_are_ties(spark):
    noise = 1 + 1e-12
    rows = [(5, 0.2), (4, 0.2 * noise), (9, 0.3), (8, 0.1 * noise), (7, 0.1), (6, 0.1 / noise), (3, 0.05)]
    for k in (2, 4, 5, 50):
        got = [tuple(r) for r in R.top_ranked(_ranks(spark, rows), k).orderBy("position").collect()]
        assert [(p, i) for p, i, _ in got] == list(enumerate([9, 4, 5, 6, 7, 8, 3], 1))[:k]
    assert R.top_ranked(_ranks(spark, []), 3).collect() == []
