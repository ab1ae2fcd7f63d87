"""Graph searches against direct searches, on chains, hubs and random graphs."""

import random

import pytest

from frames import edges_df
from weft.operators.search import click_depths, components, friend_circles, link_regions, steps_from
from weft.operators.graph import symmetrize_edges


def reached(links, start):
    """Ids that ``links`` lead to from ``start``, with the number of links."""
    onward = {}
    for a, b in links:
        onward.setdefault(a, []).append(b)
    steps, todo = {start: 0}, [start]
    for x in todo:
        for y in onward.get(x, []):
            if y not in steps:
                steps[y] = steps[x] + 1
                todo.append(y)
    return steps


def regions(links):
    pages = {x for p in links for x in p} - {0}
    real = [p for p in links if 0 not in p]
    to = {p: set(reached(real, p)) for p in pages}
    core = min(({q for q in to[p] if p in to[q]} for p in pages), key=lambda s: (-len(s), min(s)))
    some = min(core)
    return {p: "core" if p in core else "out" if p in to[some] else "in" if some in to[p] else "other" for p in pages}


@pytest.mark.parametrize("pages, links", [(12, 10), (40, 44), (90, 110)])
def test_random_graphs(spark, pages, links):
    rng = random.Random(pages)
    made = [(rng.randrange(pages), rng.randrange(pages)) for _ in range(links)]
    assert dict(link_regions(edges_df(spark, made)).collect()) == regions(made)
    starts = [x for x in {x for p in made for x in p} - {0} if x % 7 == 1]
    real = [p for p in made if 0 not in p]
    found = [reached(real, s) for s in starts]
    want = {p: min((f[p] for f in found if p in f), default=None) for p in {x for p in made for x in p} - {0}}
    assert dict(click_depths(edges_df(spark, made), edges_df(spark, [(s, s) for s in starts]).select(
        "src").withColumnRenamed("src", "id")).collect()) == want


def test_regions_of_small_graphs(spark):
    links = [(1, 2), (2, 3), (3, 2), (3, 4), (1, 5), (6, 0)]
    assert dict(link_regions(edges_df(spark, links)).collect()) == regions(links) == {
        1: "in", 2: "core", 3: "core", 4: "out", 5: "other", 6: "other"}
    assert dict(link_regions(edges_df(spark, [(5, 6), (6, 7), (4, 4)])).collect()) == {
        4: "core", 5: "other", 6: "other", 7: "other"}
    assert link_regions(edges_df(spark, [])).collect() == []


def test_long_chain_and_closed_ring(spark):
    chain = [(i, i + 1) for i in range(1, 4001)] + [(9001, 9002), (9002, 9001)]
    starts = edges_df(spark, [(1, 1)]).select("src").withColumnRenamed("src", "id")
    assert dict(steps_from(edges_df(spark, chain), starts).collect()) == {i: i - 1 for i in range(1, 4002)}
    depths = dict(click_depths(edges_df(spark, chain), starts).collect())
    assert depths[4001] == 4000 and depths[9001] is None and depths[9002] is None


def test_circles(spark):
    follows = [(1, 2), (2, 1), (2, 3), (3, 2), (5, 6), (6, 5), (3, 5), (7, 7), (8, None), (2, 1)]
    assert sorted(map(tuple, friend_circles(edges_df(spark, follows)).collect())) == [
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)]
    chain = symmetrize_edges(edges_df(spark, [(i, i + 1) for i in range(1500)]))
    assert {tuple(r) for r in friend_circles(chain).select("circle", "members").collect()} == {(0, 1501)}


def test_circle_of_a_hub_with_a_million_friends(spark):
    friends = spark.range(1_000_000).selectExpr("id AS a", "CAST(5000000 AS bigint) AS b")
    found = components(friends)
    assert found.count() == 1_000_001 and found.where("component <> 0").isEmpty()
