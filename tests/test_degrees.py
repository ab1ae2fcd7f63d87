from frames import edges_df

from weft.operators.degrees import (degree_count, degree_count_non_null, degree_histogram,
                                    follower_count, in_out_degree, top_followed, unlisted_targets)


def test_follower_count_small_case(spark):
    nodes = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint")
    edges = edges_df(spark, [(1, 2), (1, 2), (9, 2), (3, 3), (1, 7), (5, None)])
    got = sorted(tuple(r) for r in follower_count(edges, nodes).collect())
    assert got == [(1, 0), (2, 3), (3, 1)]
    hist = sorted(tuple(r) for r in degree_histogram(follower_count(edges, nodes)).collect())
    assert hist == [(0, 1), (1, 1), (3, 1)]
    assert sorted(tuple(r) for r in unlisted_targets(edges, nodes).collect()) == [(7, 1)]


def test_degree_counts_small_case(spark):
    edges = edges_df(spark, [(100, 1), (100, 1), (100, None), (200, None), (0, 5), (-100, 5), (150, 100)])
    assert sorted(tuple(r) for r in degree_count(edges).collect()) == [(-100, 1), (0, 1), (100, 3), (200, 1)]
    assert sorted(tuple(r) for r in degree_count_non_null(edges).collect()) == [(-100, 1), (0, 1), (100, 2), (200, 0)]
    assert [tuple(r) for r in degree_count(edges, key="dst").collect()] == [(100, 1)]
    assert [tuple(r) for r in degree_count(edges, key="src", filter_on="dst").collect()] == [(150, 1)]


def test_in_out_and_top_followed(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (2, 1), (4, None)])
    got = sorted(tuple(r) for r in in_out_degree(edges).collect())
    assert got == [(1, 2, 1), (2, 2, 4), (3, 1, 0)]
    top = [tuple(r) for r in top_followed(edges, 2).collect()]
    assert top == [(1, 2, 2), (2, 1, 1)]
