import datetime as dt
from collections import Counter

import pytest
from frames import edges_df

from weft.operators import recommend, sketches
from weft.operators.triangles import triangle_count
from weft.plans import quality

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _follows(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint, created_at timestamp, ingested_at timestamp")


def test_quarantine_and_clean(spark, out_dir):
    # made-up raw lines and follow records
    lines = spark.createDataFrame([("f", 1, "1,2"), ("f", 2, "1,"), ("f", 3, "3,4,5"), ("g", 1, "x")],
                                  "file string, line_no bigint, line string")
    counts = quality.edge_line_quarantine_job(lines, out_dir + "/e", out_dir + "/q")
    assert counts == {"good": 2, "bad": 2}
    view = sorted(tuple(r) for r in quality.quarantine_view(spark, out_dir + "/e", out_dir + "/q").collect())
    assert view == [("f", 1, True, 1, 2), ("f", 2, False, None, None), ("f", 3, True, 3, 4),
                    ("g", 1, False, None, None)]
    h = dt.timedelta(hours=1)
    rows = [(1, 2, T0, T0 + h), (1, 2, None, T0 + 3 * h), (1, 2, T0 - h, T0 + 2 * h),
            (3, 3, T0, T0), (4, None, T0, T0)]
    quality.clean_follow_edges_job(_follows(spark, rows), out_dir + "/c", out_dir + "/r")
    clean = [tuple(r) for r in spark.read.parquet(out_dir + "/c").collect()]
    assert clean == [(1, 2, 3, T0 - h, T0 + 3 * h)]
    reasons = sorted(r.reason for r in spark.read.parquet(out_dir + "/r").collect())
    assert reasons == ["no target", "self-follow"]


def test_upsert_is_idempotent(spark, out_dir):
    # made-up follow records over four ingestion days
    d = dt.timedelta(days=1)
    rows = [(1, 9, T0, T0), (2, 9, T0, T0), (1, 9, T0, T0 + d), (1, 9, T0, T0 + 2 * d),
            (3, 8, T0, T0 + 2 * d), (8, 8, T0, T0 + 2 * d), (5, None, T0, T0 + 3 * d)]
    edges = _follows(spark, rows)
    table = out_dir + "/table"
    first = {r.id: r.followers for r in quality.merge_daily_batches(edges, table, max_batches=1).collect()}
    assert first == {9: 2}
    full = {r.id: r.followers for r in quality.merge_daily_batches(edges, table).collect()}
    assert full == {9: 2, 8: 2}
    again = {r.id: r.followers for r in quality.merge_daily_batches(edges, table).collect()}
    assert again == full
    assert len(quality.merged_batches(spark, table)) == 4


def test_distinct_and_quantiles(spark):
    rows = [(k, s) for k in range(3) for s in range(5 * (k + 1))] + [(9, s % 7) for s in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, s bigint")
    got = {r.k: r.n for r in sketches.approx_distinct_by(df, "k", "s").collect()}
    assert {k: round(n) for k, n in got.items()} == {0: 5, 1: 10, 2: 15, 9: 7}
    big = spark.range(0, 20000).selectExpr("id % 9000 AS k", "id AS s")
    est = sketches.approx_distinct(big, "k").first()["n"]
    assert abs(est - 9000) <= 0.02 * 9000
    vals = spark.range(0, 1001).selectExpr("id AS v")
    qs = {r.q: r.v for r in sketches.approx_quantiles(vals, "v", [0.5, 0.9]).collect()}
    assert abs(qs[0.5] - 500) <= 2 and abs(qs[0.9] - 900) <= 2


def test_top_items(spark):
    words = ["w%d" % (i % 50) for i in range(5000)] + ["hot"] * 2000 + ["z%d" % i for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    top = sketches.approx_top_items(df, "word", 3).collect()
    assert [(r.position, r.word, r.n) for r in top[:1]] == [(1, "hot", 2000)]


def test_triangle_estimate_with_active_sampling(spark):
    edges = spark.range(60000).selectExpr("pmod(xxhash64(id), 400) AS src", "pmod(xxhash64(id, 7), 400) AS dst")
    exact = triangle_count(edges).first()["n"]
    for seed in (1, 2, 3):
        assert abs(sketches.approx_triangle_count(edges, 50_000, seed).first()["n"] - exact) <= 0.05 * exact
    assert sketches.approx_triangle_count(edges_df(spark, [(1, 2), (2, 3)])).first()["n"] == 0



def test_who_to_follow_and_similar(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (3, 4), (2, 5), (1, 5), (4, 1), (6, 6)]
    got = [tuple(r) for r in recommend.who_to_follow(edges_df(spark, pairs), slice_rows=1).collect()]
    assert sorted(got) == [(1, 1, 4, 2), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 2, 1), (4, 2, 3, 1), (4, 3, 5, 1)]
    followers = [(s, 100) for s in range(10)] + [(s, 200) for s in range(10)] + [(s, 300) for s in range(3, 13)] \
        + [(s, 400) for s in range(20, 30)]
    sim = {(r.a, r.b): r.similarity for r in recommend.similar_accounts(edges_df(spark, followers)).collect()}
    assert sim == {(100, 200): 1.0, (100, 300): pytest.approx(7 / 13), (200, 300): pytest.approx(7 / 13)}


def test_suggestions_are_counted_in_tasks_of_bounded_size(spark):
    # Account 0 lies on 40 * 30 paths; the others follow each other here and there.
    follows = [*((i, 0) for i in range(1, 41)), *((0, i) for i in range(31, 61)), *((i, i * 7 % 60 + 1) for i in range(1, 61))]
    onward = {}
    for a, b in follows:
        if a != b:
            onward.setdefault(a, set()).add(b)
    want = {}
    for a, middle in onward.items():
        score = Counter(b for m in middle for b in onward.get(m, ()) if b != a and b not in middle)
        for position, (b, n) in enumerate(sorted(score.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            want[a, position] = (b, n)
    got = recommend.who_to_follow(edges_df(spark, follows), slice_rows=8, task_paths=100)
    assert {(r.a, r.position): (r.b, r.score) for r in got.collect()} == want
    assert got.rdd.getNumPartitions() >= 12


def test_accounts_that_can_share_few_followers_are_no_candidates(spark):
    # 1 and 2 share follower 100, which comes sixth in both sets; 3 and 4 share eight of ten.
    sets = {1: (*range(90, 95), 100, *range(120, 124)), 2: (*range(95, 101), *range(124, 128)), 3: range(200, 209), 4: range(201, 210)}
    common = [(s, x) for x in (10, 11, 12) for s in range(120, 128)]
    follows = edges_df(spark, [*((s, x) for x, of in sets.items() for s in of), *common])
    found = recommend.similar_candidates(recommend.follower_sets(follows), 0.5).where("b < 10")
    assert [(r.a, r.b) for r in found.collect()] == [(3, 4)]
    assert [(r.a, r.b, r.similarity) for r in recommend.similar_accounts(follows).where("b < 10").collect()] == [(3, 4, 0.8)]


def test_upsert_takes_closed_days_and_resumes_after_each(spark, out_dir, monkeypatch):
    # made-up follow records; the second day is still open during the first run
    d = dt.timedelta(days=1)
    day2 = (T0 + d).date()
    table = out_dir + "/table"
    early = [(1, 9, T0, T0), (2, 9, T0, T0 + d)]
    first = quality.merge_daily_batches(_follows(spark, early), table, closed_before=day2)
    assert [tuple(r) for r in first.collect()] == [(9, 1)]
    edges = _follows(spark, early + [(3, 9, T0, T0 + d), (4, 9, T0, T0 + 2 * d), (5, 9, T0, T0 + 3 * d)])
    merge = quality._merge_days

    def stop_on_third_day(edges, table_dir, days):
        if days == [str(day2 + d)]:
            raise KeyboardInterrupt
        merge(edges, table_dir, days)

    monkeypatch.setattr(quality, "_merge_days", stop_on_third_day)
    with pytest.raises(KeyboardInterrupt):
        quality.merge_daily_batches(edges, table)
    assert [tuple(r) for r in quality.follower_table(spark, table).collect()] == [(9, 3)]
    monkeypatch.undo()
    assert [tuple(r) for r in quality.merge_daily_batches(edges, table).collect()] == [(9, 5)]
