"""Search index, keywords, follower history and ranking on small made-up rows."""

import datetime as dt
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from weft.operators import degrees, text
from weft.operators.index import inverted_index, look_up, read_index, write_index
from weft.operators.order import numbered
from weft.sinks.text import write_delimited

LINES = "file string, line_no int, line string"


def test_index_and_lookup_in_few_files(spark, out_dir):
    small = spark.createDataFrame([("f", 1, "a b a"), ("f", 2, ""), ("f", 3, "a")], LINES)
    assert sorted(map(tuple, inverted_index(small).collect())) == [("a", "f", [1, 3]), ("b", "f", [1])]
    lines = spark.range(4000).selectExpr("concat('f', id % 3) AS file", "CAST(id AS int) AS line_no",
                                         "concat('the w', id % 997, '\tx', id) AS line")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_index(lines, out_dir + "/index")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for f in os.listdir(out_dir + "/index/words") if f.endswith(".parquet")]
    assert len(files) == 8 and read_index(spark, out_dir + "/index").count() == inverted_index(lines).count()
    found = look_up(spark, out_dir + "/index", "x1234")
    assert [tuple(r) for r in found.collect()] == [("x1234", "f1", [1234])]
    assert len(found.inputFiles()) == 1
    assert look_up(spark, out_dir + "/index", "the", "zz").count() == 3
    assert look_up(spark, out_dir + "/index", "zz").count() == 0


def test_keywords(spark):
    texts = ["a a b c", "a b\tb d", None, "", " ", "a b", "a a b c", "d " * 3 + "\x0bv é", "k j i h g f e d c b a l m"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = [Counter((t or "").split()) if t and "\x0b" not in t else Counter((t or "").replace("\t", " ").split(" "))
              for t in texts]
    counts = [Counter({w: n for w, n in c.items() if w}) for c in counts]
    held = Counter(w for c in counts for w in c)
    want = []
    for i, c in enumerate(counts):
        score = {w: n * math.log(len(texts) / held[w]) for w, n in c.items()}
        best = sorted(c, key=lambda w: (-round(score[w], 9), w))[:10]
        want += [(i, k + 1, w, c[w], round(score[w], 9)) for k, w in enumerate(best)]
    got = [(r.doc_id, r.position, r.word, r.n, round(r.score, 9)) for r in text.document_keywords(docs).collect()]
    assert sorted(got) == want


def test_keywords_sort_each_text_once(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, "c")], "doc_id bigint, text string")
    plan = text.document_keywords(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") == 1 and "array_sort(" not in plan


def test_history_and_ranking(spark, out_dir):
    def day(month, d, hour=0):
        return dt.datetime(2026, month, d, hour)
    follows = spark.createDataFrame(
        [(1, 9, day(1, 31, 23)), (2, 9, day(3, 1)), (1, 9, day(2, 1)), (3, 9, day(3, 9)), (9, 9, day(1, 1)),
         (4, None, day(1, 1)), (4, 9, None), (5, 8, day(12, 31, 23))], "src bigint, dst bigint, created_at timestamp")
    assert sorted(map(tuple, degrees.follower_history(follows).collect())) == [
        (8, dt.date(2026, 12, 1), 1, 1), (9, dt.date(2026, 1, 1), 1, 1), (9, dt.date(2026, 3, 1), 2, 3)]
    nodes = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint")
    edges = spark.createDataFrame([(1, 2), (1, 2), (9, 2), (3, 3), (1, 7)], "src bigint, dst bigint")
    assert sorted(map(tuple, degrees.follower_ranking(edges, nodes).collect())) == [(1, 2, 2), (2, 1, 0), (3, 3, 0)]
    many = numbered(spark.range(5000).selectExpr("id", "id * 7919 % 5003 AS k"), "position", "k")
    write_delimited(many.select("position", "k"), out_dir + "/ranked", sort_by=["position"])
    rows = []
    for name in sorted(os.listdir(out_dir + "/ranked")):
        if name.endswith(".txt"):
            with open(f"{out_dir}/ranked/{name}") as f:
                rows += [tuple(map(int, x.split("\t"))) for x in f]
    assert rows == [(i + 1, k) for i, k in enumerate(sorted(i * 7919 % 5003 for i in range(5000)))]


def test_follow_line_degrees(spark):
    lines = ["100,7", "0100,7,8", "100,", "100", "100,x", "200,", "x,100", "99999999999999999900,1", "101,1"]
    got = degrees.follow_line_degrees(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(map(tuple, got.collect())) == [(100, 5, 3), (200, 1, 0)]


def test_busiest_day_of_made_up_follows(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(s, 1, start + dt.timedelta(hours=h)) for s, h in ((2, 9), (3, 32), (4, 33), (4, 50))]
    rows += [(s, rng.choice((7, 8)), start + dt.timedelta(minutes=30 * rng.randrange(300))) for s in range(10, 400)]
    rows += [(7, 7, start), (8, None, start), (9, 8, None)]
    found = degrees.follower_spikes(spark.createDataFrame(rows, "src bigint, dst bigint, created_at timestamp"))
    got = {r.id: (r.start, r.gained, r.followers) for r in found.select("id", F.unix_seconds("start").alias("start"), "gained", "followers").collect()}
    for account in (1, 7, 8):
        first = {}
        for s, d, t in rows:
            if d == account and s != d and t is not None:
                first[s] = min(t, first.get(s, t))
        times = sorted(first.values())
        gained = {t: sum(t <= x < t + dt.timedelta(hours=24) for x in times) for t in times}
        best = max(gained, key=lambda t: (gained[t], -t.timestamp()))
        assert got.pop(account) == (int(best.timestamp()), gained[best], len(times))
    assert not got


def test_next_words(spark):
    lines = [("a b  a b",), ("a c",), ("",), (None,), ("x",), ("z z z",), *[(f"q {w}",) for w in "gfedcba"]]
    got = sorted(map(tuple, text.next_words(spark.createDataFrame(lines, "line string")).collect()))
    assert got == [("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 1),
                   *[("q", i + 1, w, 1) for i, w in enumerate("abcde")], ("z", 1, "z", 2)]
