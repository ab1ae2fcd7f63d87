import datetime as dt

from weft.streaming import jobs

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)
M = dt.timedelta(minutes=1)


def _write_files(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


FOLLOW = "src bigint, dst bigint, created_at timestamp, ingested_at timestamp, client string"


def test_dedup_keeps_first_delivery(spark, out_dir):
    # made-up follow records, delivered in two files
    src = out_dir + "/in"
    # the same record twice in one file and again in a later file
    _write_files(spark, src, [
        [(1, 2, T0, T0 + 5 * M, "web"), (1, 2, T0, T0 + 2 * M, "web"), (1, None, None, T0, None)],
        [(1, 2, T0, T0 + 90 * M, "ios"), (1, None, None, T0 + 9 * M, None), (3, 4, T0, T0 + 9 * M, "api")],
    ], FOLLOW)
    got = sorted((tuple(r) for r in jobs.stream_dedup_follows(spark, src, out_dir + "/sink", out_dir + "/ck")
                  .collect()), key=lambda r: (r[0], r[1] or 0))
    assert got == [(1, None, None, T0), (1, 2, T0, T0 + 2 * M), (3, 4, T0, T0 + 9 * M)]


def test_hourly_windows_and_late_rows(spark, out_dir):
    # made-up follow records; the last two files are end-of-input markers
    src = out_dir + "/in"
    h = dt.timedelta(hours=1)
    _write_files(spark, src, [
        [(1, 9, T0 + 10 * M, T0 + 12 * M, "web"), (2, 9, T0 + 20 * M, T0 + 30 * M, "web")],
        [(3, 9, T0 + 30 * M, T0 + 2 * h, "web"), (4, 9, T0 + 40 * M, T0 + 2 * h + M, "web"),
         (7, 9, T0 + 900 * h, T0 + 2 * h, "api")],  # dated in the future, closes nothing
        [(8, 7, T0 + 2 * h, T0 + 2 * h + 5 * M, "web")],
        [(5, 8, T0 + 3 * h, T0 + 3 * h, "web"), (6, None, T0 + 3 * h, T0 + 3 * h, "web")],
        [(-1, -1, T0 + 50 * h, T0 + 980 * h, None)],
        [(-1, -1, T0 + 51 * h, T0 + 981 * h, None)],
    ], FOLLOW)
    out = jobs.stream_hourly_new_followers(spark, src, out_dir + "/sink", out_dir + "/late", out_dir + "/ck",
                                           files_per_trigger=1)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(7, T0 + 2 * h, 1), (8, T0 + 3 * h, 1), (9, T0, 3), (9, T0 + 900 * h, 1)]
    late = sorted(r.src for r in spark.read.parquet(out_dir + "/late").collect())
    assert late == [-1, -1, 4]


def test_windows_are_counted_by_spark_and_closed_by_any_row(spark, out_dir, monkeypatch):
    # made-up follow records; the rows that close the first windows have no target or no time
    from pyspark.sql.group import GroupedData

    def by_python(*_):
        raise AssertionError("a call of Python for every window takes hours on large tables")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", by_python)
    h = dt.timedelta(hours=1)
    for name, closing in (("target", (1, None, T0 + 9 * h, T0 + 9 * h, "web")), ("time", (1, 2, None, T0 + 9 * h, "web"))):
        src, out = f"{out_dir}/{name}", f"{out_dir}/{name}-"
        _write_files(spark, src, [[(1, 5, T0, T0, "web"), (2, 5, T0 + M, T0 + 2 * h, "web"), (3, 6, T0, T0, "web")], [closing]], FOLLOW)
        got = jobs.stream_hourly_new_followers(spark, src, out + "sink", out + "late", out + "ck", files_per_trigger=1)
        assert sorted(tuple(r) for r in got.collect()) == [(5, T0, 2), (6, T0, 1)]


def test_counts_and_parse(spark, out_dir):
    # made-up text and raw edge lines
    lines = "line_id bigint, file string, line_no int, line string"
    _write_files(spark, out_dir + "/text", [[(1, "f", 1, "a b a")], [(2, "f", 2, "b\tc ")]], lines)
    words = {r.word: r.n for r in jobs.stream_word_count(spark, out_dir + "/text", out_dir + "/wt",
                                                         out_dir + "/wck").collect()}
    assert words == {"a": 2, "b": 2, "c": 1}
    raw = "file string, line_no bigint, line string"
    _write_files(spark, out_dir + "/raw", [[("f", 1, "1,2"), ("f", 2, "x")], [("f", 3, " 3,4,")]], raw)
    parsed = sorted(tuple(r) for r in jobs.stream_edge_line_parse(
        spark, out_dir + "/raw", out_dir + "/good", out_dir + "/bad", out_dir + "/pck").collect())
    assert parsed == [("f", 1, True, 1, 2), ("f", 2, False, None, None), ("f", 3, True, 3, 4)]


def test_restarts_and_replayed_batches_count_once(spark, out_dir):
    # made-up text lines, arriving before and after a stop
    from weft.sinks.batches import keyed_table, stored_batches, upsert_batches
    lines = "line_id bigint, file string, line_no int, line string"
    args = (spark, out_dir + "/text", out_dir + "/words", out_dir + "/ck")
    _write_files(spark, out_dir + "/text", [[(1, "f", 1, "a b a")]], lines)
    jobs.stream_word_count(*args)
    _write_files(spark, out_dir + "/text", [[(2, "f", 2, "a c")]], lines)
    assert {r.word: r.n for r in jobs.stream_word_count(*args).collect()} == {"a": 3, "b": 1, "c": 1}
    last = stored_batches(spark, out_dir + "/words")[-1].batch_id
    write = upsert_batches(out_dir + "/words", "word", "n", compact_every=3)
    changed = spark.createDataFrame([("a", 9)], "word string, n bigint")
    write(changed, last)
    write(changed, last + 1)
    write(changed, last + 1)
    log = stored_batches(spark, out_dir + "/words")
    assert [r.whole for r in log] == [False, False, False, True]
    assert {r.word: r.n for r in keyed_table(spark, out_dir + "/words", "word", "n").collect()} == {
        "a": 9, "b": 1, "c": 1}
