import os

import pytest
from frames import lines_df

from weft.sinks.text import write_csv, write_delimited, write_formatted
from weft.sources.edges import (parse_int_edges, parse_ranks, parse_string_edges, read_edges,
                                read_nodes, read_ranks)
from weft.sources.text import read_lines


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("".join(x + "\n" for x in lines))
    return folder


def test_int_edges(spark):
    good = ["1,2", "1,2,", "1,2,3", "1,02", " 7,8", "+5,-6", "9,10\r", "000000000000000000001,2"]
    rows = [tuple(r) for r in parse_int_edges(lines_df(spark, good)).collect()]
    assert rows == [(1, 2), (1, 2), (1, 2), (1, 2), (7, 8), (5, -6), (9, 10), (1, 2)]
    # made-up malformed lines, one per case
    for bad in ["1,", "1", "", ",2", "x,2", "1;2", '"1","2"', "１,2", "99999999999999999999,1", "src,dst"]:
        df = parse_int_edges(lines_df(spark, ["1,2", bad]))
        with pytest.raises(Exception, match="malformed edge line"):
            df.collect()
        with pytest.raises(Exception, match="malformed edge line"):
            df.count()
    kept = parse_int_edges(lines_df(spark, ["1,2", "1,", "x,3"]), on_bad="null").collect()
    assert [(r.good, r.src, r.dst) for r in kept] == [(True, 1, 2), (False, None, None), (False, None, None)]


def test_string_edges(spark):
    lines = ["1,2", "1,2,", "1,2,3", "1,", "1", "", ",2", "1,02", "x,2", " 1, 2 ", "1,2\r", "1,2,\r"]
    dropped = [tuple(r) for r in parse_string_edges(lines_df(spark, lines), on_bad="drop").collect()]
    assert dropped == [("1", "2"), ("1", "2"), ("", "2"), ("1", "02"), ("x", "2"), (" 1", " 2 "), ("1", "2\r")]
    with pytest.raises(Exception, match="without a second field"):
        parse_string_edges(lines_df(spark, lines), on_bad="fail").count()
    ok = parse_string_edges(lines_df(spark, ["1,2", ",2", " a,b", "1,02,3", "1,,3"]), on_bad="fail")
    assert [tuple(r) for r in ok.collect()] == [("1", "2"), ("", "2"), (" a", "b"), ("1", "02"), ("1", "")]


def test_file_readers_keep_carriage_returns(spark, out_dir):
    folder = _write_text(os.path.join(out_dir, "e"), "part-0.txt", ["1,2", "3,4\r", "5,6,7"])
    assert sorted(tuple(r) for r in read_edges(spark, folder).collect()) == [(1, 2), (3, 4), (5, 6)]
    text = sorted(r.dst for r in read_edges(spark, folder, id_type="string", on_bad="drop").collect())
    assert text == ["2", "4\r"]
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["1,2", "3,4\r", "5,6,7"]
    nodes = _write_text(os.path.join(out_dir, "n"), "n.txt", ["1", "2", "2"])
    assert sorted(r.id for r in read_nodes(spark, nodes).collect()) == [1, 2, 2]
    bad_nodes = _write_text(os.path.join(out_dir, "bn"), "n.txt", ["1", "x"])
    with pytest.raises(Exception):
        read_nodes(spark, bad_nodes).collect()
    ranks = _write_text(os.path.join(out_dir, "r"), "r.txt", ["1,1.0E-8", "2,0.25", "0,0"])
    assert sorted(tuple(r) for r in read_ranks(spark, ranks).collect()) == [(0, 0.0), (1, 1e-8), (2, 0.25)]
    with pytest.raises(Exception, match="malformed rank line"):
        parse_ranks(lines_df(spark, ["1,2,3"])).collect()


def test_writer_round_trips(spark, out_dir):
    counts = spark.createDataFrame([("a,b", 2), ("x\ty", 1), ("", 3), ("q\r", 4)], "word string, n bigint")
    tab = os.path.join(out_dir, "tab")
    write_delimited(counts.where("word NOT LIKE '%\t%'"), tab, "\t")
    assert sorted(r.line for r in read_lines(spark, tab).collect()) == sorted(["a,b\t2", "\t3", "q\r\t4"])
    with pytest.raises(Exception):
        write_delimited(counts, tab, "\t")
    tup = os.path.join(out_dir, "tup")
    write_formatted(counts, tup, "(%s,%s)")
    from weft.plans.jobs import read_tuples
    back = sorted(tuple(r) for r in read_tuples(spark, tup, "word", "n").collect())
    assert back == sorted(tuple(r) for r in counts.collect())
    csv = os.path.join(out_dir, "csv")
    degrees = spark.createDataFrame([(100, 0), (-200, 3)], "id bigint, degree bigint")
    write_csv(degrees, csv)
    assert sorted(tuple(r) for r in spark.read.schema("id bigint, degree bigint").csv(csv).collect()) == [
        (-200, 3), (100, 0)]
    report = os.path.join(out_dir, "report")
    ranks = spark.createDataFrame([(1, 1e-8), (2, 0.1 + 0.2), (0, 0.0)], "id bigint, rank double")
    write_formatted(ranks, report, "%s,New Rank: %s")
    from weft.plans.jobs import read_rank_report
    assert sorted(tuple(r) for r in read_rank_report(spark, report).collect()) == [
        (0, 0.0), (1, 1e-8), (2, 0.1 + 0.2)]
