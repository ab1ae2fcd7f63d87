"""Submitted jobs, started as from the command line on small text files."""

import os

import pytest

from weft.plans import jobs


def _run(spark, out_dir, job, *inputs):
    paths = []
    for i, lines in enumerate(inputs):
        folder = os.path.join(out_dir, f"{job}-{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w", newline="") as f:
            f.write("".join(x + "\n" for x in lines))
        paths.append(folder)
    out = os.path.join(out_dir, f"{job}-out")
    assert jobs.main([job, *paths, out]) == 0
    return sorted(r.value for r in spark.read.text(out).collect())


def test_degrees_accept_a_missing_target(spark, out_dir):
    lines = ["100,2", "100,", "100", "200,", "7,1"]
    assert _run(spark, out_dir, "degree-count", lines + ["100,x"]) == ["(100,4)", "(200,1)"]
    assert _run(spark, out_dir, "degree-count-dataset", lines) == ["100,1", "200,0"]
    with pytest.raises(Exception, match="malformed edge line"):
        _run(spark, out_dir + "/bad", "degree-count-dataset", ["100,x"])


def test_other_jobs_read_text(spark, out_dir):
    assert _run(spark, out_dir, "word-count", ["a b", "a"]) == ["a\t2", "b\t1"]
    assert _run(spark, out_dir, "follower-count", ["1", "2"], ["1,2", "3,2,", "1,"]) == ["1\t0", "2\t2"]
    assert _run(spark, out_dir, "triangle-edges", ["1,2", "2,3", "3,1"]) == ["6,2"]
    assert _run(spark, out_dir, "initial-ranks", ["1,2", "2,0"]) == ["0,0.0", "1,0.5", "2,0.5"]
    ranks = _run(spark, out_dir, "rank-by-mass", ["1,2", "1,3", "2,3", "2,0", "3,0", "4,1"],
                 ["1,0.4", "2,0.3", "3,0.2", "5,0.1"])
    assert [round(float(x.split(",")[1]), 9) for x in ranks] == [0.35125, 0.27625]
