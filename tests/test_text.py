from frames import lines_df

from weft.operators.text import top_words, word_count, word_count_by_file, word_count_single_space

CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    (" a  b ", ["a", "b"], ["", "a", "", "b"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("x\x0by", ["x\x0by"], ["x\x0by"]),
    ("a \r", ["a"], ["a", "\r"]),
    # composed and decomposed forms differ; a no-break space joins a token
    ("caf\u00e9 cafe\u0301\u00a0x", ["caf\u00e9", "cafe\u0301\u00a0x"], ["caf\u00e9", "cafe\u0301\u00a0x"]),
    ("　a\f", ["　a"], ["　a\f"]),
]


def _counts(tokens):
    out = {}
    for t in tokens:
        out[t] = out.get(t, 0) + 1
    return out


def test_each_line_alone(spark):
    for line, by_space_runs, by_single_space in CASES:
        df = lines_df(spark, [line])
        assert {r.word: r.n for r in word_count(df).collect()} == _counts(by_space_runs), repr(line)
        assert {r.word: r.n for r in word_count_single_space(df).collect()} == _counts(by_single_space), repr(line)


def test_all_lines_together(spark):
    df = lines_df(spark, [c[0] for c in CASES] * 3)
    by_space_runs = [t for c in CASES for t in c[1]] * 3
    by_single_space = [t for c in CASES for t in c[2]] * 3
    assert {r.word: r.n for r in word_count(df).collect()} == _counts(by_space_runs)
    assert {r.word: r.n for r in word_count_single_space(df).collect()} == _counts(by_single_space)


def test_by_file_sums_to_total(spark):
    df = spark.createDataFrame([("f1", "a b a"), ("f2", "a c"), ("f2", "")], "file string, line string")
    got = {(r.file, r.word): r.n for r in word_count_by_file(df).collect()}
    assert got == {("f1", "a"): 2, ("f1", "b"): 1, ("f2", "a"): 1, ("f2", "c"): 1}


def test_top_words_ties_by_code_point(spark):
    df = lines_df(spark, ["b a B é a b", "e"])
    rows = top_words(df, 3).collect()
    assert [(r.position, r.word, r.n) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]
