"""Small DataFrames for the tests."""


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")
