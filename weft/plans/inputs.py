"""Inputs of submitted jobs: text files or stored tables at any location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.sources.edges import parse_int_edges, parse_ranks
from weft.sources.text import read_lines

EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
RANK_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("rank", T.DoubleType())])


def read_table(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a table in any format Spark reads."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_edge_input(spark: SparkSession, path: str, fmt: str = "text", target: str = "required") -> DataFrame:
    """``src, dst`` as integers: ``src,dst`` text lines, or a table.  ``target``
    says whether a line needs its second field (see ``parse_int_edges``)."""
    if fmt == "text":
        return parse_int_edges(read_lines(spark, path), target=target)
    return spark.read.schema(EDGE_SCHEMA).format(fmt).load(path).select("src", "dst")


def read_rank_input(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """``id, rank``: ``id,rank`` text lines, or a table."""
    if fmt == "text":
        return parse_ranks(read_lines(spark, path))
    return spark.read.schema(RANK_SCHEMA).format(fmt).load(path).select("id", "rank")


def read_node_text_ids(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Node ids as text: each line of a node file, or ``id`` of a table in
    plain decimal."""
    if fmt == "text":
        return read_lines(spark, path).select(F.col("line").alias("id"))
    return spark.read.format(fmt).load(path).select(F.col("id").cast("string").alias("id"))
