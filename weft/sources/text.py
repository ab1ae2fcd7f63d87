"""Readers for line-oriented text files.

Lines are split at line feeds only (``lineSep='\\n'``), so a carriage
return before the newline stays part of the line, exactly as it was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], with_file: bool = False,
               col: str = "line") -> DataFrame:
    """Lines of a file, folder or list of them (local, HDFS or object-store
    URIs): column ``line``, plus ``file`` when ``with_file``."""
    df = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", col)
    if with_file:
        df = df.select(F.input_file_name().alias("file"), col)
    return df


def read_line_table(spark: SparkSession, path: str, fmt: str = "text", col: str = "line") -> DataFrame:
    """Lines from text files (``fmt='text'``) or from a table column ``col``
    in any format Spark reads (``'parquet'``, ``'orc'``, ...)."""
    if fmt == "text":
        return read_lines(spark, path, col=col)
    return spark.read.format(fmt).load(path).select(col)
