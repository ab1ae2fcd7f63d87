"""A search index of text lines, stored so that a word is found in few files.

The index is written in word order.  Beside it lies a small directory with the
first and last word of every file, so a lookup opens only the files whose span
holds the word, and in these Parquet's statistics skip the other row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.text import tokens

INDEX_SCHEMA = "word string, file string, lines array<int>"


def inverted_index(lines: DataFrame) -> DataFrame:
    """``word, file, lines`` from ``file, line_no, line``: the ascending numbers of
    the lines of a file that hold the word, each once."""
    return (tokens(lines, keep=("file", "line_no")).groupBy("word", "file")
            .agg(F.sort_array(F.collect_set("line_no")).alias("lines")))


def write_index(lines: DataFrame, path: str) -> None:
    """Store the index of ``lines`` in the new folder ``path``.

    A word that occurs in very many files is spread over several files of the
    index.  The directory is written last: an index without one is unfinished.
    """
    ordered = inverted_index(lines).repartitionByRange("word", "file").sortWithinPartitions("word", "file")
    ordered.write.parquet(f"{path}/words")
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    spans = (lines.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{path}/words")
             .groupBy(name.alias("name")).agg(F.min("word").alias("first"), F.max("word").alias("last")))
    spans.coalesce(1).write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index: ``word, file, lines``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/words")


def look_up(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """The index rows of ``words``, read from the files that can hold them."""
    spans = spark.read.schema("name string, first string, last string").parquet(f"{path}/directory")
    wanted = F.exists(F.array(*[F.lit(w) for w in words]), lambda w: (w >= F.col("first")) & (w <= F.col("last")))
    files = [f"{path}/words/{r['name']}" for r in spans.where(wanted).select("name").collect()]
    if not files:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(*files).where(F.col("word").isin(*words))
