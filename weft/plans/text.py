"""Word-frequency queries over the ``text_lines`` table (``file, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import text as ops
from weft.tables import load

# DuckDB SQL stating the expected result, for the word queries, over a view ``text_lines``.
WHITESPACE_TOKENS_SQL = (
    "SELECT file, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines")

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({WHITESPACE_TOKENS_SQL}) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_SINGLE_SPACE_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines) GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file, word, count(*)::BIGINT AS n FROM ({WHITESPACE_TOKENS_SQL}) WHERE word <> ''
GROUP BY file, word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS position, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""

DISTINCT_WORDS_SQL = f"SELECT count(*)::DOUBLE AS words FROM ({WORD_COUNT_SQL})"


def lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "text_lines").select("file", "line")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count(lines(spark, root))


def word_count_single_space(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_single_space(lines(spark, root))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_by_file(lines(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_words(lines(spark, root), 100)
