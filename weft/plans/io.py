"""Reader and writer queries: parsing the raw edge lines and round trips
through each text writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import degrees, ranks, text
from weft.plans.jobs import COUNT_SCHEMA, read_rank_report
from weft.session import new_work_path
from weft.sinks.text import write_csv as csv_sink
from weft.sinks.text import write_delimited, write_formatted
from weft.sources.edges import parse_string_edges, read_edges, read_nodes, read_ranks
from weft.sources.text import read_lines
from weft.tables import load

# DuckDB SQL stating the expected result, over a view ``edge_lines``.
READ_EDGES_STRING_DROP_SQL = """
SELECT file, line_no, split_part(line, ',', 1) AS src, split_part(line, ',', 2) AS dst
FROM edge_lines WHERE regexp_matches(line, '^[^,]*,[^,]+,*$')
"""


def edge_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "edge_lines").select("file", "line_no", "line")


def read_edges_string_drop(spark: SparkSession, root: str) -> DataFrame:
    return parse_string_edges(edge_lines(spark, root), on_bad="drop")


def read_text_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Text edges from headerless edge files; fails on a line without a second
    field."""
    return read_edges(spark, path, id_type="string", on_bad="fail")


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Integer edges from headerless edge files; fails on a bad line."""
    return read_edges(spark, path, id_type="long", on_bad="fail")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, split at line feeds only."""
    return read_lines(spark, path)


def read_inferred_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV edges with column types inferred from the data."""
    return read_edges(spark, path, infer=True)


def read_node_files(spark: SparkSession, path: str) -> DataFrame:
    return read_nodes(spark, path)


def read_rank_files(spark: SparkSession, path: str) -> DataFrame:
    return read_ranks(spark, path)


def write_counts_tab(spark: SparkSession, root: str) -> DataFrame:
    """Word counts written as ``word<TAB>n`` and the written lines read back."""
    out = new_work_path(spark, "counts_tab")
    write_delimited(text.word_count(load(spark, root, "text_lines")), out, "\t")
    return read_lines(spark, out)


def write_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Degree counts written as ``(id,degree)`` and the lines read back."""
    out = new_work_path(spark, "tuples")
    write_formatted(degrees.degree_count(load(spark, root, "follow_edges")), out, "(%s,%s)")
    return read_lines(spark, out)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Non-null degree counts as headerless CSV, read back with a schema."""
    out = new_work_path(spark, "degree_csv")
    csv_sink(degrees.degree_count_non_null(load(spark, root, "follow_edges")), out)
    return spark.read.schema(COUNT_SCHEMA).csv(out)


def write_rank_report(spark: SparkSession, root: str) -> DataFrame:
    """Count-based ranks written as ``id,New Rank: rank`` and parsed back."""
    out = new_work_path(spark, "rank_report")
    step = ranks.rank_step_by_count(load(spark, root, "web_links"), load(spark, root, "page_ranks"))
    write_formatted(step, out, "%s,New Rank: %s")
    return read_rank_report(spark, out)

# The lines each writer produces (DuckDB), over the stored tables.
WRITE_COUNTS_TAB_SQL = """
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
"""

WRITE_TUPLES_SQL = """
SELECT '(' || CAST(src AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM follow_edges WHERE src % 100 = 0 GROUP BY src
"""
