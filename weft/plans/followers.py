"""Follower and degree queries over ``follow_edges`` and ``user_nodes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import degrees as ops
from weft.tables import load

# DuckDB SQL stating the expected result, over views ``follow_edges`` and ``user_nodes``.
FOLLOWER_COUNT_SQL = """
SELECT n.id, coalesce(c.followers, 0)::BIGINT AS followers
FROM (SELECT DISTINCT id FROM user_nodes) n
LEFT JOIN (SELECT dst, count(*) AS followers FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst) c
  ON c.dst = n.id
"""

DEGREE_COUNT_BY_SRC_SQL = """
SELECT src AS id, count(*)::BIGINT AS degree FROM follow_edges WHERE src % 100 = 0 GROUP BY src
"""

DEGREE_COUNT_BY_DST_SQL = """
SELECT dst AS id, count(*)::BIGINT AS degree FROM follow_edges WHERE dst % 100 = 0 GROUP BY dst
"""

DEGREE_COUNT_FILTER_DST_SQL = """
SELECT src AS id, count(*)::BIGINT AS degree FROM follow_edges WHERE dst % 100 = 0 GROUP BY src
"""

DEGREE_COUNT_NON_NULL_SQL = """
SELECT src AS id, count(dst)::BIGINT AS degree FROM follow_edges WHERE src % 100 = 0 GROUP BY src
"""

IN_OUT_DEGREE_SQL = """
SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM follow_edges WHERE dst IS NOT NULL
  UNION ALL SELECT dst, 0, 1 FROM follow_edges WHERE dst IS NOT NULL) GROUP BY id
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT followers, count(*)::BIGINT AS accounts FROM ({FOLLOWER_COUNT_SQL}) GROUP BY followers
"""

UNLISTED_TARGETS_SQL = """
SELECT dst AS id, count(*)::BIGINT AS records FROM follow_edges
WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM user_nodes) GROUP BY dst
"""

DISTINCT_FOLLOWERS_SQL = """
SELECT dst AS id, count(DISTINCT src)::BIGINT AS followers FROM follow_edges
WHERE dst IS NOT NULL AND src <> dst GROUP BY dst
"""

TOP_FOLLOWED_SQL = f"""
SELECT (row_number() OVER (ORDER BY followers DESC, id))::INTEGER AS position, id, followers
FROM ({DISTINCT_FOLLOWERS_SQL}) ORDER BY followers DESC, id LIMIT 100
"""


def edges(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "follow_edges").select("src", "dst")


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "user_nodes").select("id")


def follower_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.follower_count(edges(spark, root), nodes(spark, root))


def degree_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.degree_count(edges(spark, root), key="src")


def degree_count_by_dst(spark: SparkSession, root: str) -> DataFrame:
    return ops.degree_count(edges(spark, root), key="dst")


def degree_count_filter_dst(spark: SparkSession, root: str) -> DataFrame:
    return ops.degree_count(edges(spark, root), key="src", filter_on="dst")


def degree_count_non_null(spark: SparkSession, root: str) -> DataFrame:
    return ops.degree_count_non_null(edges(spark, root))


def in_out_degree(spark: SparkSession, root: str) -> DataFrame:
    return ops.in_out_degree(edges(spark, root))


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.degree_histogram(follower_count(spark, root))


def unlisted_targets(spark: SparkSession, root: str) -> DataFrame:
    return ops.unlisted_targets(edges(spark, root), nodes(spark, root))


def top_followed(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_followed(edges(spark, root), 100)
