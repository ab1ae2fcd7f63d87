"""Approximate queries and recommendations over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import recommend, sketches
from weft.operators.degrees import follower_count
from weft.operators.text import tokens
from weft.plans.followers import edges, nodes
from weft.plans.text import lines

QUANTILES = (0.5, 0.9, 0.99, 0.999)

# DuckDB SQL stating the expected result, for who_to_follow over a view ``follow_edges``.
WHO_TO_FOLLOW_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst),
sc AS (SELECT p.src AS a, q.dst AS b, count(*) AS score FROM s p JOIN s q ON p.dst = q.src
       WHERE p.src <> q.dst AND NOT EXISTS (SELECT 1 FROM s f WHERE f.src = p.src AND f.dst = q.dst)
       GROUP BY p.src, q.dst),
r AS (SELECT a, b, score, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS position FROM sc)
SELECT a, position::INTEGER AS position, b, score::BIGINT AS score FROM r WHERE position <= 10
"""


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct(tokens(lines(spark, root)), "word", name="words")


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_items(tokens(lines(spark, root)), "word", 100)


def approx_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_triangle_count(edges(spark, root))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    counts = follower_count(edges(spark, root), nodes(spark, root))
    return sketches.approx_quantiles(counts, "followers", list(QUANTILES), 10000)


def approx_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root).where(F.col("dst").isNotNull()).select(F.col("dst").alias("id"), "src")
    return sketches.approx_distinct_by(e, "id", "src", name="followers")


def similar_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    return recommend.similar_accounts(edges(spark, root))


def who_to_follow(spark: SparkSession, root: str) -> DataFrame:
    return recommend.who_to_follow(edges(spark, root))
