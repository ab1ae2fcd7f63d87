"""Synthetic inputs for the rank jobs, generated in parallel by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ranks import DANGLING


def chain_graph(spark: SparkSession, k: int, partitions: int | None = None) -> DataFrame:
    """``k`` chains of ``k`` pages: page ``p`` links to ``p + 1``, and the
    last page of each chain (a multiple of ``k``) links to the dangling
    marker ``0``: ``src, dst``.  Pages ``1 .. k*k`` are generated by
    ``spark.range``, so no data passes through the driver."""
    ids = spark.range(1, k * k + 1, numPartitions=partitions)
    return ids.select(F.col("id").alias("src"),
                      F.when(F.col("id") % k == 0, F.lit(DANGLING)).otherwise(F.col("id") + 1)
                      .cast("bigint").alias("dst"))


def initial_ranks(spark: SparkSession, k: int, partitions: int | None = None) -> DataFrame:
    """``1/k^2`` for pages ``1 .. k*k`` plus the dummy row ``(0, 0.0)``."""
    ids = spark.range(0, k * k + 1, numPartitions=partitions)
    return ids.select("id", F.when(F.col("id") == DANGLING, F.lit(0.0))
                      .otherwise(F.lit(1.0 / (k * k))).alias("rank"))
