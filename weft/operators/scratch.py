"""Intermediate tables of jobs that run in passes."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from weft.session import new_work_path


class Scratch:
    """Tables that one job writes to a new folder of the session's shared work
    folder.  A stored table cuts the lineage, survives lost executors and has
    a known size, so the planner can broadcast it when it is small.

    ``keep`` writes a table and reads it back; ``drop`` deletes tables that
    this object wrote and that no later step reads.  The last table of a job
    stays, since its result is read from it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_path(spark, name)
        self._kept: list[tuple[DataFrame, str]] = []
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self._written:05d}"
        self._written += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._kept.append((table, path))
        return table

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """The rows of several kept tables of one schema, read by one scan."""
        return self.spark.read.schema(tables[0].schema).parquet(*[p for t, p in self._kept if any(t is x for x in tables)])

    def drop(self, *tables: DataFrame) -> None:
        for path in [p for t, p in self._kept if any(t is x for x in tables)]:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
        self._kept = [(t, p) for t, p in self._kept if not any(t is x for x in tables)]


def let_go(spark: SparkSession) -> None:
    """Free the disk of shuffles that no table in use refers to.  Spark deletes
    them once its driver has collected the plans they belong to, which may
    otherwise be long after a round of large shuffles."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
