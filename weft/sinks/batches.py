"""A table of streaming batches that holds every batch exactly once.

A batch is written to a folder of its own, and only then listed in the table's
log.  A batch that is replayed after a stop is skipped when the log has it; if
the stop came before the log entry, the unfinished folder is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LOG = "batch_id bigint, path string, whole boolean"


def stored_batches(spark: SparkSession, table: str) -> list[Row]:
    """The log in batch order: ``batch_id, path, whole``."""
    try:
        rows = spark.read.schema(_LOG).json(f"{table}/log").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(rows, key=lambda r: (r["batch_id"], r["whole"]))


def store_batch(batch: DataFrame, batch_id: int, table: str, whole: bool = False) -> None:
    """Write a batch and list it; ``whole`` marks one that replaces all before it."""
    path = f"{table}/batches/{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(path)
    entry = batch.sparkSession.createDataFrame([(batch_id, path, whole)], _LOG)
    entry.coalesce(1).write.mode("append").json(f"{table}/log")


def append_batches(table: str):
    """A ``foreachBatch`` function that adds each batch's rows to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if all(r["batch_id"] != batch_id for r in stored_batches(batch.sparkSession, table)):
            store_batch(batch, batch_id, table)
    return write


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all listed batches."""
    return spark.read.parquet(*[r["path"] for r in stored_batches(spark, table)])


def upsert_batches(table: str, key: str, value: str, compact_every: int = 20):
    """A ``foreachBatch`` function that sets ``value`` for each batch's keys.

    Every ``compact_every`` batches the whole table is written anew, so a read
    meets one full copy and at most that many batches of changes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = stored_batches(spark, table)
        if any(r["batch_id"] == batch_id for r in log):
            return
        store_batch(batch.select(key, value, F.lit(batch_id).cast("bigint").alias("batch_id")), batch_id, table)
        changes = len(log) + 1 - max((i + 1 for i, r in enumerate(log) if r["whole"]), default=0)
        if changes >= compact_every:
            full = keyed_table(spark, table, key, value).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            store_batch(full, batch_id, table, whole=True)
    return write


def keyed_table(spark: SparkSession, table: str, key: str, value: str) -> DataFrame:
    """The newest value of every key in a table of :func:`upsert_batches`."""
    log = stored_batches(spark, table)
    start = max((i for i, r in enumerate(log) if r["whole"]), default=0)
    return (spark.read.parquet(*[r["path"] for r in log[start:]])
            .groupBy(key).agg(F.max_by(value, "batch_id").alias(value)))
