"""Labelled rows for the classifiers, and the split into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document never teaches a model: every fifth by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents that are not held
    out, the same ones for the same tables.

    Rows without a label or an id are left out; a document that is labelled
    more than once counts once, with its highest label.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("id")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("id", "text", "label"))
