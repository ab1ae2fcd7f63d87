"""Numbers for rows: their place in an order, and what tells apart rows that share an id."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import stored

NO_ID = -(1 << 63)
_IN_PARTITION = 33  # bits that monotonically_increasing_id has for the row in its partition


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``number``, from 0 on in ascending ``order``.

    The rows are sorted by ranges, each task numbers its own, and the sizes of
    the ranges before are added, so no task holds more than its range.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at_", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("at_", _IN_PARTITION)
    sizes = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part_ bigint, before_ bigint")
    return rows.join(F.broadcast(starts), part == F.col("part_")).select(
        *df.columns, (F.col("before_") + F.col("at_").bitwiseAND(F.lit((1 << _IN_PARTITION) - 1))).alias("number"))


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc``, an id that is never null, and ``tag``, so that two
    rows have the same ``doc`` and ``tag`` only if id and text are equal.

    ``tag`` is 0 where an id has one text.  All texts of the other ids are
    numbered in a stored table, which is small unless many rows share ids.
    """
    docs = docs.select("*", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
                       F.md5(F.coalesce("text", F.lit(""))).alias("digest_"))
    several = stored(docs.groupBy("doc").agg(F.min("digest_").alias("low"), F.max("digest_").alias("high"))
                     .where("low < high").select("doc"), "shared-ids")
    texts = docs.select("doc", "digest_").join(several, "doc", "left_semi").distinct()
    tags = stored(numbered(texts, "doc", "digest_").withColumnRenamed("number", "tag_"), "tags")
    return (docs.join(tags, ["doc", "digest_"], "left").withColumn("tag", F.coalesce("tag_", F.lit(0).cast("bigint")))
            .drop("digest_", "tag_"))
