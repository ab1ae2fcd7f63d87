"""Positions of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.scratch import Scratch

# Bits that monotonically_increasing_id has for the row within its partition.
_ROW_BITS = 33


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, as column ``name``.

    The rows are sorted by ranges and stored; each task numbers its own range,
    and the sizes of the ranges before it are added.  So no task holds more
    than a range, and only one row for each range is summed in one place.
    """
    at = F.monotonically_increasing_id()
    placed = Scratch(df.sparkSession, "order").keep(df.orderBy(*order).select("*", at.alias("_at")))
    of = F.shiftright("_at", _ROW_BITS)
    sizes = placed.groupBy(of.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    row = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(starts), of == F.col("_range")).select(
        *[F.col(c) for c in df.columns], (F.col("_before") + row + 1).alias(name))
