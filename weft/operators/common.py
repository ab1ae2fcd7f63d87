"""Small shared building blocks: top-k reports and size-checked broadcasts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by an explicit request.
DEFAULT_BROADCAST_ROWS = 2_000_000


def top_k(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no task sees more than that.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it (memory, spilling to disk).

    Used for intermediate tables that several branches of one plan consume
    in different shapes, where Spark cannot reuse one exchange for all of
    them.  The kept table has measured sizes, so the planner can still
    choose broadcasts from it; a lost executor recomputes its part from the
    short lineage (one scan and one aggregation).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Only counts leave the
    tasks; call it on a stored or kept table, where counting is cheap."""
    return df.count() <= max_rows


def maybe_broadcast(df: DataFrame, wanted: bool, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when asked and its size is proven small;
    otherwise leave the join strategy to the planner (shuffle join)."""
    if wanted and fits(df, max_rows):
        return F.broadcast(df)
    return df


# Rows of one key on either side of a join that one task takes before the key
# is split into slices.
DEFAULT_SLICE_ROWS = 20_000


def _hot_keys(df: DataFrame, key: str, slice_rows: int, name: str) -> DataFrame:
    """Keys with more than ``slice_rows`` rows and the slices they need."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") > slice_rows)
            .select(key, F.ceil(F.col("_n") / F.lit(slice_rows)).cast("int").alias(name)))


def salted_join(left: DataFrame, right: DataFrame, key: str,
                slice_rows: int = DEFAULT_SLICE_ROWS, tasks: int | None = None) -> DataFrame:
    """Inner join on ``key`` that splits hot keys across tasks.

    The rows of a key are cut into slices of about ``slice_rows`` on each side,
    by a hash of the row, and every left slice meets every right slice in a
    group of its own.  So each pair of rows meets exactly once, as in the plain
    join, and no group yields more than about ``slice_rows`` squared rows,
    whichever side the key is hot on.  A slice is copied once for each slice of
    the other side.  The hot-key table has at most ``rows / slice_rows`` rows
    for each side; adaptive execution broadcasts it from its measured size.
    The groups are dealt to ``tasks`` tasks, by default to as many as the size
    of the two sides asks for; set it where they yield far more rows than that.
    """
    hot = (_hot_keys(left, key, slice_rows, "_ln")
           .join(_hot_keys(right, key, slice_rows, "_rn"), key, "full"))

    def sliced(df: DataFrame, own: str, own_slices: str, other: str, other_slices: str) -> DataFrame:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        n_own, n_other = (F.coalesce(c, F.lit(1)) for c in (own_slices, other_slices))
        cut = (df.join(hot, key, "left")
               .withColumn(own, F.pmod(row_hash, n_own).cast("int"))
               .withColumn(other, F.explode(F.sequence(F.lit(0), n_other - 1)))
               .drop("_ln", "_rn"))
        return cut.repartition(tasks, key, "_l", "_r") if tasks else cut

    return (sliced(left, "_l", "_ln", "_r", "_rn")
            .join(sliced(right, "_r", "_rn", "_l", "_ln"), [key, "_l", "_r"]).drop("_l", "_r"))
