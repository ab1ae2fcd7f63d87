"""Account recommendations and similar-account search over follow edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.common import DEFAULT_SLICE_ROWS, materialize, salted_join

# Paths over a middle account that one task lists and counts, on average, and
# the follows of that account on either side that stay together.
TASK_PATHS, PATH_SLICE_ROWS = 2_000_000, 1_000


def follow_set(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` follows with a target, self-follows removed."""
    return (edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .select("src", "dst").distinct())


def who_to_follow(edges: DataFrame, k: int = 10, slice_rows: int = PATH_SLICE_ROWS,
                  task_paths: int = TASK_PATHS) -> DataFrame:
    """Up to ``k`` suggestions per account: ``a, position, b, score``.

    ``score`` is the number of accounts ``m`` with ``a -> m -> b``; accounts
    already followed and ``a`` itself are excluded; ties go to the smaller
    id.  There are many more such paths than follows, so they are counted
    first, and about ``task_paths`` of them go to each task; popular middle
    accounts are split into slices.  The paths of an account then meet its
    follows in one shuffle, after which they are counted and ranked in place.
    """
    s = materialize(follow_set(edges))
    first = s.select(F.col("src").alias("a"), F.col("dst").alias("m"))
    second = s.select(F.col("src").alias("m"), F.col("dst").alias("b"))
    ends = s.select(F.inline(F.array(F.struct(F.col("dst").alias("m"), F.lit(1).alias("before"), F.lit(0).alias("after")),
                                     F.struct(F.col("src").alias("m"), F.lit(0).alias("before"), F.lit(1).alias("after")))))
    through = ends.groupBy("m").agg((F.sum("before").cast("double") * F.sum("after")).alias("paths"))
    tasks = 1 + int((through.agg(F.sum("paths")).first()[0] or 0) // task_paths)
    paths = salted_join(first, second, "m", slice_rows, tasks).where(F.col("a") != F.col("b"))
    followed = s.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("known"))
    scores = (paths.select("a", "b", F.lit(False).alias("known")).unionByName(followed).repartition(tasks, "a")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("score"), F.max("known").alias("known")))
    w = Window.partitionBy("a").orderBy(F.col("score").desc(), F.col("b").asc())
    return (scores.where("NOT known").withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("a", F.col("position").cast("int").alias("position"), "b", "score"))


def follower_sets(edges: DataFrame, min_followers: int = 5) -> DataFrame:
    """Distinct followers other than the account itself, ``x, src``, for
    accounts with at least ``min_followers`` of them."""
    f = (edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .select(F.col("dst").alias("x"), "src").distinct())
    big = f.groupBy("x").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_followers)
    return f.join(big, "x")


def similar_candidates(f: DataFrame, threshold: float, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Pairs ``a < b`` of the follower sets ``f (x, src, size)`` that can have
    Jaccard similarity ``threshold``: ``a, b, size_a, size_b``.

    With each set ordered from its rarest follower to its commonest, two sets
    of that similarity share a follower among the first
    ``size - ceil(threshold * size) + 1`` of both (prefix filtering: Chaudhuri,
    Ganti and Kaushik, 2006).  So no pair is missed, and followers of very many
    accounts seldom bring pairs together; those that do are split across tasks.
    Pairs are dropped whose set sizes rule out the threshold, alone or with the
    places of the followers that they were found to share (Xiao, Wang, Lin and
    Yu, 2008).
    """
    follows = f.groupBy("src").agg(F.count(F.lit(1)).alias("follows"))
    place = F.row_number().over(Window.partitionBy("x").orderBy("follows", "src"))
    # The small allowance keeps rounding from shortening a prefix.
    prefix = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-6)) + 1
    rare = materialize(f.join(follows, "src").withColumn("place", place).where(F.col("place") <= prefix)
                       .select("src", "x", "size", "place"))
    sides = [rare.select("src", F.col("x").alias(of), F.col("size").alias(f"size_{of}"), F.col("place").alias(f"place_{of}")) for of in "ab"]
    # What two sets share after their last common rare follower fits in the rest of both.
    rest = F.least(*[F.col(f"size_{of}") - F.max(f"place_{of}") for of in "ab"])
    return (salted_join(*sides, "src", slice_rows)
            .where((F.col("a") < F.col("b"))
                   & (F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b")))
            .groupBy("a", "b", "size_a", "size_b").agg((F.count(F.lit(1)) + rest).alias("most"))
            .where(F.col("most") * (1 + threshold) >= F.lit(threshold) * (F.col("size_a") + F.col("size_b")) - F.lit(1e-6))
            .select("a", "b", "size_a", "size_b"))


def similar_accounts(edges: DataFrame, min_followers: int = 5, threshold: float = 0.5,
                     slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """All pairs ``a < b`` whose follower sets have Jaccard similarity at least
    ``threshold``: ``a, b, similarity``.

    The few pairs of :func:`similar_candidates` are checked exactly, by joining
    the smaller follower set against the larger.
    """
    f = materialize(follower_sets(edges, min_followers))
    cand = similar_candidates(f, threshold, slice_rows)
    # Expand each candidate by its smaller follower set and probe the other.
    small_is_a = F.col("size_a") <= F.col("size_b")
    probe = cand.select("a", "b", "size_a", "size_b",
                        F.when(small_is_a, F.col("a")).otherwise(F.col("b")).alias("x"),
                        F.when(small_is_a, F.col("b")).otherwise(F.col("a")).alias("y"))
    expanded = probe.join(f.select("x", "src"), "x")
    other = f.select(F.col("x").alias("y"), "src", F.lit(1).alias("hit"))
    inter = (expanded.join(other, ["y", "src"], "left")
             .groupBy("a", "b", "size_a", "size_b").agg(F.count("hit").alias("common")))
    sim = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    return (inter.select("a", "b", sim.cast("double").alias("similarity"))
            .where(F.col("similarity") >= threshold))
