"""Follower and degree counts over an edge table ``(src, dst)``.

Counts are aggregated before any join so that a popular account's rows are
combined map-side instead of being shuffled to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.fields import field, parse_long, strip_control


def follower_count(edges: DataFrame, nodes: DataFrame, dst: str = "dst", node_id: str = "id") -> DataFrame:
    """In-degree of every distinct listed node, zeros included: ``id, followers``.

    Duplicate edges and self-follows count; a null target matches nothing;
    targets that are not listed give no row.
    """
    counts = (edges.where(F.col(dst).isNotNull())
              .groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("followers")))
    listed = nodes.select(F.col(node_id).alias("id")).distinct()
    return (listed.join(counts, "id", "left")
            .select("id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers")))


def degree_count(edges: DataFrame, key: str = "src", modulus: int = 100,
                 filter_on: str | None = None) -> DataFrame:
    """Edge rows per ``key`` for rows whose ``filter_on`` (default ``key``) is
    a multiple of ``modulus`` (zero and negatives included): ``id, degree``."""
    f = filter_on or key
    return (edges.where(F.col(f) % modulus == 0)
            .groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("degree")))


def degree_count_non_null(edges: DataFrame, modulus: int = 100) -> DataFrame:
    """Non-null targets per source for sources that are multiples of
    ``modulus``; a source whose targets are all null has degree 0."""
    return (edges.where(F.col("src") % modulus == 0)
            .groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("degree")))


def in_out_degree(edges: DataFrame) -> DataFrame:
    """Rows as follower and as followed for every endpoint: ``id, out_degree,
    in_degree`` (one shuffle: both roles are counted in one aggregation)."""
    e = edges.where(F.col("dst").isNotNull())
    roles = e.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return roles.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                   F.sum("i").cast("bigint").alias("in_degree"))


def degree_histogram(followers: DataFrame) -> DataFrame:
    """How many accounts have each follower count: ``followers, accounts``."""
    return followers.groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


def distinct_followers(edges: DataFrame) -> DataFrame:
    """Distinct followers other than the account itself: ``id, followers``."""
    pairs = (edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .select("src", "dst").distinct())
    return pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def top_followed(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most distinct followers: ``position, id, followers``."""
    from weft.operators.common import top_k
    return top_k(distinct_followers(edges), k, [F.col("followers").desc(), F.col("id").asc()],
                 ["id", "followers"])


def unlisted_targets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Followed ids absent from the node list, with their record counts."""
    counts = (edges.where(F.col("dst").isNotNull())
              .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("records")))
    return counts.join(nodes.select("id"), "id", "left_anti")


def follower_gains(edges: DataFrame) -> DataFrame:
    """When each account gained each follower: ``id, follower, gained_at``, the
    first dated follow of the pair.  Self-follows and follows without a target
    or a date are ignored."""
    return (edges.where("dst <> src AND created_at IS NOT NULL")
            .groupBy(F.col("dst").alias("id"), F.col("src").alias("follower")).agg(F.min("created_at").alias("gained_at")))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, in any session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def follower_history(edges: DataFrame) -> DataFrame:
    """``id, month, gained, total`` for every account and UTC month in which it
    gained a follower, with the total reached by the month's end.

    Gains are counted by month first, so the running total of an account with
    millions of followers passes over one row for each month.
    """
    monthly = (follower_gains(edges).groupBy("id", utc_month("gained_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("gained")))
    so_far = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("id", "month", "gained", F.sum("gained").over(so_far).alias("total"))


def follower_spikes(edges: DataFrame, span_hours: int = 24) -> DataFrame:
    """``id, start, gained, followers``: the ``span_hours`` in which each account
    gained most followers, counted from a gain; the earliest ones of equals.

    A span is what is left of its first hour, whole hours, and the beginning
    of one more.  Gains are compared one by one only within an hour and the one
    that ends their spans, and the whole hours are counts, so the work of an
    account with millions of followers is spread over its hours.
    """
    hour = 3_600_000_000
    at = F.unix_micros("gained_at")
    gains = follower_gains(edges).select("id", at.alias("at"), F.floor(at / F.lit(hour)).alias("hour"))
    # Each gain is a start in its own hour, and an end in the hour whose spans end beside it.
    events = gains.select("id", F.inline(F.array(
        F.struct("hour", "at", F.lit(1).alias("starts")),
        F.struct((F.col("hour") - span_hours).alias("hour"), (F.col("at") - span_hours * hour).alias("at"), F.lit(0).alias("starts")))))
    before = Window.partitionBy("id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    change = F.coalesce(F.sum(1 - 2 * F.col("starts")).over(before), F.lit(0))
    best = F.max(F.when(F.col("starts") == 1, F.struct("change", (-F.col("at")).alias("at"))))
    hours = (events.withColumn("change", change).groupBy("id", "hour")
             .agg(F.sum("starts").alias("n"), best.alias("best")))
    whole = F.sum("n").over(Window.partitionBy("id").orderBy("hour").rangeBetween(0, span_hours - 1))
    spans = hours.withColumn("gained", whole + F.col("best.change"))
    top = spans.groupBy("id").agg(F.max(F.struct("gained", "best.at")).alias("top"), F.sum("n").alias("followers"))
    return top.select("id", F.timestamp_micros(-F.col("top.at")).alias("start"), F.col("top.gained").alias("gained"), "followers")


def follow_line_degrees(lines: DataFrame, modulus: int = 100) -> DataFrame:
    """``id, degree, targets`` from raw follow lines: lines of each follower id
    divisible by ``modulus``, and those of them that name a target.

    A line counts if its first field is an integer of 64 bits; others are
    passed over.  Any text in the second field is a target.
    """
    parsed = lines.select(parse_long(field("line", 0)).alias("id"),
                          (F.coalesce(strip_control(field("line", 1)), F.lit("")) != "").cast("bigint").alias("named"))
    return (parsed.where(F.col("id") % modulus == 0).groupBy("id")
            .agg(F.count(F.lit(1)).alias("degree"), F.sum("named").alias("targets")))


def follower_ranking(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``position, id, followers`` of every listed account: most distinct
    followers first, ties by smaller id."""
    from weft.operators.order import numbered
    counts = nodes.select("id").distinct().join(distinct_followers(edges), "id", "left")
    counts = counts.select("id", F.coalesce("followers", F.lit(0).cast("bigint")).alias("followers"))
    return numbered(counts, "position", F.col("followers").desc(), F.col("id")).select("position", "id", "followers")
