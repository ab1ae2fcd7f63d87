"""Data-quality jobs: quarantining bad edge lines, a validated follow table,
and an idempotent daily follower-count upsert."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.session import new_work_path
from weft.sources.edges import parse_int_edges
from weft.tables import load


def edge_line_quarantine_job(lines: DataFrame, edges_out: str, quarantine_out: str) -> dict[str, int]:
    """Write good lines as a typed edge table ``(file, line_no, src, dst)``
    and bad ones with their text to a quarantine table; return the counts."""
    parsed = parse_int_edges(lines, on_bad="null")
    parsed.where("good").select("file", "line_no", "src", "dst").write.parquet(edges_out)
    parsed.where("NOT good").select("file", "line_no", "line").write.parquet(quarantine_out)
    spark = lines.sparkSession
    good = spark.read.parquet(edges_out).count()
    bad = spark.read.parquet(quarantine_out).count()
    print(f"good lines: {good}, quarantined lines: {bad}")
    return {"good": good, "bad": bad}


def quarantine_view(spark: SparkSession, edges_out: str, quarantine_out: str) -> DataFrame:
    """Both sinks as one table: ``file, line_no, good, src, dst``."""
    good = spark.read.parquet(edges_out).select("file", "line_no", F.lit(True).alias("good"), "src", "dst")
    bad = spark.read.parquet(quarantine_out).select(
        "file", "line_no", F.lit(False).alias("good"),
        F.lit(None).cast("bigint").alias("src"), F.lit(None).cast("bigint").alias("dst"))
    return good.unionByName(bad)


def edge_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    edges_out = new_work_path(spark, "edges")
    quarantine_out = new_work_path(spark, "quarantine")
    edge_line_quarantine_job(load(spark, root, "edge_lines"), edges_out, quarantine_out)
    return quarantine_view(spark, edges_out, quarantine_out)


def clean_follow_edges_job(edges: DataFrame, clean_out: str, quarantine_out: str) -> None:
    """Reject records without a target or following themselves (written with
    a ``reason``); write one row per distinct accepted pair with its delivery
    count, earliest creation and latest ingestion time."""
    reason = (F.when(F.col("dst").isNull(), F.lit("no target"))
              .when(F.col("dst") == F.col("src"), F.lit("self-follow")))
    tagged = edges.withColumn("reason", reason)
    tagged.where(F.col("reason").isNotNull()).write.parquet(quarantine_out)
    (tagged.where(F.col("reason").isNull())
     .groupBy("src", "dst")
     .agg(F.count(F.lit(1)).alias("deliveries"),
          F.min("created_at").alias("first_created_at"),
          F.max("ingested_at").alias("last_ingested_at"))
     .write.parquet(clean_out))


def clean_follow_edges(spark: SparkSession, root: str) -> DataFrame:
    clean_out = new_work_path(spark, "clean_follows")
    quarantine_out = new_work_path(spark, "rejected_follows")
    clean_follow_edges_job(load(spark, root, "follow_edges"), clean_out, quarantine_out)
    return spark.read.parquet(clean_out)


# ---------------------------------------------------------------- upsert

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> F.Column:
    """``yyyy-MM-dd`` of the UTC day of ``ts``, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


_MERGE_LOG = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("commit", T.StringType()),
    T.StructField("pairs", T.StringType()), T.StructField("counts", T.StringType())])


def merged_batches(spark: SparkSession, table_dir: str) -> list[dict]:
    """Entries of the merge log (one per merged batch)."""
    try:
        rows = spark.read.schema(_MERGE_LOG).json(f"{table_dir}/log").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return [r.asDict() for r in rows]


def follower_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current follower-count table ``id, followers``."""
    log = merged_batches(spark, table_dir)
    if not log:
        return spark.createDataFrame([], "id bigint, followers bigint")
    latest = max(log, key=lambda r: (r["commit"], r["batch"]))
    return spark.read.parquet(latest["counts"])


def _midnight(day: dt.date) -> F.Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _ingested(edges: DataFrame, first: dt.date | None, end: dt.date) -> DataFrame:
    """Rows ingested from ``first`` on and before ``end`` (UTC days).  The bounds
    are literals, so the scan skips row groups outside them."""
    rows = edges.where(F.col("ingested_at") < _midnight(end))
    return rows if first is None else rows.where(F.col("ingested_at") >= _midnight(first))


def merge_daily_batches(edges: DataFrame, table_dir: str, max_batches: int | None = None,
                        closed_before: dt.date | None = None, days_per_commit: int = 1) -> DataFrame:
    """Merge the unmerged daily batches of ``edges`` (by UTC date of
    ``ingested_at``) into the follower-count table under ``table_dir``.

    A follower counts once per account however often or in however many
    batches the pair arrives, so the table keeps the set of merged pairs.
    Only closed days are merged, those before ``closed_before`` (default: the
    current UTC day), since rows still reach an open one.  Each run takes the
    days after the last merged one in order, at most ``max_batches`` of them.

    Every ``days_per_commit`` days are one commit: the new pairs and the new
    count table are written to fresh folders, then one log file lists the
    merged days with those folders.  A run stopped before its log write leaves
    folders that are never read, so a restart resumes at the first unmerged
    day, and a re-run is a no-op.  Raise ``days_per_commit`` to catch up on a
    long history, where one rewrite of the count table per day would be slow.
    """
    spark = edges.sparkSession
    end = closed_before or dt.datetime.now(dt.timezone.utc).date()
    log = merged_batches(spark, table_dir)
    first = dt.date.fromisoformat(max(r["batch"] for r in log)) + dt.timedelta(days=1) if log else None
    days = _ingested(edges, first, end).select(utc_day("ingested_at").alias("d")).distinct()
    pending = sorted(r["d"] for r in days.collect())[:max_batches]
    for i in range(0, len(pending), days_per_commit):
        _merge_days(edges, table_dir, pending[i:i + days_per_commit])
    return follower_table(spark, table_dir)


def _merge_days(edges: DataFrame, table_dir: str, days: list[str]) -> None:
    """Merge consecutive batches as one commit."""
    spark = edges.sparkSession
    log = merged_batches(spark, table_dir)
    commit = f"{len({r['commit'] for r in log}):06d}-{uuid.uuid4().hex[:8]}"
    last = dt.date.fromisoformat(days[-1])
    pairs = (_ingested(edges, dt.date.fromisoformat(days[0]), last + dt.timedelta(days=1))
             .where(F.col("dst").isNotNull()).select("dst", "src").distinct())
    seen = sorted({r["pairs"] for r in log})
    if seen:
        pairs = pairs.join(spark.read.parquet(*seen), ["dst", "src"], "left_anti")
    pairs_path = f"{table_dir}/pairs/{commit}"
    pairs.write.parquet(pairs_path)
    added = (spark.read.parquet(pairs_path).groupBy(F.col("dst").alias("id"))
             .agg(F.count(F.lit(1)).alias("added")))
    merged = (follower_table(spark, table_dir).join(added, "id", "full")
              .select("id", (F.coalesce("followers", F.lit(0)) + F.coalesce("added", F.lit(0)))
                      .cast("bigint").alias("followers")))
    counts_path = f"{table_dir}/counts/{commit}"
    merged.write.parquet(counts_path)
    entries = [(d, commit, pairs_path, counts_path) for d in days]
    spark.createDataFrame(entries, _MERGE_LOG).coalesce(1).write.mode("append").json(f"{table_dir}/log")


def follower_count_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all daily batches in three runs: the first third of the days,
    then everything left, then a repeated run that must change nothing.  The
    stored table is complete, so its last day counts as closed."""
    edges = load(spark, root, "follow_edges")
    table_dir = new_work_path(spark, "follower_table")
    day = utc_day("ingested_at")
    known = edges.agg(F.count_distinct(day).alias("days"), F.max(day).alias("last")).first()
    if not known["days"]:
        return follower_table(spark, table_dir)
    catch_up = {"closed_before": dt.date.fromisoformat(known["last"]) + dt.timedelta(days=1),
                "days_per_commit": 90}
    merge_daily_batches(edges, table_dir, max_batches=max(1, known["days"] // 3), **catch_up)
    merge_daily_batches(edges, table_dir, **catch_up)
    return merge_daily_batches(edges, table_dir, **catch_up)


# DuckDB SQL stating the expected result, over a view ``follow_edges``.
FOLLOWER_COUNT_UPSERT_SQL = """
SELECT dst AS id, count(DISTINCT src)::BIGINT AS followers FROM follow_edges
WHERE dst IS NOT NULL GROUP BY dst
"""

CLEAN_FOLLOW_EDGES_SQL = """
SELECT src, dst, count(*)::BIGINT AS deliveries, min(created_at) AS first_created_at,
       max(ingested_at) AS last_ingested_at
FROM follow_edges WHERE dst IS NOT NULL AND dst <> src GROUP BY src, dst
"""

# Good and bad edge lines (DuckDB), over a view ``edge_lines``.
EDGE_LINE_QUARANTINE_SQL = """
WITH f AS (SELECT file, line_no, string_split(line, ',') AS p FROM edge_lines),
t AS (SELECT file, line_no, len(p) AS k,
             regexp_replace(p[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS a,
             regexp_replace(coalesce(p[2], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS b FROM f),
v AS (SELECT file, line_no, a, b,
             k >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
             AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL AS good FROM t)
SELECT file, line_no, good, CASE WHEN good THEN TRY_CAST(a AS BIGINT) END AS src,
       CASE WHEN good THEN TRY_CAST(b AS BIGINT) END AS dst FROM v
"""
