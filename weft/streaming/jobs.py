"""Structured Streaming versions of the counting and parsing jobs.

Each job reads a folder of Parquet files as a stream (new files are new
input), keeps its progress in a checkpoint folder, and stops once all
available input is processed (``availableNow``); run again, it continues
from the last committed batch.  Sinks are chosen for exactly-once results:

* running counts (no event time) are updated with ``outputMode('update')``
  and each batch's changed rows are merged into a keyed table, and
  deduplicated records are added to a table of batches; both hold each batch
  once, also when it is replayed after a failure (:mod:`weft.sinks.batches`);
* append-only results (closed windows, parsed lines) go to the Parquet file
  sink, whose commit log makes every file appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.tokens import whitespace_tokens
from weft.sinks.batches import append_batches, keyed_table, read_batches, upsert_batches
from weft.sources.edges import parse_int_edges

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])

FOLLOW_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("client", T.StringType())])

EDGE_LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; ``files_per_trigger`` bounds a batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- counts

def running_counts(stream: DataFrame, key_expr, key: str, value: str, table: str, checkpoint: str) -> None:
    counts = stream.groupBy(key_expr.alias(key)).agg(F.count(F.lit(1)).alias(value))
    _run(counts.writeStream.outputMode("update").foreachBatch(upsert_batches(table, key, value)), checkpoint)


def stream_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Running whitespace-token counts of a stream of text lines."""
    lines = read_stream(spark, source, LINE_SCHEMA, files_per_trigger)
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    running_counts(words, F.col("word"), "word", "n", table, checkpoint)
    return keyed_table(spark, table, "word", "n")


def stream_follower_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running follow-record counts per followed account."""
    follows = read_stream(spark, source, FOLLOW_SCHEMA, files_per_trigger).where(F.col("dst").isNotNull())
    running_counts(follows, F.col("dst"), "id", "records", table, checkpoint)
    return keyed_table(spark, table, "id", "records")


# ---------------------------------------------------------------- dedup

RECORD_KEY = ["src", "dst", "created_at"]


def _add_new_records(sink: str):
    add = append_batches(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch"))
        add(new.select(*RECORD_KEY, "ingested_at"), batch_id)
    return write


def stream_dedup_follows(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Pass each record ``(src, dst, created_at)`` (nulls equal) once, with
    its earliest ``ingested_at``.

    A streaming aggregation keeps, per record, the earliest ingestion time
    and the timestamps of the first and last micro-batch that held it
    (Spark fixes ``current_timestamp()`` per batch and reuses it when a batch
    is replayed).  In update mode a batch sees every record it touched; the
    ones whose first and last batch are this batch are new and are appended
    to the sink, so a record is emitted once however late its copies come.
    All of it runs in the JVM; the state lives in the state store.
    """
    follows = read_stream(spark, source, FOLLOW_SCHEMA, files_per_trigger)
    seen = (follows.withColumn("_batch_ts", F.current_timestamp())
            .groupBy(*RECORD_KEY)
            .agg(F.min("ingested_at").alias("ingested_at"),
                 F.min("_batch_ts").alias("_first_batch"), F.max("_batch_ts").alias("_last_batch")))
    _run(seen.writeStream.outputMode("update").foreachBatch(_add_new_records(sink)), checkpoint)
    return read_batches(spark, sink)


# ---------------------------------------------------------------- windows

# Rows whose ingestion is more than this after their window's end are late.
ALLOWED_LATENESS_HOURS = 1


# Only with this off may one stream have watermarks on two columns.
MANY_STATEFUL = "spark.sql.streaming.statefulOperator.allowMultiple"

HOUR_US = 3_600_000_000


def stream_hourly_new_followers(spark: SparkSession, source: str, sink: str, late_sink: str, checkpoint: str,
                                files_per_trigger: int | None = None, disorder: str = "10 minutes") -> DataFrame:
    """New follow records per followed account per UTC hour of
    ``created_at``: ``id, window_start, follows``.

    A row is accepted when ``ingested_at`` is at most one hour after its
    window's end; other rows go to ``late_sink``.  A window is appended once,
    when ingestion has passed that hour.  Its progress is the watermark on
    ``ingested_at``, so records dated in the future close nothing.  Input may
    arrive up to ``disorder`` out of the order of ``ingested_at``.

    A streaming aggregation closes a group by the time that it groups by, so
    windows are grouped by the time at which they close.  That time has a
    watermark too, never behind the one on ``ingested_at``, and Spark goes by
    the earlier of the two.
    """
    follows = read_stream(spark, source, FOLLOW_SCHEMA, files_per_trigger)
    start = F.floor(F.unix_micros("created_at") / F.lit(HOUR_US)) * HOUR_US
    last = start + (1 + ALLOWED_LATENESS_HOURS) * HOUR_US
    usable = F.col("dst").isNotNull() & F.col("created_at").isNotNull()
    on_time = F.unix_micros("ingested_at") <= last
    # A row that comes in the last moment still counts, so the window closes a millisecond later.
    closes = F.timestamp_micros(F.greatest(last, F.unix_micros("ingested_at")) + 1000)
    # Rows are chosen by ``closes``, so that Spark does so after the watermark, which all rows move on.
    own = F.coalesce(F.when(F.col("dst").isNotNull(), F.timestamp_micros(last + 1000)), F.timestamp_micros(F.lit(0)))
    counts = (follows.withWatermark("ingested_at", disorder).withColumn("closes", closes).withWatermark("closes", disorder)
              .where(F.col("closes") == own).groupBy(F.col("dst").alias("id"), start.alias("start_us"), "closes")
              .agg(F.count(F.lit(1)).alias("follows"))
              .select("id", F.timestamp_micros("start_us").alias("window_start"), "follows"))
    before = spark.conf.get(MANY_STATEFUL)
    spark.conf.set(MANY_STATEFUL, "false")
    try:
        _run(counts.writeStream.format("parquet").option("path", sink).outputMode("append"),
             checkpoint + "/windows")
    finally:
        spark.conf.set(MANY_STATEFUL, before)
    late = follows.where(usable & ~on_time).select("src", "dst", "created_at", "ingested_at")
    _run(late.writeStream.format("parquet").option("path", late_sink).outputMode("append"),
         checkpoint + "/late")
    return spark.read.schema("id bigint, window_start timestamp, follows bigint").parquet(sink)


# ---------------------------------------------------------------- parsing

def stream_edge_line_parse(spark: SparkSession, source: str, edges_sink: str, quarantine_sink: str,
                           checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parse raw follow lines into integer edges; bad lines go with their
    text to a quarantine sink.  Returns both sinks as ``file, line_no, good,
    src, dst``."""
    lines = read_stream(spark, source, EDGE_LINE_SCHEMA, files_per_trigger)
    parsed = parse_int_edges(lines, on_bad="null")
    good = parsed.where("good").select("file", "line_no", "src", "dst")
    bad = parsed.where("NOT good").select("file", "line_no", "line")
    _run(good.writeStream.format("parquet").option("path", edges_sink).outputMode("append"),
         checkpoint + "/edges")
    _run(bad.writeStream.format("parquet").option("path", quarantine_sink).outputMode("append"),
         checkpoint + "/quarantine")
    from weft.plans.quality import quarantine_view
    return quarantine_view(spark, edges_sink, quarantine_sink)
