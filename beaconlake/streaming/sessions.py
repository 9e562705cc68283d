"""Streaming visitor sessions: one fingerprint's lines split by gaps over 30 minutes.

Spark's ``session_window`` can only emit a session once the watermark has
passed it, so a finite run would never report the newest sessions. This job
keeps intervals instead. All lines of a fingerprint within one fixed half hour
belong to one session, as no two of them are more than 30 minutes apart. The
stream therefore counts lines per fingerprint, half hour and event id, with the
first and last time, in state that the watermark expires. A fingerprint with
very many lines is spread over many tasks.

Half hours are joined into sessions when the result is read
(:func:`current_sessions`), so a late line that closes a gap merges the
sessions on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.fields import field
from beaconlake.streaming.jobs import timed_log
from beaconlake.streaming.sinks import BATCH_BYTES, latest_rows, run_upserts

GAP_MINUTES = 30
# What identifies an update of the stream.
INTERVAL_KEYS = ("fp", "w", "eid")


def stream_sessions(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                    interval: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Sessionize arriving log lines per fingerprint and return the current sessions."""
    lines = (timed_log(spark, source_dir, batch_bytes)
             .withColumn("fp", field(F.col("path"), "fp")).where(F.col("fp").isNotNull())
             .withColumn("eid", field(F.col("path"), "eid")))
    intervals = (lines.groupBy("fp", F.window("t", f"{GAP_MINUTES} minutes").alias("w"), "eid")
                 .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("lines")))
    run_upserts(intervals, output, checkpoint, interval=interval)
    return current_sessions(spark, output)


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """One row per session: visitor, first and last line, lines, and distinct event ids."""
    intervals = latest_rows(spark, output, INTERVAL_KEYS)
    # 48 rows a day and fingerprint at most, however many lines it has.
    halves = intervals.groupBy("fp", "w").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("fp").orderBy("w")
    before = F.lag("last").over(in_order)
    gap = F.unix_micros("first") - F.unix_micros(before) > GAP_MINUTES * 60_000_000
    halves = halves.withColumn("opens", F.when(before.isNull() | gap, F.col("first")))
    sessions = halves.select("fp", "w", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    return (intervals.join(sessions, ["fp", "w"]).groupBy(F.col("fp").alias("visitor_id"), "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("lines").alias("lines"), F.count_distinct("eid").alias("events")))
