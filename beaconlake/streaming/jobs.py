"""Structured Streaming versions of the extraction, enrichment and counting jobs.

Each job reads new files of a landing folder (collector log files or hub
files) with an explicit schema, joins to static dimensions where needed
(stream-static broadcast joins after a size check), and writes through a
restart-safe sink from :mod:`beaconlake.streaming.sinks`. Event-time jobs
carry a 48-hour watermark, which bounds their state.

Every job takes the ``output`` and ``checkpoint`` locations; rerunning with
the same checkpoint resumes after the last committed batch. By default a job
drains the files present and stops; with ``interval`` it keeps running and
returns the result as of the input present at start. ``batch_bytes`` bounds the
input of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import field, parse_offset_time
from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.operators.topk import top_k
from beaconlake.operators import vocab as V
from beaconlake.plans.extract import extract_events
from beaconlake.plans.listings import listing_activity, listing_agents
from beaconlake.plans.referrals import agent_referrals
from beaconlake.plans.search import search_facets
from beaconlake.sources.log import EVENTS_SCHEMA, LOG_SCHEMA
from beaconlake.streaming.sinks import BATCH_BYTES, file_stream, latest_rows, run_append, run_upserts

LATENESS = "48 hours"


def log_stream(spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return file_stream(spark, source_dir, LOG_SCHEMA, batch_bytes=batch_bytes)


def events_stream(spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return file_stream(spark, source_dir, EVENTS_SCHEMA, batch_bytes=batch_bytes)


def timed_log(spark: SparkSession, source_dir: str, batch_bytes: int) -> DataFrame:
    """Log lines with a parseable receive time ``t`` and a 48-hour lateness watermark."""
    lines = log_stream(spark, source_dir, batch_bytes).withColumn("t", parse_offset_time(F.col("time")))
    return lines.where(F.col("t").isNotNull()).withWatermark("t", LATENESS)


# ---------------------------------------------------------------- stateless

def extract_events_stream(spark: SparkSession, source_dir: str, ranges: DataFrame, output: str,
                          checkpoint: str, interval: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Continuously extract arriving log files into the Parquet events table (append, exactly once)."""
    run_append(extract_events(log_stream(spark, source_dir, batch_bytes), ranges), output, checkpoint, interval=interval)
    return spark.read.schema(EVENTS_SCHEMA).parquet(output)


def stream_search_facets(spark: SparkSession, source_dir: str, vocab: DataFrame, output: str,
                         checkpoint: str, interval: str | None = None,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Search facets of hub rows as they land."""
    facets = search_facets(events_stream(spark, source_dir, batch_bytes), vocab, V.is_small(vocab))
    run_append(facets, output, checkpoint, interval=interval)
    return spark.read.parquet(output)


def stream_agent_referrals(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                           interval: str | None = None,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    run_append(agent_referrals(events_stream(spark, source_dir, batch_bytes)), output, checkpoint, interval=interval)
    return spark.read.parquet(output)


def stream_listing_activity(spark: SparkSession, source_dir: str, listings: DataFrame, accounts: DataFrame,
                            output: str, checkpoint: str, interval: str | None = None,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Listing views enriched with static listing and agent attributes, as hub rows land."""
    dim = broadcast_if_small(listing_agents(listings, accounts))
    activity = listing_activity(events_stream(spark, source_dir, batch_bytes), listings, accounts, dimension=dim)
    run_append(activity, output, checkpoint, interval=interval)
    return spark.read.parquet(output)


# ---------------------------------------------------------------- stateful

def stream_dedup_beacons(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                         interval: str | None = None,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pass each event id once; dedup state for an id expires 48 hours of event time after it was seen."""
    lines = timed_log(spark, source_dir, batch_bytes).withColumn("eid", field(F.col("path"), "eid")).where(
        F.col("eid").isNotNull())
    first_seen = lines.dropDuplicatesWithinWatermark(["eid"]).select("eid", "path", "time")
    run_append(first_seen, output, checkpoint, interval=interval)
    return spark.read.parquet(output)


def stream_event_counts_5min(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                             interval: str | None = None,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Lines, health checks, beacons and distinct addresses per 5-minute window of receive time.

    The stream keeps one counter row per (window, address) in watermark-bounded
    state; the distinct-address count is taken when reading the result.
    """
    per_address = (timed_log(spark, source_dir, batch_bytes)
                   .groupBy(F.window("t", "5 minutes").alias("w"), "ip")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count(F.when(F.col("path") == F.lit("/"), 1)).alias("health_checks"),
                        F.count(F.when(F.col("path").startswith("/i?"), 1)).alias("beacons")))
    run_upserts(per_address, output, checkpoint, interval=interval)
    current = latest_rows(spark, output, ["w", "ip"])
    return (current.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("health_checks").cast("bigint").alias("health_checks"),
                 F.sum("beacons").cast("bigint").alias("beacons"), F.count(F.lit(1)).alias("addresses")))


def _listing_views(spark: SparkSession, source_dir: str, raw_listings: DataFrame, batch_bytes: int) -> DataFrame:
    ids = broadcast_if_small(raw_listings.select(F.col("id").alias("listing_id")))
    lines = (timed_log(spark, source_dir, batch_bytes)
             .withColumn("se_ca", field(F.col("path"), "se_ca")).withColumn("se_la", field(F.col("path"), "se_la"))
             .withColumn("sid", field(F.col("path"), "sid"))
             .where(F.col("se_ca") == F.lit("Property")))
    return lines.join(ids, lines["se_la"] == ids["listing_id"], "inner")


def stream_listing_views_hourly(spark: SparkSession, source_dir: str, raw_listings: DataFrame, output: str,
                                checkpoint: str, interval: str | None = None,
                                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Views and distinct sessions per listing and UTC hour, from arriving log files."""
    per_session = (_listing_views(spark, source_dir, raw_listings, batch_bytes)
                   .groupBy(F.window("t", "1 hour").alias("w"), "listing_id", "sid")
                   .agg(F.count(F.lit(1)).alias("views")))
    run_upserts(per_session, output, checkpoint, interval=interval)
    current = latest_rows(spark, output, ["w", "listing_id", "sid"])
    return (current.groupBy(F.col("w.start").alias("hour_start"), "listing_id")
            .agg(F.sum("views").cast("bigint").alias("views"), F.count("sid").alias("sessions")))


def stream_hot_listings_10min(spark: SparkSession, source_dir: str, raw_listings: DataFrame, output: str,
                              checkpoint: str, k: int = 3, interval: str | None = None,
                              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The ``k`` most viewed listings of each 10-minute window (ties by listing id)."""
    counts = (_listing_views(spark, source_dir, raw_listings, batch_bytes)
              .groupBy(F.window("t", "10 minutes").alias("w"), "listing_id")
              .agg(F.count(F.lit(1)).alias("views")))
    run_upserts(counts, output, checkpoint, interval=interval)
    current = latest_rows(spark, output, ["w", "listing_id"]).select(
        F.col("w.start").alias("window_start"), "listing_id", "views")
    ranked = top_k(current, ["window_start"], [F.col("views").desc(), F.col("listing_id").asc()], k,
                   bucket_key=["listing_id"])
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "listing_id", "views")
