"""Extraction: raw collector lines -> the 13-column events hub.

Every line yields exactly one row (health checks and retried lines stay),
so downstream counts can be reconciled with the collector. The job is
map-only: beacon fields are regex/decoding expressions and the IP lookup is
a broadcast hash join against the size-checked range table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import field, parse_offset_time, utc_date
from beaconlake.operators.geo import locate, locality_text
from beaconlake.plans import tables
from beaconlake.session import work_dir
from beaconlake.sources.log import EVENT_COLUMNS, read_events, read_json_log, write_events
from beaconlake.sources.snapshots import read_snapshot, write_snapshot

# Hub column <- beacon parameter, in hub order.
EVENT_FIELDS = (
    ("event_category", "se_ca"),
    ("event_tz", "tz"),
    ("event_action", "se_ac"),
    ("event_label", "se_la"),
    ("event_sessionID", "sid"),
    ("event_visitorID", "fp"),
    ("event_platform_type", "p"),
    ("event_aid", "aid"),
    ("event_url", "url"),
    ("event_refr", "refr"),
)


def extract_events(log: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """One hub row per log line: locality, address, receive time and ten beacon fields.

    With ``ranges=None`` the IP lookup is skipped and the locality is NULL,
    for callers that never read it (the join would otherwise stay in their
    plans, since the optimiser cannot drop a left outer join).
    """
    lines = log.select("ip", "time", "path")
    if ranges is None:
        locality = F.lit(None).cast("string")
        located = lines
    else:
        located = locate(lines, "ip", ranges)
        locality = locality_text(F.col("_geo_country"), F.col("_geo_subdivision"), F.col("_geo_city"),
                                 F.col("_geo_matched"))
    return located.select(
        locality.alias("event_ip_to_locality"),
        F.col("ip").alias("event_ip"),
        parse_offset_time(F.col("time")).alias("event_time"),
        *[field(F.col("path"), key).alias(name) for name, key in EVENT_FIELDS],
    )


def extract_events_job(spark: SparkSession, data_dir: str, output: str | None = None,
                       by_day: bool = False) -> DataFrame:
    """Extract the whole log of ``data_dir``, store it as the table's new content and read it back.

    ``by_day`` stores the hub partitioned by UTC day for partition pruning.
    """
    output = output or work_dir(spark, "events")
    events = extract_events(tables.pixel_log(spark, data_dir), tables.ip_ranges(spark, data_dir))
    write_events(events, output, by_day=by_day)
    return read_events(spark, output)


def rebuild_days(spark: SparkSession, log: DataFrame, ranges: DataFrame, table: str, days: list) -> DataFrame:
    """Re-extract the chosen UTC ``days`` and replace only those days of ``table``.

    ``table`` is a snapshot table partitioned by ``event_date``: the new rows
    land as a new run that replaces just those days, so other days keep their
    rows, a day without log lines becomes empty and running twice gives the
    same table. Nothing is deleted.
    """
    fresh = (extract_events(log, ranges)
             .withColumn("event_date", utc_date(F.col("event_time")))
             .where(F.col("event_date").isin(list(days))))
    write_snapshot(fresh, table, partition_by=["event_date"], replaces=list(days))
    return read_snapshot(spark, table).select(*EVENT_COLUMNS, "event_date")


def rebuild_events_days_job(spark: SparkSession, data_dir: str, days: list | None = None,
                            table: str | None = None) -> DataFrame:
    """Seed a day-partitioned table from the stored hub, then rebuild ``days`` from the raw log.

    Without ``days``, the two earliest UTC dates present in the log are rebuilt.
    """
    table = table or work_dir(spark, "events-by-day")
    log = tables.pixel_log(spark, data_dir)
    ranges = tables.ip_ranges(spark, data_dir)
    if days is None:
        first = (log.select(utc_date(parse_offset_time(F.col("time"))).alias("d")).where(F.col("d").isNotNull())
                 .distinct().orderBy("d").limit(2).collect())
        days = [r["d"] for r in first]
    hub = tables.tracker_events(spark, data_dir)
    write_snapshot(hub.withColumn("event_date", utc_date(F.col("event_time"))), table, partition_by=["event_date"])
    return rebuild_days(spark, log, ranges, table, days)


def extract_json_logs(spark: SparkSession, folder: str, ranges: DataFrame, output: str | None = None,
                      rejected: str | None = None) -> DataFrame:
    """Build the hub from a folder of JSON-lines files and store it at ``output``.

    Lines that are not one complete JSON object are stored with their text at
    ``rejected``; blank lines are skipped.
    """
    log, broken = read_json_log(spark, folder)
    write_snapshot(broken, rejected or work_dir(spark, "rejected-lines"))
    output = output or work_dir(spark, "events")
    write_events(extract_events(log, ranges), output)
    return read_events(spark, output)
