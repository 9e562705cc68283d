"""A daily traffic report that follows the log delivery by delivery.

For every delivery the distinct ids it brings per day are stored once, as
digests. The report of a day is counted from these, so lines of earlier
deliveries are never read again, and ids that come twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import field, parse_offset_time, utc_date
from beaconlake.functions.search import is_search_url
from beaconlake.plans.listings import LISTING_VIEW_CATEGORY
from beaconlake.plans.visitors import AGENT_MARKER
from beaconlake.sources.snapshots import is_published, read_snapshot, write_snapshot

IDS = {"events": "eid", "sessions": "sid", "visitors": "fp"}
EVENT_KINDS = ("searches", "listing_views", "agent_events")


def daily_ids(log: DataFrame) -> DataFrame:
    """Per UTC day and distinct event, session or visitor id one row; ``id_kind`` 'lines' holds the day's line count.

    An event has a flag for each of EVENT_KINDS that one of its lines belongs to.
    """
    category = field("path", "se_ca")
    flags = dict(zip(EVENT_KINDS, (is_search_url(field("path", "url")), category == LISTING_VIEW_CATEGORY, category.contains(AGENT_MARKER))))
    fields = log.select(utc_date(parse_offset_time("time")).alias("event_date"), *[field("path", k).alias(n) for n, k in IDS.items()],
                        *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()]).where("event_date is not null")
    ids = [F.struct(F.lit(n).alias("id_kind"), F.unhex(F.sha2(n, 256)).alias("id"),
                    *[(F.col(k) if n == "events" else F.lit(False)).alias(k) for k in EVENT_KINDS]) for n in IDS]
    distinct = (fields.select("event_date", F.explode(F.array(*ids)).alias("i")).select("event_date", "i.*").where("id is not null")
                .groupBy("event_date", "id_kind", "id").agg(F.lit(0).cast("long").alias("lines"), *[F.max(k).alias(k) for k in EVENT_KINDS]))
    lines = fields.groupBy("event_date").agg(F.count("*").alias("lines")).select(
        "event_date", F.lit("lines").alias("id_kind"), F.lit(None).cast("binary").alias("id"), "lines", *[F.lit(False).alias(k) for k in EVENT_KINDS])
    return distinct.unionByName(lines)


def report_of_ids(ids: DataFrame) -> DataFrame:
    """The daily report of stored ids; an id that several deliveries brought counts once."""
    once = ids.groupBy("event_date", "id_kind", "id").agg(F.sum("lines").alias("lines"), *[F.max(k).alias(k) for k in EVENT_KINDS])
    return once.groupBy("event_date").agg(
        F.sum("lines").alias("lines"), *[F.count_if(F.col("id_kind") == n).alias(n) for n in IDS], *[F.count_if(k).alias(k) for k in EVENT_KINDS])


def add_delivery(log: DataFrame, name: str, store: str) -> DataFrame:
    """Take the ``log`` lines of delivery ``name`` into the report kept under the folder ``store``; returns the whole report.

    A delivery whose ids are stored is not read again under its name. The
    report of its days is always written, so a run that broke off between
    the two steps is completed by repeating it. Deliveries are added one after another.
    """
    spark = log.sparkSession
    ids, report = f"{store}/ids", f"{store}/report"
    if not is_published(spark, ids, name):
        # In order of days, so that reading some days skips most of each file.
        rows = daily_ids(log).withColumn("delivery", F.lit(name)).repartitionByRange("event_date", "id").sortWithinPartitions("event_date")
        write_snapshot(rows, ids, partition_by=["delivery"], replaces=[name])
    stored = read_snapshot(spark, ids)
    days = [r["event_date"] for r in stored.where(F.col("delivery") == name).select("event_date").distinct().collect()]
    write_snapshot(report_of_ids(stored.where(F.col("event_date").isin(days))), report, partition_by=["event_date"], replaces=days)
    return read_report(spark, store)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The daily report of everything delivered so far."""
    return read_snapshot(spark, f"{store}/report").select("event_date", "lines", *IDS, *EVENT_KINDS)
