"""Referral jobs: where agent traffic and visitors came from.

Per-row labelling is stateless and map-only. Per-session and per-visitor
"first referrer" picks are partial aggregations of ``min(struct(time,
referrer))``, so even a very hot visitor or session is reduced map-side
before the shuffle and no group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.fields import not_blank, utc_date
from beaconlake.functions.referrals import OWN_SITES, referral_label, site_group
from beaconlake.plans import tables
from beaconlake.plans.extract import extract_events
from beaconlake.sources.log import EVENT_COLUMNS

AGENT_MARKER = "Agent"


def agent_referrals(events: DataFrame, own_sites: Sequence[str] = OWN_SITES) -> DataFrame:
    """Agent-related events with a referrer, plus their short ``event_referral`` label."""
    return (events.where(F.col("event_category").contains(AGENT_MARKER) & not_blank("event_refr"))
            .select(*EVENT_COLUMNS, referral_label(F.col("event_refr"), own_sites).alias("event_referral")))


def agent_referrals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_referrals(tables.tracker_events(spark, data_dir))


def log_agent_referrals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred agent events straight from raw log lines."""
    events = extract_events(tables.pixel_log(spark, data_dir), tables.ip_ranges(spark, data_dir))
    return agent_referrals(events)


def referral_site_groups(events: DataFrame, own_sites: Sequence[str] = OWN_SITES) -> DataFrame:
    return events.select("event_refr", site_group(F.col("event_refr"), own_sites).alias("referral_site_group"))


def referral_site_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_site_groups(tables.tracker_events(spark, data_dir))


def referral_source_daily(events: DataFrame) -> DataFrame:
    """Daily referred agent events and sessions per referral label."""
    ref = agent_referrals(events).where(F.col("event_time").isNotNull())
    return (ref.groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_referral")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_sessionID").alias("sessions")))


def referral_source_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_source_daily(tables.tracker_events(spark, data_dir))


def referral_group_share_daily(events: DataFrame) -> DataFrame:
    """Daily referred events per site group and their share of the day."""
    ref = events.where(not_blank("event_refr") & F.col("event_time").isNotNull())
    counts = (ref.groupBy(utc_date(F.col("event_time")).alias("event_date"),
                          site_group(F.col("event_refr")).alias("referral_site_group"))
              .agg(F.count(F.lit(1)).alias("events")))
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(day))


def referral_group_share_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_group_share_daily(tables.tracker_events(spark, data_dir))


def _first_referrer(events: DataFrame, key: str, extra: list | None = None) -> DataFrame:
    """Per ``key``: the earliest (time, referrer) among rows with a time and a non-empty referrer."""
    eligible = F.col("event_time").isNotNull() & not_blank("event_refr")
    first = F.min(F.when(eligible, F.struct(F.col("event_time").alias("t"), F.col("event_refr").alias("r"))))
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("_first"), *(extra or []))


def visitor_first_touch(events: DataFrame, own_sites: Sequence[str] = OWN_SITES) -> DataFrame:
    """First-touch referrer of each visitor, with its label and site group."""
    firsts = _first_referrer(events, "event_visitorID").where(F.col("_first").isNotNull())
    refr = F.col("_first.r")
    return firsts.select(F.col("event_visitorID").alias("visitor_id"), F.col("_first.t").alias("first_time"),
                         refr.alias("first_referrer"), referral_label(refr, own_sites).alias("first_referral"),
                         site_group(refr, own_sites).alias("first_group"))


def visitor_first_touch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_first_touch(tables.tracker_events(spark, data_dir))


def session_entry_referrals(events: DataFrame, own_sites: Sequence[str] = OWN_SITES) -> DataFrame:
    """Daily sessions per entry referral group, and how many of them viewed a listing."""
    viewed = F.max((F.col("event_category") == F.lit("Property")).cast("int"))
    sessions = _first_referrer(events, "event_sessionID", [F.coalesce(viewed, F.lit(0)).alias("_viewed")])
    entries = sessions.where(F.col("_first").isNotNull())
    return (entries.groupBy(utc_date(F.col("_first.t")).alias("event_date"),
                            site_group(F.col("_first.r"), own_sites).alias("referral_site_group"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_viewed").cast("bigint").alias("with_listing_view")))


def session_entry_referrals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_entry_referrals(tables.tracker_events(spark, data_dir))
