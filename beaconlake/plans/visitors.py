"""Visitors over weeks: who returns, what earns a contact, and how contacts go on.

All jobs reduce events to one row per visitor or session and key before they
join, so repeated rows change nothing and hot visitors stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.fields import utc_date
from beaconlake.functions.referrals import site_group
from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.operators.stats import nearest_rank_percentiles
from beaconlake.plans import tables
from beaconlake.plans.listings import LISTING_VIEW_CATEGORY

AGENT_MARKER = "Agent"
# Group of contacts that no referrer led to.
DIRECT = "Direct"


def visitor_retention_weekly(events: DataFrame) -> DataFrame:
    """Per week of first visit (named by its Monday) and weeks since: visitors of the cohort and those active again."""
    week = F.trunc(utc_date(F.col("event_time")), "week")
    weeks = (events.where("event_visitorID is not null and event_time is not null")
             .groupBy("event_visitorID").agg(F.collect_set(week).alias("weeks")))
    since = F.datediff("week", "cohort_week") / 7
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", since.cast("int").alias("weeks_since")).agg(F.count("*").alias("active_visitors")))
    # From here on there is one row per pair of weeks.
    latest = F.max(F.date_add("cohort_week", F.col("weeks_since") * 7)).over(Window.partitionBy())
    cohorts = (active.withColumn("latest", latest).where("weeks_since = 0")
               .select("cohort_week", F.col("active_visitors").alias("cohort_visitors"),
                       F.explode(F.sequence(F.lit(0), (F.datediff("latest", "cohort_week") / 7).cast("int"))).alias("weeks_since")))
    found = F.coalesce("active_visitors", F.lit(0))
    return cohorts.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_visitors", found.alias("active_visitors"),
        (found / F.col("cohort_visitors")).alias("retention"))


def visitor_retention_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention_weekly(tables.visitor_events(spark, data_dir))


def contact_attribution(events: DataFrame) -> DataFrame:
    """Credit of each referral group for first agent contacts, shared equally among the visits that led up to them."""
    rows = events.where("event_visitorID is not null and event_time is not null")
    contacts = (rows.where(F.col("event_category").contains(AGENT_MARKER))
                .groupBy(F.col("event_visitorID").alias("visitor")).agg(F.min("event_time").alias("contact")))
    entries = (rows.where("event_sessionID is not null and event_refr <> ''").groupBy("event_visitorID", "event_sessionID")
               .agg(F.min(F.struct("event_time", "event_refr")).alias("entry")))
    led = (F.col("visitor") == F.col("event_visitorID")) & (F.col("entry.event_time") <= F.col("contact"))
    group = F.coalesce(site_group(F.col("entry.event_refr")), F.lit(DIRECT)).alias("referral_site_group")
    shares = contacts.join(entries, led, "left").groupBy("visitor", group).agg(F.count("entry").alias("touches"))
    total = F.sum("touches").over(Window.partitionBy("visitor"))
    return (shares.withColumn("share", F.when(total > 0, F.col("touches") / total).otherwise(F.lit(1.0)))
            .groupBy("referral_site_group")
            .agg(F.sum("touches").alias("touches"), F.count("*").alias("visitors"), F.sum("share").alias("credit")))


def contact_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_attribution(tables.visitor_events(spark, data_dir))


def agent_response_time(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Per contacted agent: sessions, those that later view one of the agent's listings, and the median seconds until then."""
    rows = events.where("event_sessionID is not null and event_time is not null").select(
        F.col("event_sessionID").alias("session"), F.col("event_time").alias("time"), "event_category", "event_label")
    owned = listings.where("submitterId is not null").select(
        F.col("submitterId").cast("long").alias("agent_id"), F.col("id").cast("string").alias("event_label"))
    agents = owned.select("agent_id", F.col("agent_id").cast("string").alias("event_label")).distinct()
    contacts = (rows.where(F.col("event_category").contains(AGENT_MARKER)).join(broadcast_if_small(agents), "event_label")
                .groupBy("session", "agent_id").agg(F.min("time").alias("contact")))
    views = (rows.where(F.col("event_category") == LISTING_VIEW_CATEGORY).join(broadcast_if_small(owned), "event_label")
             .select("session", "agent_id", "time").distinct())
    waits = (contacts.join(views, ["session", "agent_id"], "left").groupBy("session", "agent_id", "contact")
             .agg(F.min(F.when(F.col("time") > F.col("contact"), F.col("time"))).alias("next"))
             .withColumn("seconds", (F.unix_micros("next") - F.unix_micros("contact")) / 1e6))
    counts = waits.groupBy("agent_id").agg(F.count("*").alias("contact_sessions"), F.count("seconds").alias("followed_sessions"))
    medians = nearest_rank_percentiles(waits, ["agent_id"], "seconds", {"median_seconds": 50}).drop("n")
    return counts.join(medians, "agent_id", "left")


def agent_response_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_response_time(tables.visitor_events(spark, data_dir), tables.market_listings(spark, data_dir))
