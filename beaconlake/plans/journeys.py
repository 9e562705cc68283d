"""How visitors get from a first search to an agent contact, and how fast they open listings.

Both jobs keep a visitor with very many events spread over tasks: journeys
are matched over range partitions, and views are swept in blocks of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.search import is_search_url
from beaconlake.operators.patterns import FINISHED, match_pattern
from beaconlake.plans import tables
from beaconlake.plans.listings import LISTING_VIEW_CATEGORY
from beaconlake.plans.visitors import AGENT_MARKER

SEARCH, VIEW, CONTACT = 0, 1, 2
# Next state of each kind of event when idle, after a search, and after a view that follows it.
JOURNEY = ((1, 1, 2), (0, 2, 2), (0, 1, FINISHED))


def contact_journeys(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per visitor and finished journey: a search, then at least one listing view, then an agent action.

    At equal times searches count as first and agent actions as last. Rows
    without a visitor or a time don't count, and repeated rows change nothing.
    """
    category = F.col("event_category")
    kind = (F.when(category.contains(AGENT_MARKER), CONTACT).when(category == LISTING_VIEW_CATEGORY, VIEW)
            .when(is_search_url("event_url"), SEARCH))
    steps = (events.where("event_visitorID is not null and event_time is not null")
             .select(F.col("event_visitorID").alias("visitor_id"), F.col("event_time").alias("time"), kind.alias("kind"),
                     F.col("event_sessionID").alias("session"), F.col("event_label").alias("label"))
             .where("kind is not null"))
    rows = match_pattern(steps, "visitor_id", ["time", "kind", "session", "label"], "kind", JOURNEY, partitions)
    is_view = F.col("kind") == VIEW
    return (rows.where("match is not null").groupBy("visitor_id", F.col("match").cast("int").alias("journey"))
            .agg(F.min("time").alias("search_time"), F.min(F.when(is_view, F.col("time"))).alias("first_view_time"),
                 F.max(F.when(F.col("finishes"), F.col("time"))).alias("contact_time"),
                 F.countDistinct(F.when(F.col("kind") != CONTACT, F.col("session"))).alias("sessions"),
                 F.countDistinct(F.when(is_view, F.col("label"))).alias("listings"))
            .where("contact_time is not null"))


def contact_journeys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_journeys(tables.visitor_events(spark, data_dir))


def visitor_peak_pace(events: DataFrame, minutes: int = 10) -> DataFrame:
    """Per visitor, the most different listings opened within any ``minutes``, from when, and the listings of all time.

    A view counts in every window that starts at or before it, less than
    ``minutes`` earlier and after the visitor's last view of the same listing.
    So each view adds one to a stretch of window starts, and a running sum
    finds the highest. Stretches are no longer than a block of ``minutes``,
    so blocks are summed on their own.
    """
    span = minutes * 60_000_000
    at = F.unix_micros("event_time")
    views = (events.where((F.col("event_category") == LISTING_VIEW_CATEGORY) & F.col("event_visitorID").isNotNull()
                          & F.col("event_time").isNotNull() & F.col("event_label").isNotNull())
             .select(F.col("event_visitorID").alias("visitor_id"), F.col("event_label").alias("label"), at.alias("at")).distinct())

    def block(c):
        return F.floor(F.col(c) / F.lit(span)).cast("long")

    # The view before: within a block by its rows, at its start from the last view of the block before.
    in_block = Window.partitionBy("visitor_id", "label", "block").orderBy("at")
    later = (views.withColumn("block", block("at")).withColumn("before", F.lag("at").over(in_block)).where("before is not null")
             .select("visitor_id", "at", "before"))
    ends = views.groupBy("visitor_id", "label", block("at").alias("block")).agg(F.min("at").alias("at"), F.max("at").alias("last"))
    by_block = Window.partitionBy("visitor_id", "label").orderBy("block")
    first = ends.select("visitor_id", "at", F.lag("last").over(by_block).alias("before"))
    earliest = F.col("at") - F.lit(span)
    stretches = (later.unionByName(first).withColumn("before", F.greatest(earliest, F.coalesce("before", earliest)))
                 .select("visitor_id", "at", "before", F.explode(F.sequence(block("before"), block("at"))).alias("block")))
    # A stretch holds the starts after ``before`` up to ``at``; every view is also a start.
    changes = (stretches.select("visitor_id", "block", F.explode(F.array(
        F.struct(F.col("before").alias("at"), F.lit(1).alias("change"), F.lit(False).alias("is_start")),
        F.struct(F.col("at"), F.lit(-1).alias("change"), (F.col("block") == block("at")).alias("is_start")))).alias("c"))
        .groupBy("visitor_id", "block", "c.at").agg(F.sum("c.change").alias("change"), F.max("c.is_start").alias("is_start")))
    until = Window.partitionBy("visitor_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("open"), (-F.col("at")).alias("earlier")))
    peaks = (changes.withColumn("open", F.sum("change").over(until)).where("is_start").groupBy("visitor_id").agg(best.alias("best")))
    totals = ends.select("visitor_id", "label").distinct().groupBy("visitor_id").agg(F.count("*").alias("listings"))
    return peaks.join(totals, "visitor_id").select(
        "visitor_id", F.col("best.open").alias("peak_listings"), F.timestamp_micros(-F.col("best.earlier")).alias("peak_start"), "listings")


def visitor_peak_pace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_peak_pace(tables.visitor_events(spark, data_dir))
