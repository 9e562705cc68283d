"""Graph jobs: co-viewed listings, their centrality, and visitor identity stitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import field
from beaconlake.operators.graph import co_occurring_pairs, connected_components, weighted_pagerank
from beaconlake.plans import tables
from beaconlake.plans.beacons import with_user_id
from beaconlake.plans.reports import listing_views


def co_viewed_listings(events: DataFrame, raw_listings: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Listing pairs viewed in the same session, in at least ``min_sessions`` sessions."""
    views = listing_views(events.where(F.col("event_sessionID").isNotNull()), raw_listings)
    pairs = co_occurring_pairs(views, "event_sessionID", "listing_id", min_groups=min_sessions)
    return pairs.select(F.col("item_a").alias("listing_a"), F.col("item_b").alias("listing_b"),
                        F.col("groups").alias("sessions"))


def co_viewed_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_viewed_listings(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def listing_coview_rank(spark: SparkSession, events: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Weighted PageRank of listings in the co-view graph (weights = shared sessions)."""
    pairs = co_viewed_listings(events, raw_listings)
    edges = pairs.select(F.col("listing_a").alias("a"), F.col("listing_b").alias("b"),
                         F.col("sessions").cast("double").alias("w"))
    return weighted_pagerank(spark, edges).select(F.col("node").alias("listing_id"), "rank", "degree")


def listing_coview_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_coview_rank(spark, tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def identity_nodes(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per log line, the array of typed identifiers seen on it (``fp:``, ``sid:``, ``device:``, ``user:``)."""
    p = F.col("path")
    lines = with_user_id(log.select("path"), accounts, keep_context=True)
    devices = F.transform(F.filter(F.col("_ctx"), lambda e: e["data"]["device"].isNotNull()),
                          lambda e: F.concat(F.lit("device:"), e["data"]["device"]))
    singles = F.array(F.concat(F.lit("fp:"), field(p, "fp")), F.concat(F.lit("sid:"), field(p, "sid")),
                      F.concat(F.lit("user:"), F.col("user_id")))
    nodes = F.array_distinct(F.array_compact(F.concat(singles, F.coalesce(devices, F.array().cast("array<string>")))))
    return lines.select(nodes.alias("nodes")).where(F.size("nodes") > 0)


def visitor_identity_graph(spark: SparkSession, log: DataFrame, accounts: DataFrame) -> DataFrame:
    """One identity per connected group of identifiers seen together on beacons.

    Each line links its identifiers as a star around its smallest one (as
    connected as all pairs, with linear edges), then connected components
    label every identifier with the smallest identifier of its group.
    """
    per_line = identity_nodes(log, accounts).withColumn("_hub", F.array_min("nodes"))
    edges = per_line.select(F.col("_hub").alias("src"), F.explode("nodes").alias("dst"))
    nodes = per_line.select(F.explode("nodes").alias("node"))
    labels = connected_components(spark, nodes, edges)
    return labels.select("node", F.col("component").alias("identity"))


def visitor_identity_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_identity_graph(spark, tables.pixel_log(spark, data_dir), tables.raw_accounts(spark, data_dir))
