"""Listing activity: which listings each session viewed and who the agent is.

The two dimensions are joined first (listing -> submitting agent), so the
large event side meets a single, already-combined dimension in one join.
That dimension is broadcast when its row count is proven small; otherwise a
shuffle join with adaptive skew splitting absorbs the few hot listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.plans import tables
from beaconlake.plans.extract import extract_events
from beaconlake.sources.dimensions import load_accounts, load_listings, read_export_csv

LISTING_VIEW_CATEGORY = "Property"

ACTIVITY_COLUMNS = ("properties_id", "listing_type", "property_price", "property_locality", "property_latitude",
                    "property_longitude", "property_is_show_on_landing", "property_is_featured_type",
                    "property_locality_id", "property_agent_name", "property_agent_type", "property_market_type",
                    "session_id")


def listing_agents(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Listings with their submitting agent (inner join on the agent id as text)."""
    agents = accounts.select(F.col("id").alias("_agent_id"), F.col("display_name").alias("property_agent_name"),
                             F.col("userType").alias("property_agent_type"))
    return (listings.select(
        F.col("id").alias("properties_id"), F.col("submitterId"), F.col("listingType").alias("listing_type"),
        F.col("price").alias("property_price"), F.col("localityString").alias("property_locality"),
        F.col("latitude").alias("property_latitude"), F.col("longitude").alias("property_longitude"),
        F.col("showOnLanding").alias("property_is_show_on_landing"),
        F.col("featureType").alias("property_is_featured_type"), F.col("localityId").alias("property_locality_id"),
        F.col("marketType").alias("property_market_type"))
        .join(agents, F.col("submitterId") == F.col("_agent_id"), "inner")
        .drop("submitterId", "_agent_id"))


def listing_activity(events: DataFrame, listings: DataFrame, accounts: DataFrame,
                     dimension: DataFrame | None = None) -> DataFrame:
    """One row per listing-view event and matching listing with a known agent."""
    dim = dimension if dimension is not None else broadcast_if_small(listing_agents(listings, accounts))
    views = (events.where(F.col("event_category") == LISTING_VIEW_CATEGORY)
             .select(F.col("event_label"), F.col("event_sessionID").alias("session_id")))
    return views.join(dim, views["event_label"] == dim["properties_id"], "inner").select(*ACTIVITY_COLUMNS)


def listing_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_activity(tables.tracker_events(spark, data_dir), tables.listings(spark, data_dir),
                            tables.accounts(spark, data_dir))


def log_listing_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing activity straight from raw log lines, without a stored hub."""
    events = extract_events(tables.pixel_log(spark, data_dir), None)
    return listing_activity(events, tables.listings(spark, data_dir), tables.accounts(spark, data_dir))


def orphan_listings(raw_listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Listings whose submitter is missing, blank or absent from the account export."""
    ids = accounts.select(F.col("id").alias("_account_id"))
    return (raw_listings.select("id", "submitterId")
            .join(ids, F.col("submitterId") == F.col("_account_id"), "left_anti"))


def orphan_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_listings(tables.raw_listings(spark, data_dir), tables.raw_accounts(spark, data_dir))


def load_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listings(spark, data_dir)


def load_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.accounts(spark, data_dir)


def listing_activity_from_exports(events: DataFrame, listings_csv: str, accounts_csv: str) -> DataFrame:
    """Listing activity from the site's CSV exports (a file or a folder of files each)."""
    spark = events.sparkSession
    return listing_activity(events, load_listings(read_export_csv(spark, listings_csv)),
                            load_accounts(read_export_csv(spark, accounts_csv)))
