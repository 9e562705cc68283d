"""Search demand against the listings on offer: how many fit a search, and which sessions went on to view one.

A search may leave a type open. Listings are therefore keyed under their own
type and under ANY, so that open and chosen types meet them in hash joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators import vocab as V
from beaconlake.operators.boxes import digits_of, point_blocks, range_blocks
from beaconlake.plans import tables
from beaconlake.plans.search import P, search_events, search_facets, with_types

ANY = "*"
TYPES = ["property_type", "listing_type"]
BOUNDS = ["min_price", "max_price", "min_bedrooms", "max_bedrooms"]


def _searched(kind: str) -> Column:
    return F.when(F.col(kind).isNull() | (F.col(kind) == "Any"), ANY).otherwise(F.col(kind))


def _offered(listings: DataFrame, property_types: DataFrame) -> DataFrame:
    """``listings`` with the property types and listing types whose searches they fit."""
    names = F.broadcast(property_types.select(F.col("type_code").alias("_code"), F.col("label").alias("_label")))
    listing_type = F.col("listingType")
    fits = F.array_compact(F.array(F.lit(ANY), F.when(listing_type.isin(0, 2), "Sale"), F.when(listing_type.isin(1, 2), "Rent")))
    return listings.join(names, F.col("propertyType") == F.col("_code"), "left").select(
        *[F.col(c) for c in listings.columns], F.array_compact(F.array(F.lit(ANY), "_label")).alias("property_types"), fits.alias("listing_types"))


def search_supply(facets: DataFrame, listings: DataFrame, property_types: DataFrame) -> DataFrame:
    """Searches and fitting listings for each searched combination of types, price range and bedroom range.

    Open types and bounds fit every listing; a listing without a price or
    bedrooms fits only where that range is open on both sides. Removed
    listings count nowhere.
    """
    bound = lambda c: F.when(F.col(P + c).rlike("^[0-9]{1,18}$"), F.col(P + c).try_cast("bigint")).alias(c)
    searches = (facets.select(*[F.col(P + c).alias(c) for c in TYPES], *[bound(c) for c in BOUNDS])
                .groupBy(*TYPES, *BOUNDS).agg(F.count("*").alias("searches")))
    live = listings.where(F.coalesce(F.col("isRemoved") != 1, F.lit(True)))
    # Listings that differ in nothing that is searched for are counted together before they are spread over blocks.
    groups = (_offered(live.select("propertyType", "listingType", F.col("price").cast("bigint"), F.col("bedrooms").cast("bigint")), property_types)
              .groupBy("property_types", "listing_types", "price", "bedrooms").agg(F.count("*").alias("n")))
    digits = {c: digits_of(groups, c) for c in ("price", "bedrooms")}
    keys = ["_property", "_listing", "_price", "_bedrooms"]
    supply = groups.select(F.explode("property_types").alias("_property"), "listing_types", "price", "bedrooms", "n")
    supply = supply.select("_property", F.explode("listing_types").alias("_listing"), "price", "bedrooms", "n")
    supply = supply.select("_property", "_listing", F.explode(point_blocks(F.col("price"), digits["price"])).alias("_price"), "bedrooms", "n")
    supply = (supply.select("_property", "_listing", "_price", F.explode(point_blocks(F.col("bedrooms"), digits["bedrooms"])).alias("_bedrooms"), "n")
              .groupBy(*keys).agg(F.sum("n").alias("n")))
    ranges = [range_blocks(F.col(f"min_{c}"), F.col(f"max_{c}"), digits[c]) for c in ("price", "bedrooms")]
    # An empty range has no block, but its search stays.
    asked = searches.select("*", *[_searched(t).alias(k) for t, k in zip(TYPES, keys)], F.explode_outer(ranges[0]).alias("_price"))
    asked = asked.select("*", F.explode_outer(ranges[1]).alias("_bedrooms"))
    return (asked.join(supply, keys, "left").groupBy(*TYPES, *BOUNDS, "searches")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("matching_listings")))


def search_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return search_supply(search_facets(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab)),
                         tables.listings(spark, data_dir), tables.property_types(spark, data_dir))


def search_to_matching_view(events: DataFrame, vocab: DataFrame, listings: DataFrame, property_types: DataFrame) -> DataFrame:
    """Searching sessions by searched types, and those that later viewed a listing of these types.

    A session's first search of a pair of types and its last view of a fitting
    listing decide, so only one row of each is joined, however long a session is.
    """
    named = events.where("event_sessionID is not null and event_time is not null")
    first = (with_types(search_events(named).select("event_sessionID", "event_time", "event_url"), vocab, small=V.is_small(vocab))
             .groupBy("event_sessionID", *[F.col(P + t).alias(t) for t in TYPES]).agg(F.min("event_time").alias("searched"))
             .select("*", *[_searched(t).alias(f"_{t}") for t in TYPES]))
    offered = _offered(listings.select(F.col("id").alias("_id"), "propertyType", "listingType"), property_types)
    # One row a session and kind of listing, before kinds are spread over the searches they fit.
    viewed = (named.where(F.col("event_category") == "Property").select("event_sessionID", "event_time", "event_label")
              .join(offered, F.col("event_label") == F.col("_id"))
              .groupBy("event_sessionID", "property_types", "listing_types").agg(F.max("event_time").alias("viewed"))
              .select("event_sessionID", F.explode("property_types").alias("_property_type"), "listing_types", "viewed")
              .select("event_sessionID", "_property_type", F.explode("listing_types").alias("_listing_type"), "viewed")
              .groupBy("event_sessionID", "_property_type", "_listing_type").agg(F.max("viewed").alias("viewed")))
    joined = first.join(viewed, ["event_sessionID", "_property_type", "_listing_type"], "left")
    return (joined.groupBy(*TYPES).agg(F.count("*").alias("searching_sessions"), F.count_if(F.col("viewed") >= F.col("searched")).alias("matching_sessions"))
            .withColumn("match_rate", F.col("matching_sessions") / F.col("searching_sessions")))


def search_to_matching_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_to_matching_view(tables.tracker_events(spark, data_dir), tables.term_labels(spark, data_dir),
                                   tables.listings(spark, data_dir), tables.property_types(spark, data_dir))
