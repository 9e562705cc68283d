"""Listing, agent and traffic reports over the events hub.

Listing views are category ``Property`` events whose label is a known
listing id (exact text); the id set is a semi-join against the listing
dimension, broadcast when proven small. Reports are partial aggregations
keyed by day and entity, so hot listings and the hot agent are combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import clean_text, join_name, utc_date, utc_hour_start
from beaconlake.operators import vocab as V
from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.operators.stats import nearest_rank_percentiles
from beaconlake.operators.topk import top_k
from beaconlake.plans import tables
from beaconlake.plans.listings import LISTING_VIEW_CATEGORY, listing_activity

AGENT_MARKER = "Agent"


def listing_views(events: DataFrame, raw_listings: DataFrame, with_submitter: bool = False,
                  raw_submitter: bool = False) -> DataFrame:
    """Listing-view events matched to a known listing; adds ``listing_id`` (and ``submitterId``).

    The submitter id is cleaned (``NULL`` text and ``''`` become NULL) unless
    ``raw_submitter`` asks for the exported text as it is.
    """
    cols = [F.col("id").alias("listing_id")]
    if with_submitter:
        submitter = F.col("submitterId") if raw_submitter else clean_text(F.col("submitterId"))
        cols.append(submitter.alias("submitterId"))
    ids = broadcast_if_small(raw_listings.select(*cols))
    views = events.where(F.col("event_category") == LISTING_VIEW_CATEGORY)
    return views.join(ids, views["event_label"] == ids["listing_id"], "inner")


def listing_views_daily(events: DataFrame, raw_listings: DataFrame) -> DataFrame:
    views = listing_views(events.where(F.col("event_time").isNotNull()), raw_listings)
    return (views.groupBy(utc_date(F.col("event_time")).alias("event_date"), "listing_id")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("event_sessionID").alias("sessions"),
                 F.countDistinct("event_visitorID").alias("visitors")))


def listing_views_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_views_daily(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def top_listings_daily(events: DataFrame, raw_listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed listings of each day (ties by listing id)."""
    daily = (listing_views(events.where(F.col("event_time").isNotNull()), raw_listings)
             .groupBy(utc_date(F.col("event_time")).alias("event_date"), "listing_id")
             .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_k(daily, ["event_date"], [F.col("views").desc(), F.col("listing_id").asc()], k,
                   bucket_key=["listing_id"])
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "listing_id", "views")


def top_listings_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_listings_daily(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def listing_reach(events: DataFrame, raw_listings: DataFrame) -> DataFrame:
    views = listing_views(events, raw_listings)
    return (views.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("event_sessionID").alias("sessions"),
                 F.countDistinct("event_visitorID").alias("visitors"),
                 F.countDistinct(utc_date(F.col("event_time"))).alias("days"),
                 F.countDistinct("event_ip").alias("addresses")))


def listing_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_reach(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def approx_listing_reach(events: DataFrame, raw_listings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Views per listing (exact) with HyperLogLog estimates of distinct sessions and visitors.

    The sketches start small and grow with a listing's visitors, so rarely viewed listings cost little.
    """
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
    views = listing_views(events, raw_listings)
    return (views.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 estimate("event_sessionID").alias("sessions_estimate"),
                 estimate("event_visitorID").alias("visitors_estimate")))


def approx_listing_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_listing_reach(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def unmatched_listing_labels(events: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Listing-view labels that name no known listing (NULL label is one group)."""
    ids = broadcast_if_small(raw_listings.select(F.col("id").alias("_listing_id")))
    views = events.where(F.col("event_category") == LISTING_VIEW_CATEGORY)
    unmatched = views.join(ids, views["event_label"] == ids["_listing_id"], "left_anti")
    return (unmatched.groupBy("event_label")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_sessionID").alias("sessions")))


def unmatched_listing_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_listing_labels(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def agent_names(raw_accounts: DataFrame) -> DataFrame:
    return raw_accounts.select(F.col("id").alias("_account_id"),
                               join_name(F.col("firstName"), F.col("lastName")).alias("agent_name"))


def agent_views_daily(events: DataFrame, raw_listings: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Daily listing views per submitting agent, named where the account is known."""
    views = listing_views(events.where(F.col("event_time").isNotNull()), raw_listings, with_submitter=True)
    daily = (views.where(F.col("submitterId").isNotNull())
             .groupBy(utc_date(F.col("event_time")).alias("event_date"), F.col("submitterId").alias("agent_id"))
             .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("listing_id").alias("listings"),
                  F.countDistinct("event_sessionID").alias("sessions")))
    names = broadcast_if_small(agent_names(raw_accounts))
    return (daily.join(names, daily["agent_id"] == names["_account_id"], "left")
            .select("event_date", "agent_id", "agent_name", "views", "listings", "sessions"))


def agent_views_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_views_daily(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir),
                             tables.raw_accounts(spark, data_dir))


def agent_contacts_daily(events: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Daily agent-related events per agent account, category and action."""
    ids = broadcast_if_small(raw_accounts.select(F.col("id").alias("agent_id")))
    rows = events.where(F.col("event_category").contains(AGENT_MARKER) & F.col("event_time").isNotNull())
    matched = rows.join(ids, rows["event_label"] == ids["agent_id"], "inner")
    return (matched.groupBy(utc_date(F.col("event_time")).alias("event_date"), "agent_id", "event_category",
                            "event_action")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_sessionID").alias("sessions")))


def agent_contacts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_contacts_daily(tables.tracker_events(spark, data_dir), tables.raw_accounts(spark, data_dir))


def listing_leads(events: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Per listing: viewing sessions, sessions that later acted on the listing's own agent, and the rate.

    A (session, listing) view leads when the session's latest action on the
    submitting agent is at or after its first view of the listing, so both
    sides are aggregated per session before they are joined.
    """
    timed = events.where(F.col("event_sessionID").isNotNull() & F.col("event_time").isNotNull())
    views = (listing_views(timed, raw_listings, with_submitter=True, raw_submitter=True)
             .groupBy("event_sessionID", "listing_id", "submitterId")
             .agg(F.min("event_time").alias("_first_view")))
    actions = (timed.where(F.col("event_category").contains(AGENT_MARKER) & F.col("event_label").isNotNull())
               .groupBy(F.col("event_sessionID").alias("_a_session"), F.col("event_label").alias("_a_agent"))
               .agg(F.max("event_time").alias("_last_action")))
    cond = (views["event_sessionID"] == actions["_a_session"]) & (views["submitterId"] == actions["_a_agent"])
    joined = views.join(actions, cond, "left")
    lead = F.coalesce(F.col("_last_action") >= F.col("_first_view"), F.lit(False))
    return (joined.groupBy("listing_id")
            .agg(F.countDistinct("event_sessionID").alias("view_sessions"),
                 F.countDistinct(F.when(lead, F.col("event_sessionID"))).alias("lead_sessions"))
            .withColumn("lead_rate", F.col("lead_sessions") / F.col("view_sessions")))


def listing_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_leads(tables.tracker_events(spark, data_dir), tables.raw_listings(spark, data_dir))


def market_type_views(activity: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """Listing activity rows per market label (market-type vocabulary)."""
    m = F.col("property_market_type")
    token = F.when(m.isNotNull(), F.concat(F.lit("market_type_"), m.cast("string")))
    labelled = V.lookup(activity, vocab, token, "market_type", small=small_vocab)
    return (labelled.groupBy("market_type")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("properties_id").alias("listings"),
                 F.countDistinct("session_id").alias("sessions")))


def market_type_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    activity = listing_activity(tables.tracker_events(spark, data_dir), tables.listings(spark, data_dir),
                                tables.accounts(spark, data_dir))
    return market_type_views(activity, vocab, V.is_small(vocab))


def category_action_daily(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_category", "event_action",
                     "event_platform_type")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_ip").alias("addresses")))


def category_action_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_action_daily(tables.tracker_events(spark, data_dir))


def platform_hourly_counts(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "event_platform_type")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_sessionID").alias("sessions"),
                 F.countDistinct("event_visitorID").alias("visitors")))


def platform_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_hourly_counts(tables.tracker_events(spark, data_dir))


def locality_traffic_daily(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("event_date"),
                     F.col("event_ip_to_locality").alias("locality"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_ip").alias("addresses"),
                 F.countDistinct("event_sessionID").alias("sessions")))


def locality_traffic_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return locality_traffic_daily(tables.tracker_events(spark, data_dir))


def listing_price_by_locality(listings: DataFrame) -> DataFrame:
    """Supply and asking prices per locality and listing type, with the nearest-rank median."""
    keys = ["localityId", "listingType"]
    summary = (listings.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
                    F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    medians = nearest_rank_percentiles(listings, keys, "price", {"median_price": 50}).drop("n")
    medians = medians.select(*[F.col(k).alias("_m_" + k) for k in keys], "median_price")
    cond = None
    for k in keys:
        c = summary[k].eqNullSafe(medians["_m_" + k])
        cond = c if cond is None else cond & c
    return (summary.join(medians, cond, "left")
            .select(*keys, "listings", "priced", "min_price", "max_price", "median_price"))


def listing_price_by_locality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_price_by_locality(tables.listings(spark, data_dir))


def agent_portfolio(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per submitting agent: listings, live and featured counts, price range and name."""
    per_agent = (listings.where(F.col("submitterId").isNotNull())
                 .groupBy(F.col("submitterId").alias("agent_id"))
                 .agg(F.count(F.lit(1)).alias("listings"),
                      F.count(F.when(F.col("isRemoved") == 0, 1)).alias("live"),
                      F.count(F.when(F.col("featureType") > 0, 1)).alias("featured"),
                      F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    acc = broadcast_if_small(accounts.select(F.col("id").alias("_account_id"), F.col("display_name")))
    joined = per_agent.join(acc, per_agent["agent_id"] == acc["_account_id"], "left")
    return joined.select("agent_id", F.col("display_name").alias("agent_name"),
                         F.col("_account_id").isNotNull().alias("known_agent"), "listings", "live", "featured",
                         "min_price", "max_price")


def agent_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_portfolio(tables.listings(spark, data_dir), tables.accounts(spark, data_dir))
