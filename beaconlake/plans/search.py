"""Search jobs: the visitor's search filters per search event, and search reports.

The 18 facets are computed in one projection over the search events; the
three vocabulary lookups of the code facets and the two type lookups are
broadcast hash joins, so the whole job is a single map-only stage over the
hub (or over freshly extracted log lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import search as S
from beaconlake.functions.fields import utc_date
from beaconlake.operators import vocab as V
from beaconlake.operators.stats import nearest_rank_percentiles
from beaconlake.plans import tables
from beaconlake.plans.extract import extract_events

P = "event_search_param_"

FACET_COLUMNS = tuple(P + c for c in (
    "listing_type", "property_type", "rent_type", "price_evaluation", "certification_type", "min_price",
    "max_price", "keyword", "min_land_size", "max_land_size", "min_building_size", "max_building_size",
    "min_bedrooms", "max_bedrooms", "min_bathrooms", "max_bathrooms", "sort_type", "pagination"))


def search_events(events: DataFrame) -> DataFrame:
    """Events whose URL contains a search marker (repeats kept)."""
    return events.where(S.is_search_url(F.col("event_url")))


def with_types(df: DataFrame, vocab: DataFrame, url: str = "event_url", small: bool = True) -> DataFrame:
    """Add the listing-type and property-type facets (vocabulary lookups)."""
    df = V.lookup(df, vocab, S.listing_type_text(F.col(url)), P + "listing_type", small=small)
    return V.lookup(df, vocab, S.property_type_text(F.col(url)), P + "property_type", normalise=S.normalise_type,
                    small=small)


def with_codes(df: DataFrame, vocab: DataFrame, url: str = "event_url", small: bool = True) -> DataFrame:
    """Add the rent-type, price-evaluation and certificate facets (vocabulary lookups)."""
    df = V.lookup(df, vocab, S.rent_type_token(F.col(url)), P + "rent_type", small=small)
    df = V.lookup(df, vocab, S.price_evaluation_token(F.col(url)), P + "price_evaluation", small=small)
    return V.lookup(df, vocab, S.certification_token(F.col(url)), P + "certification_type", small=small)


def with_bounds(df: DataFrame, url: str = "event_url") -> DataFrame:
    """Add the price, size, room, keyword, sort and page facets (pure expressions)."""
    u = F.col(url)
    min_price, max_price = S.price_bounds(u)
    min_land, max_land = S.land_size_bounds(u)
    min_building, max_building = S.building_size_bounds(u)
    min_bed, max_bed = S.bedroom_bounds(u)
    min_bath, max_bath = S.bathroom_bounds(u)
    return df.select("*",
                     min_price.alias(P + "min_price"), max_price.alias(P + "max_price"),
                     S.keyword(u).alias(P + "keyword"),
                     min_land.alias(P + "min_land_size"), max_land.alias(P + "max_land_size"),
                     min_building.alias(P + "min_building_size"), max_building.alias(P + "max_building_size"),
                     min_bed.alias(P + "min_bedrooms"), max_bed.alias(P + "max_bedrooms"),
                     min_bath.alias(P + "min_bathrooms"), max_bath.alias(P + "max_bathrooms"),
                     S.sort_code(u).alias(P + "sort_type"), S.page_number(u).alias(P + "pagination"))


def search_facets(events: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """The 18 search facets of every search event, in fixed column order."""
    df = search_events(events).select("event_url")
    df = with_codes(with_types(df, vocab, small=small_vocab), vocab, small=small_vocab)
    return with_bounds(df).select(*FACET_COLUMNS)


def search_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return search_facets(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab))


def log_search_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search facets straight from raw log lines, for backfills without a stored hub."""
    vocab = tables.term_labels(spark, data_dir)
    events = extract_events(tables.pixel_log(spark, data_dir), None)
    return search_facets(events, vocab, V.is_small(vocab))


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_events(tables.tracker_events(spark, data_dir))


def search_listing_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    df = _searches(spark, data_dir).select("event_url")
    return V.lookup(df, vocab, S.listing_type_text(F.col("event_url")), P + "listing_type", small=V.is_small(vocab))


def search_property_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    df = _searches(spark, data_dir).select("event_url")
    return V.lookup(df, vocab, S.property_type_text(F.col("event_url")), P + "property_type",
                    normalise=S.normalise_type, small=V.is_small(vocab))


def search_code_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return with_codes(_searches(spark, data_dir).select("event_url"), vocab, small=V.is_small(vocab))


def _bounds_subset(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    return with_bounds(_searches(spark, data_dir).select("event_url")).select("event_url", *[P + n for n in names])


def search_price_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bounds_subset(spark, data_dir, ["min_price", "max_price"])


def search_size_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bounds_subset(spark, data_dir,
                          ["min_land_size", "max_land_size", "min_building_size", "max_building_size"])


def search_room_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bounds_subset(spark, data_dir, ["min_bedrooms", "max_bedrooms", "min_bathrooms", "max_bathrooms"])


def search_keyword_sort_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bounds_subset(spark, data_dir, ["keyword", "sort_type", "pagination"])


def search_land_size_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _searches(spark, data_dir).select(
        "event_url", S.land_size_raw(F.col("event_url")).alias(P + "land_size"))


def search_demand_daily(events: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """Daily searches and searching sessions per searched property type and listing type."""
    df = search_events(events).where(F.col("event_time").isNotNull()).select("event_url", "event_time",
                                                                              "event_sessionID")
    df = with_types(df, vocab, small=small_vocab)
    return (df.groupBy(utc_date(F.col("event_time")).alias("event_date"),
                       F.col(P + "property_type").alias("property_type"),
                       F.col(P + "listing_type").alias("listing_type"))
            .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("event_sessionID").alias("sessions")))


def search_demand_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return search_demand_daily(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab))


# Largest value of a signed 64-bit integer, as text, for range checks on digit runs.
_MAX_LONG_TEXT = "9223372036854775807"


def _fits_long(text) -> F.Column:
    digits = F.regexp_replace(text, "^0+(?=.)", "")
    return (text.rlike("^[0-9]+$")
            & ((F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= F.lit(_MAX_LONG_TEXT)))))


def searched_max_prices(events: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """(property_type, value) of search events with a property type and a numeric max price."""
    df = search_events(events).select("event_url")
    df = V.lookup(df, vocab, S.property_type_text(F.col("event_url")), "property_type", normalise=S.normalise_type,
                  small=small_vocab)
    _, max_price = S.price_bounds(F.col("event_url"))
    df = df.select("property_type", max_price.alias("max_price"))
    return (df.where(F.col("property_type").isNotNull() & _fits_long(F.col("max_price")))
            .select("property_type", F.col("max_price").cast("bigint").alias("value")))


def search_price_percentiles(events: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the searched maximum price per property type."""
    values = searched_max_prices(events, vocab, small_vocab)
    return nearest_rank_percentiles(values, ["property_type"], "value", {"p50": 50, "p90": 90})


def search_price_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return search_price_percentiles(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab))


def approx_search_price_quantiles(events: DataFrame, vocab: DataFrame, small_vocab: bool = True,
                                  accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate median and p90 per property type (mergeable quantile sketches).

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches after the shuffle, so a hot property type costs no more
    than any other; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    values = searched_max_prices(events, vocab, small_vocab)
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (values.groupBy("property_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("property_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_search_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return approx_search_price_quantiles(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab))


def approx_top_keywords(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Frequent search keywords (trimmed, lower-cased) with their counts.

    Counting is a partial (map-side) aggregation, so a hot keyword is
    combined before the shuffle. The exact count is kept, which satisfies
    any approximation bound; keywords below ``min_share`` of all keyword
    searches are dropped as not frequent.
    """
    trimmed = F.regexp_replace(S.keyword(F.col("event_url")), r"(?U)^\s+|\s+$", "")
    kw = search_events(events).select(F.lower(trimmed).alias("keyword")).where(F.col("keyword").isNotNull())
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("count_estimate")).withColumn("_k", F.lit(0))
    total = counts.groupBy("_k").agg(F.sum("count_estimate").alias("_n"))
    return (counts.join(F.broadcast(total), "_k")
            .where(F.col("count_estimate") >= F.col("_n") * F.lit(min_share))
            .select("keyword", "count_estimate"))


def approx_top_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_keywords(tables.tracker_events(spark, data_dir))


def search_conversion_daily(events: DataFrame, vocab: DataFrame, small_vocab: bool = True) -> DataFrame:
    """Daily searching sessions and how many went on to view a listing, per searched property type.

    A session's first search is its earliest search event (ties: smallest
    URL in byte order); its date and searched property type come from that
    event. It converts when it has a listing view at or after that time.
    Both sides are aggregated per session before they meet.
    """
    timed = events.where(F.col("event_sessionID").isNotNull() & F.col("event_time").isNotNull())
    firsts = (search_events(timed).groupBy("event_sessionID")
              .agg(F.min(F.struct(F.col("event_time").alias("t"), F.col("event_url").alias("u"))).alias("_first"))
              .select(F.col("event_sessionID").alias("_s"), F.col("_first.t").alias("_t"), F.col("_first.u").alias("_u")))
    typed = V.lookup(firsts, vocab, S.property_type_text(F.col("_u")), "property_type", normalise=S.normalise_type,
                     small=small_vocab)
    last_view = (timed.where(F.col("event_category") == F.lit("Property")).groupBy("event_sessionID")
                 .agg(F.max("event_time").alias("_last_view")))
    joined = typed.join(last_view, F.col("_s") == F.col("event_sessionID"), "left")
    converted = F.coalesce(F.col("_last_view") >= F.col("_t"), F.lit(False))
    return (joined.groupBy(utc_date(F.col("_t")).alias("event_date"), "property_type")
            .agg(F.count(F.lit(1)).alias("searching_sessions"), F.count(F.when(converted, 1)).alias("converted_sessions"))
            .withColumn("conversion_rate", F.col("converted_sessions") / F.col("searching_sessions")))


def search_conversion_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = tables.term_labels(spark, data_dir)
    return search_conversion_daily(tables.tracker_events(spark, data_dir), vocab, V.is_small(vocab))
