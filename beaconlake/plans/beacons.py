"""Jobs over raw collector lines: parameters, contexts, identities, retries and quality.

All per-line work is expression-only (regex, decoding, JSON) and runs in
the scan stage; aggregations are partial (map-side) before any shuffle, so
the hot carrier-gateway address or a retry storm on one event id is reduced
before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import context as C
from beaconlake.functions.fields import (epoch_millis_time, field, parse_offset_time, raw_field, utc_date,
                                         utc_hour_start)
from beaconlake.functions.network import address_kind, ipv4_value, is_ipv4
from beaconlake.operators.geo import locate, locality_text
from beaconlake.operators.joins import left_lookup
from beaconlake.plans import tables
from beaconlake.session import work_dir
from beaconlake.sources.snapshots import read_snapshot, write_snapshot
from beaconlake.sources.log import LOG_COLUMNS

BEACON_PREFIX = "/i?"
HEALTH_CHECK_PATH = "/"


def is_beacon(path="path") -> F.Column:
    return F.col(path).startswith(BEACON_PREFIX)


# ---------------------------------------------------------------- parameters

def beacon_params(log: DataFrame) -> DataFrame:
    """One row per line and distinct parameter key: raw (undecoded) value of its last occurrence.

    The key list is materialised in its own projection, so finding each
    key's last position is one native array search per item.
    """
    items = F.filter(F.split(F.substring(F.col("path"), 4, 1 << 30), "&"), lambda x: F.instr(x, "=") > 0)
    split = log.select("path", items.alias("_items")).select(
        "path", "_items", F.transform("_items", lambda x: F.substring_index(x, "=", 1)).alias("_keys"))
    keyed = split.select("path", "_items", "_keys", F.reverse("_keys").alias("_rkeys"), F.size("_keys").alias("_n"))
    last = F.filter("_items", lambda x, i: F.col("_n") - F.array_position("_rkeys", F.element_at("_keys", i + 1)) == i)
    pairs = F.transform(last, lambda x: F.struct(F.substring_index(x, "=", 1).alias("k"),
                                                 F.substr(x, F.instr(x, "=") + 1).alias("v")))
    return (keyed.select("path", F.explode_outer(pairs).alias("_p")).where(F.col("_p").isNotNull())
            .select("path", F.col("_p.k").alias("param_key"), F.col("_p.v").alias("param_value")))


def beacon_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return beacon_params(tables.pixel_log(spark, data_dir))


def beacon_event_ids(log: DataFrame) -> DataFrame:
    """Event id, kind, tracker ids, and receive/device/sent times of every line."""
    p = F.col("path")
    return log.select("path", parse_offset_time(F.col("time")).alias("receive_time"),
                      *[field(p, k).alias(k) for k in ("eid", "e", "uid", "vid", "duid")],
                      epoch_millis_time(field(p, "dtm")).alias("device_time"),
                      epoch_millis_time(field(p, "stm")).alias("sent_time"))


def beacon_event_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return beacon_event_ids(tables.pixel_log(spark, data_dir))


# ---------------------------------------------------------------- contexts

def context_entries(log: DataFrame) -> DataFrame:
    """One row per line and context entry, flattened."""
    # The outer form keeps the optimiser from copying the decoding into an inferred filter.
    exploded = (C.with_context(log.select("path")).select("path", F.posexplode_outer("_ctx").alias("pos", "_e"))
                .where(F.col("pos").isNotNull()))
    e = F.col("_e")
    return exploded.select(
        "path", F.col("pos").cast("int").alias("pos"), e["schema"].alias("schema"), e["userId"].alias("user_id"),
        e["userType"].alias("user_type"), e["sId"].alias("s_id"), e["location"].alias("location"),
        e["data"]["userId"].alias("data_user_id"), e["data"]["device"].alias("device"),
        e["data"]["appVersion"].alias("app_version"), e["data"]["osVersion"].alias("os_version"))


def context_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_entries(tables.pixel_log(spark, data_dir))


def context_usernames(log: DataFrame) -> DataFrame:
    return C.with_context(log.select("path")).select("path", C.context_username("_ctx").alias("username"))


def context_usernames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_usernames(tables.pixel_log(spark, data_dir))


def accounts_by_username(accounts: DataFrame) -> DataFrame:
    """Username -> the numerically smallest account id holding it (non-numeric ids only as a last resort)."""
    number = F.col("id").try_cast("decimal(38,0)")
    order = F.struct(number.isNull(), number, F.col("id"))
    return (accounts.where(F.col("username").isNotNull())
            .groupBy(F.col("username").alias("_acct_username"))
            .agg(F.min_by(F.col("id"), order).alias("_acct_id")))


def with_user_id(log: DataFrame, accounts: DataFrame, keep_context: bool = False) -> DataFrame:
    """Add ``user_id``: the ``uid`` field, else the account id of the context username.

    With ``keep_context`` the decoded context entries stay available as ``_ctx``.
    """
    with_uid = log.withColumn("_uid", field(F.col("path"), "uid"))
    needed = None if keep_context else F.col("_uid").isNull()
    named = (C.with_context(with_uid, only_if=needed)
             .withColumn("_username", F.when(F.col("_uid").isNull(), C.context_username("_ctx"))))
    if not keep_context:
        named = named.drop("_ctx")
    joined = left_lookup(named, accounts_by_username(accounts), "_username", "_acct_username")
    return joined.withColumn("user_id", F.coalesce(F.col("_uid"), F.col("_acct_id"))).drop(
        "_uid", "_username", "_acct_username", "_acct_id")


def resolve_user_ids(log: DataFrame, accounts: DataFrame) -> DataFrame:
    return with_user_id(log.select("path", "ip", "time"), accounts).select("path", "ip", "time", "user_id")


def resolve_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_user_ids(tables.pixel_log(spark, data_dir), tables.raw_accounts(spark, data_dir))


def user_activity_daily(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily lines, events, sessions and mobile lines per identified account."""
    lines = with_user_id(log.select("path", "time"), accounts)
    p = F.col("path")
    t = parse_offset_time(F.col("time"))
    return (lines.where(F.col("user_id").isNotNull() & t.isNotNull())
            .groupBy(utc_date(t).alias("event_date"), "user_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(field(p, "eid")).alias("events"),
                 F.countDistinct(field(p, "sid")).alias("sessions"),
                 F.count(F.when(field(p, "p") == F.lit("mob"), 1)).alias("mobile_lines")))


def user_activity_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_daily(tables.pixel_log(spark, data_dir), tables.raw_accounts(spark, data_dir))


def app_version_share(log: DataFrame) -> DataFrame:
    """Daily lines and distinct devices per mobile app version (first device entry of each line)."""
    t = parse_offset_time(F.col("time"))
    per_line = C.with_context(log.select("path", "time")).select(t.alias("_t"), C.first_device_entry("_ctx").alias("_e"))
    return (per_line.where(F.col("_t").isNotNull() & F.col("_e").isNotNull())
            .groupBy(utc_date(F.col("_t")).alias("event_date"), F.col("_e.data.appVersion").alias("app_version"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("_e.data.device").alias("devices")))


def app_version_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_version_share(tables.pixel_log(spark, data_dir))


def device_user_links(log: DataFrame) -> DataFrame:
    """Device -> signed-in username pairs with line counts and first/last receive time."""
    pairs = F.array_distinct(F.transform(
        F.filter(F.col("_ctx"),
                 lambda e: e["data"]["device"].isNotNull() & e["data"]["userId"].isNotNull()),
        lambda e: F.struct(e["data"]["device"].alias("device"), e["data"]["userId"].alias("username"))))
    per_pair = C.with_context(log.select("path", "time")).select(parse_offset_time(F.col("time")).alias("_t"),
                                                                 F.explode_outer(pairs).alias("_p"))
    per_pair = per_pair.where(F.col("_p").isNotNull())
    return (per_pair.groupBy(F.col("_p.device").alias("device"), F.col("_p.username").alias("username"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen")))


def device_user_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_user_links(tables.pixel_log(spark, data_dir))


# ---------------------------------------------------------------- retries and lateness

def line_digest():
    """256-bit digest of all fields of a log line; stands for the line where equal lines are counted or grouped."""
    return F.unhex(F.sha2(F.to_json(F.struct(*LOG_COLUMNS)), 256))


def duplicate_beacons(log: DataFrame) -> DataFrame:
    """Event ids received on two or more beacon lines, with counts and receive span."""
    beacons = log.where(is_beacon()).withColumn("_eid", field(F.col("path"), "eid")).where(F.col("_eid").isNotNull())
    t = parse_offset_time(F.col("time"))
    return (beacons.groupBy(F.col("_eid").alias("eid"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(line_digest()).alias("distinct_lines"),
                 F.min(t).alias("first_receive"), F.max(t).alias("last_receive"))
            .where(F.col("lines") >= 2))


def duplicate_beacons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_beacons(tables.pixel_log(spark, data_dir))


# Tie-break order of the line kept for one event id.
KEEP_ORDER = ("path", "ip", "time", "remote", "agent", "referer", "host", "user", "method", "code", "size")


def dedup_log(log: DataFrame) -> DataFrame:
    """One line per event id (earliest receive time, then smallest fields) and one per identical other line.

    The pick is ``min(struct(...))``, a partial aggregation, so a retry storm
    on one id is reduced map-side instead of being gathered in one task.
    """
    t = parse_offset_time(F.col("time"))
    line = F.struct(t.isNull().alias("_late"), F.coalesce(t, F.timestamp_micros(F.lit(0))).alias("_t"),
                    *[F.col(c) for c in KEEP_ORDER])
    eid = field(F.col("path"), "eid")
    # Lines without an event id are grouped by their digest.
    key = log.withColumn("_eid", eid).withColumn("_digest", F.when(F.col("_eid").isNull(), line_digest()))
    return (key.groupBy("_eid", "_digest").agg(F.min(line).alias("_k"))
            .select(*[F.col("_k")[c].alias(c) for c in LOG_COLUMNS]))


def dedup_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_log(tables.pixel_log(spark, data_dir))


def late_beacons(log: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Lines received more than ``lag_seconds`` after the device recorded them."""
    ids = log.select("path", parse_offset_time(F.col("time")).alias("receive_time"),
                     field(F.col("path"), "eid").alias("eid"),
                     epoch_millis_time(field(F.col("path"), "dtm")).alias("device_time"))
    lag_micros = F.unix_micros("receive_time") - F.unix_micros("device_time")
    return (ids.where(lag_micros > F.lit(lag_seconds * 1_000_000))
            .select("path", "eid", "receive_time", "device_time",
                    F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")))


def late_beacons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_beacons(tables.pixel_log(spark, data_dir))


# ---------------------------------------------------------------- addresses and quality

def address_quality_daily(log: DataFrame) -> DataFrame:
    t = parse_offset_time(F.col("time"))
    return (log.where(t.isNotNull())
            .groupBy(utc_date(t).alias("event_date"), address_kind(F.col("ip")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("ip").alias("addresses")))


def address_quality_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_quality_daily(tables.pixel_log(spark, data_dir))


def lines_per_address(log: DataFrame) -> DataFrame:
    """Distinct client address texts with their line counts (partial aggregation first)."""
    return log.groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))


def geolocate_addresses(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Geography of every distinct client address, looked up once per address."""
    located = locate(lines_per_address(log), "ip", ranges)
    return located.select(
        "ip", F.col("_geo_country").alias("country"), F.col("_geo_subdivision").alias("subdivision"),
        F.col("_geo_city").alias("city"),
        locality_text(F.col("_geo_country"), F.col("_geo_subdivision"), F.col("_geo_city"),
                      F.col("_geo_matched")).alias("locality"),
        "lines")


def geolocate_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geolocate_addresses(tables.pixel_log(spark, data_dir), tables.ip_ranges(spark, data_dir))


def unlocated_addresses(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid IPv4 addresses no range covers, with their traffic."""
    valid = lines_per_address(log).where(ipv4_value(F.col("ip")).isNotNull())
    located = locate(valid, "ip", ranges)
    return located.where(~F.col("_geo_matched")).select("ip", ipv4_value(F.col("ip")).alias("ip_value"), "lines")


def unlocated_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlocated_addresses(tables.pixel_log(spark, data_dir), tables.ip_ranges(spark, data_dir))


def health_check_hourly(log: DataFrame) -> DataFrame:
    t = parse_offset_time(F.col("time"))
    return (log.where(t.isNotNull())
            .groupBy(utc_hour_start(t).alias("hour_start"), "host")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("path") == F.lit(HEALTH_CHECK_PATH), 1)).alias("health_checks"),
                 F.count(F.when(is_beacon(), 1)).alias("beacons"),
                 F.countDistinct(line_digest()).alias("distinct_lines")))


def health_check_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_check_hourly(tables.pixel_log(spark, data_dir))


# ---------------------------------------------------------------- validation

def failed_checks(log: DataFrame) -> DataFrame:
    """Every line with ``reasons``: the sorted names of the checks it fails (maybe empty)."""
    p = F.col("path")
    beacon = is_beacon()
    cx_present = raw_field(p, "cx").isNotNull()
    checks = [
        ("bad_address", ~is_ipv4("ip")),
        ("bad_context", beacon & cx_present & F.col("_ctx").isNull()),
        ("bad_time", parse_offset_time(F.col("time")).isNull()),
        ("no_event_id", beacon & raw_field(p, "eid").isNull()),
        ("not_beacon", ~beacon),
    ]
    flags = [F.when(cond, F.lit(name)) for name, cond in checks]
    # As a generated column, the checks run once, not again in a filter on them.
    return C.with_context(log).withColumn("reasons", F.explode_outer(F.array(F.array_compact(F.array(*flags))))).drop("_ctx")


def validate_log_lines(log: DataFrame) -> DataFrame:
    return failed_checks(log).where(F.size("reasons") > 0).select("path", "ip", "time", "reasons")


def validate_log_lines_job(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                           passed: str | None = None) -> DataFrame:
    """Write failing lines with their reasons to ``quarantine``, the others unchanged to ``passed``; return the failing ones."""
    quarantine, passed = quarantine or work_dir(spark, "quarantine"), passed or work_dir(spark, "valid-lines")
    valid, failing = split_valid_lines(tables.pixel_log(spark, data_dir))
    write_snapshot(valid, passed)
    write_snapshot(failing, quarantine)
    return read_snapshot(spark, quarantine)


def split_valid_lines(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines unchanged, failing lines with reasons)."""
    checked = failed_checks(log)
    return (checked.where(F.size("reasons") == 0).drop("reasons"),
            checked.where(F.size("reasons") > 0).select("path", "ip", "time", "reasons"))
