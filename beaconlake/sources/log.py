"""Readers and sinks for the raw collector log and the events hub."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconlake.sources.snapshots import read_snapshot, write_snapshot

# The collector writes eleven text fields per HTTP request.
LOG_COLUMNS = ("remote", "user", "method", "path", "code", "size", "referer", "agent", "ip", "host", "time")
LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

# The 13-column events hub.
EVENT_COLUMNS = ("event_ip_to_locality", "event_ip", "event_time", "event_category", "event_tz", "event_action",
                 "event_label", "event_sessionID", "event_visitorID", "event_platform_type", "event_aid",
                 "event_url", "event_refr")
EVENTS_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "event_time" else T.StringType()) for c in EVENT_COLUMNS])


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw log lines with the explicit all-text schema (no inference pass).

    ``fmt`` is ``parquet`` for collected tables or ``json`` for the
    collector's JSON-lines files.
    """
    reader = spark.read.schema(LOG_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def read_json_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Log lines of JSON-lines files, and the ``line`` text of those that are not one complete JSON object.

    A line must parse both as a field of an object whose last field follows
    it and as the only element of an array; no text but a whole object does
    both. Missing fields are NULL, unknown ones are ignored.
    """
    lines = spark.read.text(path, lineSep="\n").where(F.col("value").rlike(r"\S")).select(F.col("value").alias("line"))
    envelope = T.StructType([T.StructField("entry", LOG_SCHEMA), T.StructField("whole", T.BooleanType())])
    strict = {"allowSingleQuotes": "false"}
    parsed = (lines.withColumn("parsed", F.from_json(F.concat(F.lit('{"entry":'), "line", F.lit(',"whole":true}')), envelope, strict))
              .withColumn("elements", F.size(F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(T.StringType()), strict))))
    good = F.coalesce(F.col("parsed.whole") & F.col("parsed.entry").isNotNull() & (F.col("elements") == 1), F.lit(False))
    return parsed.where(good).select("parsed.entry.*"), parsed.where(~good).select("line")


DAY_COLUMN = "event_date"


def read_events(spark: SparkSession, path: str, keep_day: bool = False) -> DataFrame:
    """Read the events hub: a plain Parquet table or the current snapshot; a missing path raises.

    A day-partitioned hub (``event_date=.../run=...``) takes each day's newest
    run; filters on ``event_date`` (kept with ``keep_day``) prune partitions.
    """
    df = read_snapshot(spark, path)
    by_day = DAY_COLUMN in df.columns
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENTS_SCHEMA.fields]
    return df.select(*cols, DAY_COLUMN) if keep_day and by_day else df.select(*cols)


def write_events(df: DataFrame, path: str, by_day: bool = False) -> str:
    """Store events as Parquet, replacing the previous content for readers (a new snapshot run).

    With ``by_day`` the table is partitioned by the UTC date of ``event_time``
    (``event_date``), so date-bounded readers prune whole days.
    """
    if by_day:
        micros_per_day = 86_400_000_000
        day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(micros_per_day)).cast("int"))
        return write_snapshot(df.withColumn(DAY_COLUMN, day), path, partition_by=[DAY_COLUMN])
    return write_snapshot(df, path)


def compact_events(spark: SparkSession, path: str, file_bytes: int = 256 << 20) -> str:
    """Rewrite the stored events in files of about ``file_bytes``, clustered by visitor and by label.

    Of n files, a lookup of one visitor or one label needs about the square
    root of n: rows are cut into ranges of visitors, and each range into
    ranges of labels. Readers see the old files until the new run is
    published. ``snapshots.replaced_runs`` then names the runs that may go.
    """
    table = read_snapshot(spark, path)
    size = table.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    files = max(1, math.ceil((size or 0) / file_bytes))
    days = [DAY_COLUMN] if DAY_COLUMN in table.columns else []
    return write_snapshot(clustered_events(table, files, days), path, partition_by=days)


def clustered_events(table: DataFrame, files: int, days: list[str]) -> DataFrame:
    """``table`` in ``files`` partitions, by ranges of visitors and in these by ranges of labels."""
    # Further columns cut ranges within one very frequent visitor or label.
    rest, ranges = ["event_time", "event_ip"], math.isqrt(files)
    # A range of visitors spans several partitions, so that no task reads more than half a file's rows for it.
    parts = math.ceil(2 * files / ranges)
    by_visitor = (table.repartitionByRange(ranges * parts, *days, "event_visitorID", "event_label", *rest)
                  .withColumn("_visitors", F.floor(F.spark_partition_id() / parts)))
    order = [*days, "_visitors", "event_label", "event_visitorID", *rest]
    return by_visitor.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_visitors")


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a quick look, in a stable order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
