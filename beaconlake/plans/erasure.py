"""Removal of people from the raw log, with what they did while signed out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import field
from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.plans import tables
from beaconlake.plans.beacons import line_digest, with_user_id
from beaconlake.session import checkpoint_root, work_dir
from beaconlake.sources.log import LOG_COLUMNS
from beaconlake.sources.snapshots import read_snapshot, write_snapshot


def erase_accounts(log: DataFrame, accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """The log without the lines of the accounts in ``ids`` (column ``id``, text).

    A line goes if it is signed by one of them, or shares a fingerprint, a
    session or a device with a line that is. Lines found only by such a trace
    lead to no further ones. All other lines stay as they are, repeats included.
    """
    devices = F.transform("_ctx", lambda e: e["data"]["device"])
    traces = F.concat(F.array(F.struct(F.lit("fp").alias("kind"), field("path", "fp").alias("value")),
                              F.struct(F.lit("sid").alias("kind"), field("path", "sid").alias("value"))),
                      F.transform(F.coalesce(devices, F.array().cast("array<string>")),
                                  lambda d: F.struct(F.lit("device").alias("kind"), d.alias("value"))))
    checkpoint_root(log.sparkSession)
    # Contexts are decoded once; what is stored is a digest and the traces of each line.
    lines = (with_user_id(log, accounts, keep_context=True).select(line_digest().alias("line"), "user_id", traces.alias("traces"))
             .checkpoint())
    wanted = broadcast_if_small(ids.select(F.col("id").alias("user_id")).distinct())
    signed = lines.join(wanted, "user_id", "left_semi")
    known = signed.select(F.explode("traces").alias("t")).select("t.*").where("value <> ''").distinct()
    traced = (lines.select("line", F.explode("traces").alias("t")).select("line", "t.*").where("value <> ''")
              .join(broadcast_if_small(known), ["kind", "value"], "left_semi"))
    erased = signed.select("line").unionByName(traced.select("line")).distinct()
    return log.withColumn("line", line_digest()).join(erased, "line", "left_anti").select(*LOG_COLUMNS)


def erase_accounts_from_log_job(spark: SparkSession, data_dir: str, output: str | None = None,
                                ids: DataFrame | None = None) -> DataFrame:
    """Store the log without the accounts ``ids`` (default: all closed accounts, status 0) as a table of its own.

    No file of ``output`` holds an erased line. The log it was read from is
    left alone: its owner deletes it after switching readers to ``output``.
    """
    output = output or work_dir(spark, "log")
    if ids is None:
        ids = tables.accounts(spark, data_dir).where("status = 0").select("id")
    write_snapshot(erase_accounts(tables.pixel_log(spark, data_dir), tables.raw_accounts(spark, data_dir), ids), output)
    return read_snapshot(spark, output)
