"""Readers and sinks: JSON log, CSV exports, events table, quarantine split, day-partition rebuild."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from pyspark.sql import functions as F

from beaconlake.__main__ import main
from beaconlake.plans import beacons, extract, referrals, tables
from beaconlake.sources.dimensions import load_accounts, load_listings, read_export_csv
from beaconlake.sources.log import EVENTS_SCHEMA, LOG_COLUMNS, read_events, read_log, write_events
from beaconlake.sources.snapshots import read_snapshot, write_snapshot
from tests.oracle import rows_of_spark


def test_json_log_round_trip(spark, sf_small):
    log = tables.pixel_log(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="log-json-")
    log.write.mode("overwrite").json(folder)
    back = read_log(spark, folder, fmt="json")
    assert back.columns == list(LOG_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(log)


def test_csv_exports_select_by_name_and_read_null_text(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    listing_csv = os.path.join(folder, "listings.csv")
    # Made-up export rows; the column order differs from the loader's and an address holds quoted commas.
    with open(listing_csv, "w") as f:
        f.write("price,id,submitterId,address,listingType,latitude,createdTime\n")
        f.write('1500000,101,7,"Jl. A, No. 1",0,-6.2,2024-01-02 03:04:05\n')
        f.write("NULL,102,,NULL,x,,NULL\n")
    raw = read_export_csv(spark, listing_csv)
    for c in set(load_listings.__globals__["LISTING_TYPES"]) - set(raw.columns):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    rows = {r["id"]: r for r in load_listings(raw).collect()}
    assert rows["101"]["price"] == 1500000 and rows["101"]["address"] == "Jl. A, No. 1"
    assert rows["101"]["latitude"] == -6.2 and rows["101"]["createdTime"].year == 2024
    assert rows["102"]["price"] is None and rows["102"]["submitterId"] is None and rows["102"]["address"] is None
    assert rows["102"]["listingType"] is None and rows["102"]["createdTime"] is None


def test_accounts_drop_contact_columns(spark, sf_small):
    acc = load_accounts(tables.raw_accounts(spark, sf_small))
    assert "email" not in acc.columns and "phone" not in acc.columns
    assert acc.count() == tables.raw_accounts(spark, sf_small).count()


def test_events_sink_replaces_content_without_deleting(spark, sf_small):
    folder = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    events = extract.extract_events(tables.pixel_log(spark, sf_small), tables.ip_ranges(spark, sf_small))
    first = write_events(events.limit(10), folder)
    second = write_events(events, folder)
    assert first < second
    back = read_events(spark, folder)
    assert back.columns == [f.name for f in EVENTS_SCHEMA.fields]
    assert rows_of_spark(back) == rows_of_spark(events)
    assert os.path.isdir(os.path.join(folder, f"run={first}"))


def test_validation_split_passes_good_lines_unchanged(spark, sf_small):
    log = tables.pixel_log(spark, sf_small)
    good, bad = beacons.split_valid_lines(log)
    assert good.columns == list(LOG_COLUMNS)
    assert good.count() + bad.count() == log.count()
    assert rows_of_spark(bad) == rows_of_spark(beacons.validate_log_lines(log))


def test_rebuild_days_is_repeatable_and_local(spark, sf_small):
    table = os.path.join(tempfile.mkdtemp(prefix="by-day-"), "events")
    log, ranges = tables.pixel_log(spark, sf_small), tables.ip_ranges(spark, sf_small)
    log_days = sorted({r[0] for r in log.select(extract.utc_date(extract.parse_offset_time(F.col("time")))).collect()
                       if r[0] is not None})[:2]
    first = rows_of_spark(extract.rebuild_events_days_job(spark, sf_small, table=table))
    again = rows_of_spark(extract.rebuild_days(spark, log, ranges, table, log_days))
    assert first == again
    hub = tables.tracker_events(spark, sf_small).withColumn("event_date", extract.utc_date(F.col("event_time")))
    outside = rows_of_spark(hub.where(~F.col("event_date").isin(log_days) | F.col("event_date").isNull()))
    fresh = rows_of_spark(extract.extract_events(log, ranges).withColumn("event_date", extract.utc_date(F.col("event_time")))
                          .where(F.col("event_date").isin(log_days)))
    assert first == outside + fresh


def test_snapshot_newest_run_per_key(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    write_snapshot(spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v int"), folder, ["k"])
    write_snapshot(spark.createDataFrame([("a", 10), ("a", 11)], "k string, v int"), folder, ["k"], replaces=["a", "c"])
    got = sorted((r["k"] or "", r["v"]) for r in read_snapshot(spark, folder).collect())
    assert got == [("", 3), ("a", 10), ("a", 11), ("b", 2)]
    write_snapshot(spark.createDataFrame([("a", 10), ("a", 11)], "k string, v int"), folder, ["k"])
    whole = sorted(r["v"] for r in read_snapshot(spark, folder).collect())
    assert whole == [10, 11]


def test_command_line_runner_stores_a_snapshot(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "agent_referrals")
    main(["agent_referrals", sf_small, out])
    expected = rows_of_spark(referrals.agent_referrals(tables.tracker_events(spark, sf_small)))
    assert rows_of_spark(read_snapshot(spark, out)) == expected
    assert spark.range(1).count() == 1


def test_day_partitioned_hub_reads_back_and_prunes(spark, sf_small):
    folder = os.path.join(tempfile.mkdtemp(prefix="by-day-hub-"), "events")
    flat = extract.extract_events_job(spark, sf_small)
    by_day = extract.extract_events_job(spark, sf_small, output=folder, by_day=True)
    assert by_day.columns == flat.columns
    assert rows_of_spark(by_day) == rows_of_spark(flat)
    day = read_events(spark, folder, keep_day=True).where(F.col("event_date") == F.lit("2026-03-02").cast("date"))
    out = io.StringIO()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with contextlib.redirect_stdout(out):
        day.explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ = ", out.getvalue())


def test_empty_write_replaces_the_content_and_keeps_the_schema(spark, tmp_path):
    folder = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    write_snapshot(rows, folder)
    write_snapshot(rows.limit(0), folder)
    got = read_snapshot(spark, folder)
    assert got.columns == ["k", "v"] and got.count() == 0


def test_unpublished_run_is_never_read(spark, tmp_path):
    folder = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    write_snapshot(rows, folder)
    # A write that broke off left files, but no entry among the published runs.
    rows.selectExpr("k", "v + 1 as v", "'9999' as run").write.mode("append").partitionBy("run").parquet(folder)
    got = read_snapshot(spark, folder)
    assert [tuple(r) for r in got.collect()] == [("a", 1)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan and "IN" not in plan.split("PartitionFilters")[0]
