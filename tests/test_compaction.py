"""Compacted events are the same rows in files of which a lookup needs few."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from beaconlake.plans import tables
from beaconlake.sources.log import clustered_events, compact_events, read_events, write_events
from beaconlake.sources.snapshots import read_snapshot, replaced_runs, write_snapshot
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("column", ["event_visitorID", "event_label"])
def test_lookups_skip_most_files(spark, data_root, tmp_path, column):
    events = tables.tracker_events(spark, os.path.join(data_root, "sf0.1"))
    runs = [write_snapshot(events.where(F.pmod(F.xxhash64("event_ip"), F.lit(2)) == k).repartition(30), str(tmp_path), replaces=[])
            for k in (0, 1)]
    before = rows_of_spark(events)
    assert rows_of_spark(read_events(spark, str(tmp_path))) == before
    size = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    compact_events(spark, str(tmp_path), file_bytes=size // 80)
    assert rows_of_spark(read_events(spark, str(tmp_path))) == before
    assert replaced_runs(spark, str(tmp_path)) == runs
    files = (read_snapshot(spark, str(tmp_path)).groupBy("_metadata.file_name")
             .agg(F.min(column).alias("low"), F.max(column).alias("high")).collect())
    assert len(files) >= 64
    rare = [r[0] for r in events.where(f"{column} is not null").groupBy(column).count().where(F.col("count") * 1000 < events.count()).collect()]
    read = sum(sum(f["low"] is not None and f["low"] <= v <= f["high"] for f in files) for v in rare)
    assert read / len(rare) <= len(files) / 3


def test_a_table_by_day_stays_one(spark, sf_small, tmp_path):
    events = tables.tracker_events(spark, sf_small)
    write_events(events, str(tmp_path), by_day=True)
    compact_events(spark, str(tmp_path), file_bytes=20_000)
    assert rows_of_spark(read_events(spark, str(tmp_path))) == rows_of_spark(events)
    assert "event_date" in read_events(spark, str(tmp_path), keep_day=True).columns


def test_empty_table(spark, sf_small, tmp_path):
    write_events(tables.tracker_events(spark, sf_small).limit(0), str(tmp_path))
    compact_events(spark, str(tmp_path))
    assert read_events(spark, str(tmp_path)).count() == 0


def test_no_task_reads_a_whole_range_of_visitors(spark, sf_small):
    clustered = clustered_events(tables.tracker_events(spark, sf_small), 3, [])
    plan = clustered._jdf.queryExecution().optimizedPlan().toString()
    parts = [int(n) for n in re.findall(r"RepartitionByExpression .*\], (\d+)", plan)]
    assert len(parts) == 2 and min(parts) >= 3
