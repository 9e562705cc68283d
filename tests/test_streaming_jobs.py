"""Streaming jobs on small landing folders: restart without loss or repeats, continuous mode, replay-safe reads."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from beaconlake.plans import extract, referrals, tables
from beaconlake.sources.log import LOG_COLUMNS
from beaconlake.streaming import jobs
from beaconlake.streaming.sessions import INTERVAL_KEYS, current_sessions, stream_sessions
from beaconlake.streaming.sinks import BATCH_COLUMN, compact_updates, latest_rows
from tests.oracle import rows_of_spark


def land(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` files, one write per file, in row order."""
    rows = df.withColumn("_r", F.monotonically_increasing_id())
    cuts = rows.approxQuantile("_r", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = rows
        if bounds[i] is not None:
            part = part.where(F.col("_r") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_r") <= bounds[i + 1])
        part.coalesce(1).drop("_r").write.mode("append").parquet(folder)


def test_extraction_resumes_after_restart(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-restart-")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    log = tables.pixel_log(spark, sf_small)
    ranges = tables.ip_ranges(spark, sf_small)
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    land(first, landing, 2)
    jobs.extract_events_stream(spark, landing, ranges, out, ck)
    land(second, landing, 2)
    result = jobs.extract_events_stream(spark, landing, ranges, out, ck)
    again = jobs.extract_events_stream(spark, landing, ranges, out, ck)
    expected = rows_of_spark(extract.extract_events(log, ranges))
    assert rows_of_spark(result) == expected
    assert rows_of_spark(again) == expected


def test_continuous_mode_picks_up_new_files(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-continuous-")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    hub = tables.tracker_events(spark, sf_small)
    first, second = hub.randomSplit([0.5, 0.5], seed=5)
    land(first, landing, 1)
    early = jobs.stream_agent_referrals(spark, landing, out, ck, interval="1 second")
    assert rows_of_spark(early) == rows_of_spark(referrals.agent_referrals(first))
    try:
        land(second, landing, 1)
        query = next(q for q in spark.streams.active)
        deadline = time.time() + 60
        while time.time() < deadline:
            query.processAllAvailable()
            if spark.read.parquet(out).count() == referrals.agent_referrals(hub).count():
                break
            time.sleep(1)
        assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(referrals.agent_referrals(hub))
    finally:
        for q in spark.streams.active:
            q.stop()


def test_upsert_read_takes_newest_batch_and_collapses_replays(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="upserts-"), "out")
    # Made-up update rows: key "a" updated in batches 0 and 2 (batch 2 written twice, as after a replay).
    rows = [("a", 1, 0), ("b", 5, 0), ("a", 3, 2), ("a", 3, 2)]
    spark.createDataFrame(rows, f"k string, n int, {BATCH_COLUMN} bigint").write.parquet(folder)
    got = sorted(tuple(r) for r in latest_rows(spark, folder, ["k"]).collect())
    assert got == [("a", 3), ("b", 5)]


def test_compaction_keeps_the_result_and_skips_covered_batches(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="upserts-"), "out")

    def update(batch, *rows):
        spark.createDataFrame(rows, "k string, n int").coalesce(1).write.mode("append").parquet(f"{folder}/{BATCH_COLUMN}={batch}")

    def read():
        df = latest_rows(spark, folder, ["k"])
        return sorted(map(tuple, df.collect()), key=str), {f.split(BATCH_COLUMN + "=")[1][0] for f in files_read(df) if BATCH_COLUMN in f}

    # Made-up updates; None is a key like any other.
    update(0, ("a", 1), (None, 7))
    compact_updates(spark, folder, ["k"])  # nothing to do: the newest batch may be unfinished
    update(1, ("a", 2), ("b", 5))
    update(2, ("b", 6))
    rows, _ = read()
    compact_updates(spark, folder, ["k"])
    assert read() == (rows, {"2"}) and rows == [("a", 2), ("b", 6), (None, 7)]
    update(3, ("a", 9))
    compact_updates(spark, folder, ["k"])
    assert read() == ([("a", 9), ("b", 6), (None, 7)], {"3"})


def files_read(df) -> set[str]:
    """Locations of the files that the scans of ``df`` select after partition pruning."""
    df.collect()
    found = set()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.executedPlan().collectLeaves() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan.collectLeaves()
    todo = [leaves.apply(i) for i in range(leaves.size())]
    while todo:
        leaf = todo.pop()
        if hasattr(leaf, "plan") and leaf.getClass().getSimpleName().endswith("QueryStageExec"):
            inner = leaf.plan().collectLeaves()
            todo += [inner.apply(i) for i in range(inner.size())]
        elif leaf.getClass().getSimpleName() == "FileSourceScanExec":
            parts = leaf.inputRDD().partitions()
            for part in parts:
                found |= {f.toPath().toString() for f in part.files()}
    return found


def test_sessions_merge_when_a_late_line_bridges_them(spark):
    root = tempfile.mkdtemp(prefix="stream-sessions-")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"

    def line(fp, minute, eid):
        # Made-up beacon lines: fingerprint, receive minute after 2026-03-02 00:00 UTC, event id.
        values = dict.fromkeys(LOG_COLUMNS, "-")
        values["path"] = f"/i?e=se&fp={fp}&eid={eid}"
        values["time"] = f"2026-03-02T{minute // 60:02d}:{minute % 60:02d}:00+00:00"
        return tuple(values[c] for c in LOG_COLUMNS)

    schema = ", ".join(f"{c} string" for c in LOG_COLUMNS)
    arrivals = [
        [line("a", 0, "e1"), line("a", 10, "e2"), line("a", 60, "e3"), line("b", 5, "x1")],  # a: 0-10 and 60
        [line("a", 35, "e4"), line("a", 35, "e4"), line("b", 36, "x2")],  # late: a 35 bridges 10 and 60
        [line("a", 200, "e5"), line("b", 66, "x3")],                       # b: 36 and 66 are exactly 30 apart
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        result = stream_sessions(spark, landing, out, ck)
    got = sorted((r["visitor_id"], r["session_start"].strftime("%H:%M"), r["session_end"].strftime("%H:%M"),
                  r["lines"], r["events"]) for r in result.collect())
    assert got == [("a", "00:00", "01:00", 5, 4), ("a", "03:20", "03:20", 1, 1),
                   ("b", "00:05", "00:05", 1, 1), ("b", "00:36", "01:06", 2, 2)]
    before = rows_of_spark(result)
    compact_updates(spark, out, INTERVAL_KEYS)
    assert rows_of_spark(current_sessions(spark, out)) == before
