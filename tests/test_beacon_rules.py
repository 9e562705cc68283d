"""Raw-log jobs against plain-Python restatements of the rules (sf0.01 and the odd tables)."""

from __future__ import annotations

import base64
import json
import os
from collections import Counter

import duckdb
import pytest
from beaconlake.plans import beacons
from tests import bruteforce as B
from tests.oracle import rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def log_rows(data_dir):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/pixel_log.parquet')").fetchall()


def log_dicts(data_dir):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/pixel_log.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_context_entries(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = Counter()
    for r in log_dicts(d):
        for pos, e in enumerate(B.context_data(r["path"]) or []):
            expected[(r["path"], pos, *B.entry_fields(e))] += 1
    assert rows_of_spark(beacons.context_entries_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_context_usernames(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = Counter((r["path"], B.username(r["path"])) for r in log_dicts(d))
    assert rows_of_spark(beacons.context_usernames_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_user_ids(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accounts = duckdb.sql(f"SELECT id, username FROM read_parquet('{d}/accounts.parquet')").fetchall()
    by_name = {}
    for i, u in accounts:
        if u is not None and (u not in by_name or int(i) < int(by_name[u])):
            by_name[u] = i
    expected = Counter()
    for r in log_dicts(d):
        uid = B.field(r["path"], "uid")
        user = uid if uid is not None else by_name.get(B.username(r["path"]))
        expected[(r["path"], r["ip"], r["time"], user)] += 1
    assert rows_of_spark(beacons.resolve_user_ids_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_beacon_event_ids(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = Counter()
    for r in log_dicts(d):
        p = r["path"]
        expected[(p, B.receive_time(r["time"]), *[B.field(p, k) for k in ("eid", "e", "uid", "vid", "duid")],
                  B.millis_time(B.field(p, "dtm")), B.millis_time(B.field(p, "stm")))] += 1
    assert rows_of_spark(beacons.beacon_event_ids_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_log_lines(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = Counter()
    for r in log_dicts(d):
        p = r["path"]
        beacon = p.startswith("/i?")
        reasons = []
        if not beacon:
            reasons.append("not_beacon")
        if B.receive_time(r["time"]) is None:
            reasons.append("bad_time")
        if not B.ipv4_ok(r["ip"]):
            reasons.append("bad_address")
        if beacon and B.raw_field(p, "eid") is None:
            reasons.append("no_event_id")
        if beacon and B.raw_field(p, "cx") is not None and B.context_data(p) is None:
            reasons.append("bad_context")
        if reasons:
            expected[(p, r["ip"], r["time"], tuple(sorted(reasons)))] += 1
    assert rows_of_spark(beacons.validate_log_lines_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_user_links(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    agg = {}
    for r in log_dicts(d):
        t = B.receive_time(r["time"])
        pairs = {(f[6], f[5]) for f in map(B.entry_fields, B.context_data(r["path"]) or [])
                 if f[6] is not None and f[5] is not None}
        for pair in pairs:
            n, lo, hi = agg.get(pair, (0, None, None))
            lo = t if lo is None or (t is not None and t < lo) else lo
            hi = t if hi is None or (t is not None and t > hi) else hi
            agg[pair] = (n + 1, lo, hi)
    expected = Counter((k[0], k[1], *v) for k, v in agg.items())
    assert rows_of_spark(beacons.device_user_links_job(spark, d)) == expected


def test_text_elements_of_a_context_are_no_objects(spark):
    """Invented contexts; a string that holds an object gives a row without fields."""
    data = [{"userId": "v"}, '{"userId": "u"}', 7, None, "x", {"userId": 'a\\b"c'}]
    cx = base64.urlsafe_b64encode(json.dumps({"schema": "s", "data": data}).encode()).decode().rstrip("=")
    rows = beacons.context_entries(spark.createDataFrame([(f"/i?cx={cx}",)], "path string")).collect()
    assert [(r["pos"], r["user_id"]) for r in rows] == [(0, "v"), (1, None), (2, None), (3, None), (4, None), (5, 'a\\b"c')]
