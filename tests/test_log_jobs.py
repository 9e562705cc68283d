"""Raw-log variants and identity reports against independent computations.

The raw-log jobs are checked by composing SQL: the extraction SQL is
materialised as ``tracker_events`` in DuckDB and the hub job's SQL runs on it.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from beaconlake.plans import beacons, listings, search
from tests import bruteforce as B
from tests.oracle import TABLES, diff, rows_of_spark

SQL = Path(__file__).resolve().parent.parent / "beaconlake" / "plans" / "sql"
FOLDERS = ["sf0.01", "odd"]


def extracted_hub(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if t != "tracker_events":
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    con.execute("CREATE TABLE tracker_events AS " + (SQL / "extract_events.sql").read_text())
    return con


def _log(d):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{d}/pixel_log.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_version_share(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines, devices = Counter(), {}
    for r in _log(d):
        t = B.receive_time(r["time"])
        entries = [B.entry_fields(e) for e in (B.context_data(r["path"]) or [])]
        firsts = [f for f in entries if f[6] is not None]
        if t is None or not firsts:
            continue
        key = (t.date(), firsts[0][7])
        lines[key] += 1
        devices.setdefault(key, set()).add(firsts[0][6])
    expected = Counter((k[0], k[1], n, len(devices[k])) for k, n in lines.items())
    assert rows_of_spark(beacons.app_version_share_job(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_activity_daily(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accounts = duckdb.sql(f"SELECT id, username FROM read_parquet('{d}/accounts.parquet')").fetchall()
    by_name = {}
    for i, u in accounts:
        if u is not None and (u not in by_name or int(i) < int(by_name[u])):
            by_name[u] = i
    agg = {}
    for r in _log(d):
        p = r["path"]
        uid = B.field(p, "uid")
        user = uid if uid is not None else by_name.get(B.username(p))
        t = B.receive_time(r["time"])
        if user is None or t is None:
            continue
        a = agg.setdefault((t.date(), user), [0, set(), set(), 0])
        a[0] += 1
        if B.field(p, "eid") is not None:
            a[1].add(B.field(p, "eid"))
        if B.field(p, "sid") is not None:
            a[2].add(B.field(p, "sid"))
        a[3] += B.field(p, "p") == "mob"
    expected = Counter((k[0], k[1], a[0], len(a[1]), len(a[2]), a[3]) for k, a in agg.items())
    assert rows_of_spark(beacons.user_activity_daily_job(spark, d)) == expected
