"""Erasing accounts equals a plain search for their traces, and leaves no trace in the stored files."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from beaconlake.plans import erasure, tables
from tests import bruteforce as B


def remaining(log, accounts, ids):
    by_name = {}
    for a in accounts:
        by_name[a["username"]] = min(by_name.get(a["username"], a["id"]), a["id"], key=int)

    def traces(path):
        devices = [B.entry_fields(e)[6] for e in (B.context_data(path) or [])]
        return {(k, v) for k, v in [("fp", B.field(path, "fp")), ("sid", B.field(path, "sid")), *(("device", d) for d in devices)] if v}

    lines = [(r, B.field(r["path"], "uid") or by_name.get(B.username(r["path"])), traces(r["path"])) for r in log]
    known = set().union(*(t for _, user, t in lines if user in ids))
    return Counter(tuple(r) for r, user, t in lines if user not in ids and not t & known)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_are_erased_with_their_traces(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    log, accounts = tables.pixel_log(spark, d), tables.raw_accounts(spark, d)
    ids = {a["id"] for a in tables.accounts(spark, d).where("status = 0").collect()}
    left = erasure.erase_accounts_from_log_job(spark, d, str(tmp_path / "log"))
    found = Counter(map(tuple, left.collect()))
    assert found == remaining(log.collect(), accounts.collect(), ids)
    assert 0 < sum(found.values()) < log.count()
    stored = spark.read.parquet(str(tmp_path / "log")).select(*log.columns)
    assert Counter(map(tuple, stored.collect())) == found
    again = erasure.erase_accounts(left, accounts, spark.createDataFrame([(i,) for i in ids], "id string"))
    assert Counter(map(tuple, again.collect())) == found


def test_nobody_to_erase(spark, sf_small):
    log = tables.pixel_log(spark, sf_small)
    left = erasure.erase_accounts(log, tables.raw_accounts(spark, sf_small), spark.createDataFrame([], "id string"))
    assert Counter(map(tuple, left.collect())) == Counter(map(tuple, log.collect()))
