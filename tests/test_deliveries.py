"""A report kept up to date by deliveries equals one count over the whole log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from beaconlake.functions.fields import field, parse_offset_time, utc_date
from beaconlake.plans import deliveries, tables
from beaconlake.sources.log import LOG_SCHEMA
from tests.oracle import rows_of_spark


def whole_report(log):
    rows = log.select(utc_date(parse_offset_time("time")).alias("day"), *[field("path", k).alias(k) for k in ("eid", "sid", "fp", "url", "se_ca")])
    found = {}
    for r in rows.where("day is not null").collect():
        lines, *sets = found.setdefault(r["day"], [0, *(set() for _ in range(6))])
        found[r["day"]][0] = lines + 1
        url, category = r["url"] or "", r["se_ca"] or ""
        values = (r["eid"], r["sid"], r["fp"], r["eid"] if "cari" in url or "search" in url else None,
                  r["eid"] if category == "Property" else None, r["eid"] if "Agent" in category else None)
        for ids, value in zip(sets, values):
            ids.add(value)
    return sorted((day, lines, *(len(s - {None}) for s in sets)) for day, (lines, *sets) in found.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_order_and_repeats_do_not_matter(spark, data_root, folder, tmp_path):
    log = tables.pixel_log(spark, os.path.join(data_root, folder))
    part = F.pmod(F.xxhash64("path", "ip"), F.lit(3))
    for k in (2, 0, 1):
        deliveries.add_delivery(log.where(part == k), f"00{k}", str(tmp_path))
    # Handed in again, now with other lines under its name.
    report = deliveries.add_delivery(log, "000", str(tmp_path))
    assert sorted(map(tuple, report.collect())) == whole_report(log)


def test_a_delivery_that_broke_off_is_completed(spark, sf_small, tmp_path, monkeypatch):
    log = tables.pixel_log(spark, sf_small)
    write, written = deliveries.write_snapshot, []

    def fails_on_the_report(df, path, **options):
        if path.endswith("report") and not written:
            written.append(path)
            raise OSError("made up for this test")
        return write(df, path, **options)

    monkeypatch.setattr(deliveries, "write_snapshot", fails_on_the_report)
    with pytest.raises(OSError):
        deliveries.add_delivery(log, "a", str(tmp_path))
    assert sorted(map(tuple, deliveries.add_delivery(log, "a", str(tmp_path)).collect())) == whole_report(log)


def test_empty_deliveries(spark, sf_small, tmp_path):
    none = spark.createDataFrame([], LOG_SCHEMA)
    assert rows_of_spark(deliveries.add_delivery(none, "a", str(tmp_path))) == {}
    log = tables.pixel_log(spark, sf_small)
    deliveries.add_delivery(log, "b", str(tmp_path))
    assert sorted(map(tuple, deliveries.add_delivery(none, "c", str(tmp_path)).collect())) == whole_report(log)
