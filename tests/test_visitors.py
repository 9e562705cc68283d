"""Contact attribution on worked rows, and jobs that read JSON lines and CSV exports."""

from __future__ import annotations

import datetime as dt

from beaconlake.plans import extract, listings, tables, visitors
from beaconlake.sources.log import EVENTS_SCHEMA, read_json_log
from tests.oracle import rows_of_spark


def _event(minute, visitor, session, category=None, refr=None):
    row = dict.fromkeys(EVENTS_SCHEMA.names)
    row |= {"event_time": dt.datetime(2026, 2, 2, 0, minute), "event_visitorID": visitor, "event_sessionID": session,
            "event_category": category, "event_refr": refr}
    return tuple(row[n] for n in EVENTS_SCHEMA.names)


def test_contacts_are_shared_among_the_visits_before_them(spark):
    rows = [_event(1, "a", "s1", refr="https://www.google.com/x"), _event(2, "a", "s2", refr="https://m.facebook.com/"),
            _event(3, "a", "s2", "Agent"), _event(4, "a", "s3", refr="https://www.google.com/late"),
            _event(1, "b", "s4", refr=""), _event(2, "b", "s4", "Agent"), _event(1, "c", "s5", refr="https://www.google.com/")]
    got = visitors.contact_attribution(spark.createDataFrame(rows + rows, EVENTS_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("Google", 1, 1, 0.5), ("Facebook", 1, 1, 0.5), ("Direct", 0, 1, 1.0)}


def test_json_lines_are_read_whole_or_set_aside(spark, tmp_path):
    # Deliberately broken lines, made up for this test.
    broken = ['{"ip": "1.2.3.4"', '[{"ip": "1.2.3.4"}]', '{"ip": "1"} {"ip": "2"}', "null", "junk", "{'ip': '1'}"]
    (tmp_path / "a.json").write_text("\n".join([*broken, "", '{"path": " \\u00e9\\n", "ip": null, "new": 1}', "{}"]))
    log, rejected = read_json_log(spark, str(tmp_path))
    assert sorted((r["path"] or "", r["ip"]) for r in log.collect()) == [("", None), (" é\n", None)]
    assert sorted(r["line"] for r in rejected.collect()) == sorted(broken)


def test_json_lines_hold_one_whole_object(spark, tmp_path):
    """Invented lines; only the first three are one object."""
    whole = ['{"ip":"1"}', '  {"ip":"2","z":{"q":[1]}} ', "{}"]
    broken = ['{"ip":"3"},"x":{"a":1}', '{"ip":"4"', '{"ip":"5"} x', '{"ip":"6"},{"ip":"7"}', '"s"', "[1]", "null", "7", '{"ip":"8"}]', '{"ip":"9"}],"y":[{"a":1}']
    (tmp_path / "lines.txt").write_text("\n".join([*whole, "", *broken]))
    log, rejected = read_json_log(spark, str(tmp_path))
    assert [r["ip"] for r in log.collect()] == ["1", "2", None]
    assert [r["line"] for r in rejected.collect()] == broken


def test_extraction_from_json_lines_equals_the_table(spark, sf_small, tmp_path):
    log, ranges = tables.pixel_log(spark, sf_small), tables.ip_ranges(spark, sf_small)
    log.write.json(str(tmp_path / "log"))
    got = extract.extract_json_logs(spark, str(tmp_path / "log"), ranges)
    assert rows_of_spark(got) == rows_of_spark(extract.extract_events(log, ranges))


def test_listing_activity_from_csv_equals_the_tables(spark, sf_small, tmp_path):
    for name, table in (("listings", tables.raw_listings), ("accounts", tables.raw_accounts)):
        table(spark, sf_small).toPandas().to_csv(tmp_path / f"{name}.csv", index=False, na_rep="NULL")
    got = listings.listing_activity_from_exports(tables.tracker_events(spark, sf_small), str(tmp_path / "listings.csv"),
                                                 str(tmp_path / "accounts.csv"))
    assert rows_of_spark(got) == rows_of_spark(listings.listing_activity_job(spark, sf_small))


def test_jobs_read_delivered_files_where_no_table_is(spark, sf_small, tmp_path):
    tables.pixel_log(spark, sf_small).write.json(str(tmp_path / "pixel_log.json"))
    for name, table in (("listings", tables.raw_listings), ("accounts", tables.raw_accounts)):
        table(spark, sf_small).toPandas().to_csv(tmp_path / f"{name}.csv", index=False, na_rep="NULL")
    got = listings.log_listing_activity_job(spark, str(tmp_path))
    assert rows_of_spark(got) == rows_of_spark(listings.log_listing_activity_job(spark, sf_small))
