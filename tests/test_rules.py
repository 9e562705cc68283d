"""Worked examples of the per-row rules: fields, parameters, contexts, referrals, names, geography."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F
from beaconlake.functions.fields import epoch_millis_time, field, join_name, parse_offset_time
from beaconlake.functions.referrals import referral_label, site_group
from beaconlake.plans.beacons import beacon_params, resolve_user_ids
from beaconlake.plans.search import approx_top_keywords
from beaconlake.sources.log import preview


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).collect()[0]["o"]


@pytest.mark.parametrize("path,key,expected", [
    ("/i?e=se&se_ca=Search+Page", "se_ca", "Search Page"),
    ("/i?se_la=101&e=se", "se_la", "101"),
    ("/i?e=se&se_la=&se_la=2&se_la=3", "se_la", "2"),
    ("/i?e=pv&url=a%2520b%zz", "url", "a%20b%zz"),
    ("/", "se_ca", None),
    ("/i?e=se&Se_ca=x", "se_ca", None),
    ("/i?e=se&xse_ca=1&se_ca=2", "se_ca", "2"),
    ("/i?e=se&bare&se_ca=caf%C3%A9", "se_ca", "café"),
    ("/i?e=se&se_ca=%FF", "se_ca", "�"),
])
def test_beacon_field(spark, path, key, expected):
    assert one(spark, path, lambda c: field(c, key)) == expected


def test_parameter_map_keeps_last_raw_value(spark):
    log = spark.createDataFrame([("/i?a=1&a=2&b=x%20y",), ("/i?a=1=2&bare",), ("/",)], "path string")
    rows = sorted(tuple(r) for r in beacon_params(log).collect())
    assert rows == [("/i?a=1&a=2&b=x%20y", "a", "2"), ("/i?a=1&a=2&b=x%20y", "b", "x%20y"), ("/i?a=1=2&bare", "a", "1=2")]


def _cx(obj, urlsafe=True, pad=False):
    raw = json.dumps(obj).encode()
    text = (base64.urlsafe_b64encode(raw) if urlsafe else base64.b64encode(raw)).decode()
    return text if pad else text.rstrip("=")


def test_user_resolution_prefers_uid_then_smallest_account(spark):
    named = _cx({"data": [{"userId": "ann"}]})
    log = spark.createDataFrame([(f"/i?uid=7&cx={named}", "-", "t"), (f"/i?cx={named}", "-", "t"), ("/i?e=se", "-", "t")],
                                "path string, ip string, time string")
    accounts = spark.createDataFrame([("12", "ann"), ("3", "ann"), ("5", "bob")], "id string, username string")
    got = {r["path"]: r["user_id"] for r in resolve_user_ids(log, accounts).collect()}
    assert got == {f"/i?uid=7&cx={named}": "7", f"/i?cx={named}": "3", "/i?e=se": None}


@pytest.mark.parametrize("refr,label,group", [
    ("https://www.google.co.id/", "google", "Google"),
    ("https://m.facebook.com/x", "m.facebook", "Facebook"),
    ("https://example.org/a", "example.org/a", "Other"),
    ("https://www.hunianku.example/id/", "hunianku.example", "Own site"),
    ("https://www.hunianku.example/id/cari/rumah", "hunianku.example-cari", "Own site"),
    ("https://www.griyapro.example/id/properti/rumah-dijual-101", "griyapro.example-properti-101", "Own site"),
    ("http://notgoogle.com/q", "notgoogle", "Other"),
    ("fb.example/x", "fb.example/x", "Facebook"),
    ("", "", "Other"),
])
def test_referrals(spark, refr, label, group):
    assert one(spark, refr, referral_label) == label
    assert one(spark, refr, site_group) == group


def test_site_group_keeps_null(spark):
    assert one(spark, None, site_group) is None


def test_agent_name_skips_missing_parts(spark):
    df = spark.createDataFrame([("Ann", None), ("NULL", "Lee"), ("", ""), ("Bo", "Chen")], "f string, l string")
    assert [r[0] for r in df.select(join_name("f", "l")).collect()] == ["Ann", "Lee", None, "Bo Chen"]


@pytest.mark.parametrize("text,ok", [
    ("2026-03-02T00:11:25+00:00", True), ("2026-03-02T07:11:25+07:00", True), ("2026-03-02T00:11:25Z", True),
    ("2026-03-02 00:11:25", False), ("2026-03-02", False), ("garbage", False), ("2026-13-02T00:11:25+00:00", False),
])
def test_receive_time(spark, text, ok):
    value = one(spark, text, parse_offset_time)
    assert (value is not None) == ok


def test_preview_is_ordered_and_bounded(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r[0] for r in preview(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]


def test_device_time_out_of_range_is_null_not_an_error(spark):
    df = spark.createDataFrame([("999999999999999999",), ("253402300799999",), ("1772410283485",), ("12x",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(epoch_millis_time("v")).collect()]
    assert got[0] is None and got[1].year == 9999 and got[2].year == 2026 and got[3] is None and got[4] is None


def test_top_keywords_trim_all_outer_white_space(spark):
    # Made-up search URLs whose keywords carry outer tabs and spaces.
    ev = spark.createDataFrame([("/cari/keywords_\tRumah%20Murah ",), ("/cari/keywords_rumah%20murah",),
                                ("/cari/keywords_ x",)], "event_url string")
    assert sorted(tuple(r) for r in approx_top_keywords(ev).collect()) == [("rumah murah", 2), ("x", 1)]
