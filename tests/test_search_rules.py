"""Search facets and referral labels of every hub row equal plain-Python restatements of the rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from beaconlake.functions import search as S
from beaconlake.functions.referrals import site_group
from beaconlake.plans import search, tables
from tests import bruteforce as B

P = "event_search_param_"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_facets_match_python_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    vocab_df = tables.term_labels(spark, d)
    vocab = {r["token"]: r["label"] for r in vocab_df.collect()}
    events = search.search_events(tables.tracker_events(spark, d)).select("event_url")
    df = search.with_bounds(search.with_codes(search.with_types(events, vocab_df), vocab_df))
    df = df.withColumn(P + "land_size", S.land_size_raw(F.col("event_url")))
    rows = df.collect()
    assert rows
    for r in rows:
        expected = B.search_facets(r["event_url"], vocab)
        got = {k: r[P + k] for k in expected}
        assert got == expected, r["event_url"]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_site_groups_match_python_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = (tables.tracker_events(spark, d)
            .select("event_refr", site_group(F.col("event_refr")).alias("grp")).collect())
    for r in rows:
        assert r["grp"] == B.site_group(r["event_refr"]), r["event_refr"]
