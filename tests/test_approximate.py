"""Approximate and sampling jobs meet their error bounds against exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from beaconlake.functions.fields import utc_date
from beaconlake.plans import reports, search, tables
from tests import bruteforce as B

FOLDERS = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_reach_estimates(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r["listing_id"]: r for r in reports.listing_reach_job(spark, d).collect()}
    got = reports.approx_listing_reach_job(spark, d).collect()
    assert {r["listing_id"] for r in got} == set(exact)
    for r in got:
        e = exact[r["listing_id"]]
        assert r["views"] == e["views"]
        for est, true in ((r["sessions_estimate"], e["sessions"]), (r["visitors_estimate"], e["visitors"])):
            assert abs(est - true) <= max(0.05 * true, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantile_ranks(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    vocab = tables.term_labels(spark, d)
    values = {}
    for pt, v in search.searched_max_prices(tables.tracker_events(spark, d), vocab).collect():
        values.setdefault(pt, []).append(v)
    got = {r["property_type"]: r for r in search.approx_search_price_quantiles_job(spark, d).collect()}
    assert set(got) == set(values)
    for pt, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pt]["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[pt][col]]
            assert ranks, "estimate must be one of the values"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_keywords_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    urls = [r[0] for r in search.search_events(tables.tracker_events(spark, d)).select("event_url").collect()]
    keywords = [B.search_facets(u, {})["keyword"] for u in urls]
    counts = Counter(k.strip().lower() for k in keywords if k is not None)
    n = sum(counts.values())
    got = {r["keyword"]: r["count_estimate"] for r in search.approx_top_keywords_job(spark, d).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.005 * n for k in got)
