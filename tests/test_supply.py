"""Search supply, matching views and nearby comparables against comparisons of all with all."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beaconlake.operators import boxes
from beaconlake.operators import vocab as V
from beaconlake.plans import search, supply, tables

FOLDERS = ["odd", "sf0.01"]


def test_blocks_count_points_in_ranges(spark):
    rng = random.Random(2)
    points = [None, -5, 0, 7, 10, 99, 100, 999, 1000, 12_345, 10 ** 18, *(rng.randrange(20_000) for _ in range(60))]
    bounds = [None, 0, 7, 10, 100, 1000, 9999, 20_000, 10 ** 18 - 1, *(rng.randrange(20_000) for _ in range(6))]
    values = spark.createDataFrame([(p,) for p in points], "v bigint")
    digits = boxes.digits_of(values.where("v < 1000000"), "v")
    for held, d in ((values, 18), (values.where("v is null or v < 1000000"), digits)):
        ranges = spark.createDataFrame([(a, b) for a in bounds for b in bounds], "a bigint, b bigint")
        asked = ranges.select("a", "b", F.explode_outer(boxes.range_blocks(F.col("a"), F.col("b"), d)).alias("k"))
        got = (asked.join(held.select("v", F.explode(boxes.point_blocks(F.col("v"), d)).alias("k")).withColumn("one", F.lit(1)), "k", "left")
               .groupBy("a", "b").agg(F.count("one")).collect())
        inside = [r["v"] for r in held.collect()]
        fits = lambda v, a, b: (a is None and b is None) or (v is not None and (a is None or v >= a) and (b is None or v <= b))
        assert {(r[0], r[1]): r[2] for r in got} == {(a, b): sum(fits(v, a, b) for v in inside) for a in bounds for b in bounds}


def fits_types(listing, names, property_type, listing_type):
    kinds = {0: ["Sale"], 1: ["Rent"], 2: ["Sale", "Rent"]}.get(listing["listingType"], [])
    return ((property_type in (None, "Any") or names.get(listing["propertyType"]) == property_type)
            and (listing_type in (None, "Any") or listing_type in kinds))


@pytest.mark.parametrize("folder", FOLDERS)
def test_supply_matches_all_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    names = {r["type_code"]: r["label"] for r in tables.property_types(spark, d).collect()}
    live = [r for r in tables.listings(spark, d).collect() if r["isRemoved"] != 1]
    columns = [search.P + c for c in (*supply.TYPES, *supply.BOUNDS)]
    number = lambda t: int(t) if t and t.isascii() and t.isdigit() and len(t) <= 18 else None
    searches = Counter((r[0], r[1], *map(number, r[2:])) for r in search.search_facets_job(spark, d).select(*columns).collect())

    def within(value, low, high):
        return (low is None and high is None) or (value is not None and (low is None or value >= low) and (high is None or value <= high))

    expected = {s: (n, sum(fits_types(x, names, *s[:2]) and within(x["price"], *s[2:4]) and within(x["bedrooms"], *s[4:]) for x in live))
                for s, n in searches.items()}
    rows = supply.search_supply_job(spark, d).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == expected and len(rows) == len(expected)
    assert any(n for _, n in expected.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_matching_views_match_all_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    names = {r["type_code"]: r["label"] for r in tables.property_types(spark, d).collect()}
    listings = {r["id"]: r for r in tables.listings(spark, d).collect()}
    events = tables.tracker_events(spark, d).where("event_sessionID is not null and event_time is not null")
    vocab = tables.term_labels(spark, d)
    searches, views = defaultdict(set), defaultdict(set)
    for r in search.with_types(search.search_events(events), vocab, small=V.is_small(vocab)).collect():
        searches[r["event_sessionID"]].add((r["event_time"], r[search.P + "property_type"], r[search.P + "listing_type"]))
    for r in events.where("event_category = 'Property'").collect():
        if r["event_label"] in listings:
            views[r["event_sessionID"]].add((r["event_time"], r["event_label"]))
    searching, matching = Counter(), Counter()
    for session, own in searches.items():
        searching.update({s[1:] for s in own})
        matching.update({s[1:] for s in own if any(t >= s[0] and fits_types(listings[i], names, *s[1:]) for t, i in views[session])})
    got = {tuple(r)[:2]: tuple(r)[2:] for r in supply.search_to_matching_view_job(spark, d).collect()}
    assert got == {k: (n, matching[k], matching[k] / n) for k, n in searching.items()} and sum(matching.values())
