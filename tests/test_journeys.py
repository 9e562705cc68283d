"""Journeys and viewing pace equal a plain walk through each visitor's events, however rows are spread."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from beaconlake.operators.patterns import FINISHED, run_automaton
from beaconlake.plans import journeys, tables
from beaconlake.sources.log import EVENTS_SCHEMA
from tests.oracle import rows_of_spark


def _by_visitor(rows):
    found = {}
    for r in rows:
        if r["event_visitorID"] is not None and r["event_time"] is not None:
            found.setdefault(r["event_visitorID"], []).append(r)
    return found


def walk_journeys(rows):
    out = []
    for visitor, events in _by_visitor(rows).items():
        steps = []
        for r in events:
            category, url = r["event_category"] or "", r["event_url"] or ""
            kind = 2 if "Agent" in category else 1 if category == "Property" else 0 if "cari" in url or "search" in url else None
            if kind is not None:
                steps.append((r["event_time"], kind, r["event_sessionID"], r["event_label"]))
        number, journey = 0, []
        for step in sorted(steps, key=lambda s: s[:2]):
            if step[1] == 2:
                views = [s for s in journey if s[1] == 1]
                if views:
                    number += 1
                    out.append((visitor, number, journey[0][0], views[0][0], step[0],
                                len({s[2] for s in journey} - {None}), len({s[3] for s in views} - {None})))
                    journey = []
            elif journey or step[1] == 0:
                journey.append(step)
    return out


def walk_pace(rows):
    out = []
    for visitor, events in _by_visitor(rows).items():
        views = {(r["event_time"], r["event_label"]) for r in events if r["event_category"] == "Property" and r["event_label"] is not None}
        best = None
        for start in sorted({t for t, _ in views}):
            n = len({label for t, label in views if start <= t < start + dt.timedelta(minutes=10)})
            best = (n, start) if best is None or n > best[0] else best
        if best:
            out.append((visitor, *best, len({label for _, label in views})))
    return out


def _hot_visitor(spark):
    """Made-up events: one visitor has most of them, many at the same second."""
    rnd, rows = random.Random(3), []
    for i in range(6000):
        row = dict.fromkeys(EVENTS_SCHEMA.names)
        kind = rnd.choice(["Property", "Property", "Search", "Agent Contact", None])
        row |= {"event_time": dt.datetime(2026, 2, 2) + dt.timedelta(seconds=rnd.randrange(9000)), "event_category": kind,
                "event_url": "https://a.example/cari" if rnd.random() < 0.3 else None, "event_label": rnd.choice([None, *"abcdefghijkl"]),
                "event_sessionID": rnd.choice([None, "s", "t"]), "event_visitorID": "hot" if i % 3 else rnd.choice([None, "", "x", "y", "z"])}
        rows.append(tuple(row[n] for n in EVENTS_SCHEMA.names))
    return spark.createDataFrame(rows + rows[:500], EVENTS_SCHEMA)


@pytest.mark.parametrize("source", ["sf0.001", "odd", "hot"])
def test_equal_to_a_walk_through_the_events(spark, data_root, source):
    events = _hot_visitor(spark) if source == "hot" else tables.visitor_events(spark, os.path.join(data_root, source))
    rows = events.collect()
    expected = sorted(map(str, walk_journeys(rows)))
    for partitions in (1, 7):
        assert sorted(str(tuple(r)) for r in journeys.contact_journeys(events, partitions).collect()) == expected
    assert sorted(str(tuple(r)) for r in journeys.visitor_peak_pace(events).collect()) == sorted(map(str, walk_pace(rows)))


def test_no_events_give_no_rows(spark):
    none = spark.createDataFrame([], EVENTS_SCHEMA)
    assert rows_of_spark(journeys.contact_journeys(none)) == rows_of_spark(journeys.visitor_peak_pace(none)) == {}


def test_every_entry_state_is_followed():
    steps = np.array([(1, 1, 2), (0, 2, 2), (0, 1, FINISHED)])
    rnd = np.random.default_rng(1)
    symbols, starts = rnd.integers(0, 3, 300), rnd.random(300) < 0.02
    states, finished = run_automaton(symbols, starts, steps)
    for entry in range(3):
        state = entry
        count = 0
        for i, symbol in enumerate(symbols):
            if starts[i]:
                state = count = 0
            state = steps[symbol][state]
            if state == FINISHED:
                state, count = 0, count + 1
            assert (states[i, entry], finished[i, entry]) == (state, count)
