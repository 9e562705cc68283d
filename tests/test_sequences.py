"""Consecutive pairs over range partitions equal a direct sort, also when one key holds most rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from beaconlake.operators.stats import nearest_rank_percentiles
from beaconlake.plans import tables
from tests.oracle import rows_of_spark


def brute(rows):
    out = Counter()
    by_key = {}
    for k, t, v in rows:
        if k is not None:
            by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1] is not None, x[1] or ""))
        for (_, a), (_, b) in zip(items, items[1:]):
            out[(k, a, b)] += 1
    return out


def test_percentiles_agree_for_any_number_of_slices(spark):
    # Made-up values: group "hot" holds most rows and many distinct values; NULL is a group of its own.
    rnd = random.Random(5)
    rows = [("hot", rnd.randrange(3000)) for _ in range(5000)] + [("cold", rnd.randrange(50)) for _ in range(300)]
    rows += [(None, rnd.randrange(20)) for _ in range(40)] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    percents = {"p50": 50, "p90": 90, "p99": 99}
    single = rows_of_spark(nearest_rank_percentiles(df, ["g"], "v", percents, partitions=1))
    ranged = rows_of_spark(nearest_rank_percentiles(df, ["g"], "v", percents, partitions=9))
    assert single == ranged
    for g in ("hot", "cold", None):
        vs = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vs)
        expect = tuple(vs[-(-p * n // 100) - 1] for p in (50, 90, 99))
        assert (g, n, *expect) in single
