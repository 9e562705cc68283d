"""Keyword spellings against a comparison of all keywords with all."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from beaconlake.plans import spellings, tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_hand(typed):
    clean = (re.sub("[ \t\n\r]+", " ", t.lower()).strip(" ") for t in typed if t is not None)
    searches = Counter(t for t in clean if t)
    common = [k for k, n in searches.items() if n >= 10]
    best = {}
    for k, n in searches.items():
        edits = min(2, len(k) // 4)
        found = [(-searches[c], d, c.encode(), c) for c in common
                 if searches[c] >= 10 * n and abs(len(c) - len(k)) <= edits and re.findall("[0-9]", c) == re.findall("[0-9]", k)
                 and (d := distance(k, c)) <= edits]
        if found:
            best[k] = min(found)[3]
    spelling = {}
    for k in searches:
        s = k
        while s in best:
            s = best[s]
        spelling[k] = s
    totals = Counter()
    for k, n in searches.items():
        totals[spelling[k]] += n
    return {k: (spelling[k], n, totals[spelling[k]]) for k, n in searches.items()}


def check(df):
    expected = by_hand([r["keyword"] for r in df.collect()])
    got = {r["keyword"]: tuple(r)[1:] for r in spellings.keyword_spellings(df).collect()}
    assert got == expected
    return expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_spellings_match_all_pairs(spark, data_root, folder):
    assert any(k != s for k, (s, *_) in check(tables.typed_searches(spark, os.path.join(data_root, folder))).items())


def test_edits_of_all_lengths_and_chains(spark):
    """Invented keywords of 3 to 60 letters with up to three edits, and corrections of corrections."""
    rng = random.Random(8)
    typed = []
    for n in [3, 4, 5, 7, 8, 9, *range(16, 27), 40, 60, 300]:
        base = "".join(rng.choices("abcé 12", k=n - 2)) + "xy"
        typed += [base] * 110
        for k in range(8):
            text, often = list(base), rng.choice([1, 1, 11])
            for _ in range(1 + k % 3):
                i = rng.randrange(len(text))
                text[i:i + rng.choice([0, 1])] = rng.choice(["", "z", "q"])
            typed += ["".join(text)] * often
    typed += ["jakarta selatan"] * 1000 + ["jakarta selatxn"] * 100 + ["jakarta sexatxn"] * 10 + ["jakarda sexatxn", " Jakarta\t SELATAN\n", None, "", " "]
    expected = check(spark.createDataFrame([(t,) for t in typed], "keyword string"))
    assert expected["jakarda sexatxn"][0] == "jakarta selatan"
