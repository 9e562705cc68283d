"""Periodic runs against a search of every distance."""

from __future__ import annotations

import random

import numpy as np

from beaconlake.llm import periodic
from beaconlake.llm.texts import mix


def by_hand(words, least=12):
    """(start, length, smallest period) of every run."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - first + q >= max(least, 2 * q):
                found.setdefault((first - q, i - first + q), q)
            i += i == first
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_distance():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(3):
            n, kinds = rng.randrange(150), rng.choice([1, 2, 3, 5, 40])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.6:
                a, p = rng.randrange(n), 1 + rng.randrange(max(1, n // 3))
                words = words[:a] + [words[a + k % min(p, n - a)] for k in range(n - a)]
            texts.append(words)
        flat, row = np.array(sum(texts, []), np.uint64), np.repeat(np.arange(3), [len(t) for t in texts])
        begin = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + b, n, q) for t, b in zip(texts, begin.tolist()) for s, n, q in by_hand(t)]
        assert list(zip(*(x.tolist() for x in periodic.find_runs(mix(flat), row)))) == expected


def test_odd_texts(spark):
    line = "one two three four five six seven"
    texts = [None, "", "\n ", "a " * 11, "a " * 12, f"x {line}\n{line} y", f"{line} " * 3000, "b"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, runs string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.with_periodic_runs(df).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], " ".join("a" * 11)), 4: ([(0, 12, 1)], "a"), 5: ([(1, 14, 7)], f"x {line} y"),
                   6: ([(0, 21_000, 7)], line), 7: ([], "b"), 8: ([(1, 14, 7)], f"x {line} y")}
    assert periodic.with_periodic_runs(df.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    df = spark.createDataFrame([(1, "a " * 12 + "b " + "c d " * 6), (2, "none")], "doc_id long, text string")
    assert [tuple(r)[:6] for r in periodic.periodic_runs_report(df).orderBy("doc_id").collect()] == [(1, 2, 0, 12, 1, 12_000), (2, 0, None, None, None, None)]
