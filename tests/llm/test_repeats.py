"""Removal of repeated byte strings against a count of all windows, and suffix sorting against plain sorting."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from beaconlake.llm import repeats
from beaconlake.llm.suffixes import repeated_windows, sorted_suffixes


def by_hand(texts, window):
    """Bytes, removed bytes, removed stretches and what is left of each text."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + window] for r in raw for i in range(len(r) - window + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 2, bool)
        for i in range(len(r) - window + 1):
            if count[r[i:i + window]] > 1:
                gone[i + 1:i + window + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        out.append((len(r), int(gone.sum()), [tuple(e) for e in edges], bytes(b for b, g in zip(r, gone[1:]) if not g)))
    return out


def check(spark, texts, window):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in repeats.remove_repeats(df, window=window).collect()}
    assert got == dict(enumerate(by_hand(texts, window)))


def letters(n, seed, kinds="abcdefgh é\n"):
    return "".join(random.Random(seed).choices(kinds, k=n))


@pytest.mark.parametrize("most", [4096, 3])
def test_repeats_match_a_count_of_all_windows(spark, monkeypatch, most):
    """Also when a passage that each text continues in its own way is too common for one shard."""
    monkeypatch.setattr(repeats, "ANCHOR_PIECES", most)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    passage = letters(90, 1)
    texts = [letters(60 + i, 10 + i) + passage[i % 7:90 - i % 11] + letters(50, 100 + i) for i in range(40)]
    texts += [None, "", "short", texts[3], texts[3], texts[5][:-1] + "!", "a" * 300, letters(30, 7) * 9, letters(3000, 8, "ab"), letters(49, 9), letters(49, 9)]
    check(spark, texts, 50)


def test_no_repeats_and_no_rows(spark):
    check(spark, [letters(400, 1), letters(400, 2)], 200)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted_in_memory_and_on_disk():
    rng = random.Random(3)
    for _ in range(500):
        kinds, depth = rng.choice([1, 2, 3, 8]), rng.choice([3, 8, 70])
        text = [rng.randrange(1, kinds + 1) for _ in range(rng.randrange(1, 60))] + [0]
        batches = sorted_suffixes(np.array(text), depth, queued=rng.choice([1, 3, 1000]), named=rng.choice([2, 4, 1000]))
        got = [(int(i), int(n)) for suffix, shared in batches for i, n in zip(suffix, shared)]
        assert [text[i:i + depth] for i, _ in got] == sorted((text[i:i + depth] for i in range(len(text) - 1)), reverse=True)
        for (i, _), (j, shared) in zip(got, got[1:]):
            same = next(k for k in range(len(text)) if k >= depth or text[i + k] != text[j + k])
            assert shared == same


def test_repeated_windows_do_not_cross_texts():
    assert [w.tolist() for w in repeated_windows([b"abcab", b"ca", b"", b"bc"], 2)] == [[True, True, True, True], [True], [], [True]]


def test_a_shard_is_sorted_in_little_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)).encode() for _ in range(repeats.SHARD_BYTES // 420)]
    tracemalloc.start()
    repeated_windows(texts, repeats.WINDOW)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250 << 20
