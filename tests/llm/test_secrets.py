"""Secret scans on long strings, and window entropy against a count of every window."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from beaconlake.llm import secrets

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"


def test_window_entropy_matches_a_count_of_every_window(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(ALPHABET[:rng.choice([1, 3, 60])], k=rng.choice([19, 20, 21, 70]))) for _ in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", secrets.window_entropy(F.col("t"))).collect():
        windows = [Counter(text[i:i + 20]) for i in range(len(text) - 19)]
        most = max((sum(-n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), default=0.0)
        assert abs(got - most) < 1e-9


def test_long_strings_are_scanned_whole(spark):
    # Made-up strings; the last character class holds an invented key at the end.
    rng = random.Random(6)
    texts = ["ab-" * 40_000 + "Xy7", "a1-" * 40_000, "".join(rng.choices(ALPHABET, k=100_000)), "x " * 50_000 + "token=abcdef1"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r["id"]: [tuple(s) for s in r["secret_spans"]] for r in secrets.scan_secrets(df).collect()}
    assert got == {0: [], 1: [], 2: [(0, 3, 100_000)], 3: [(100_000, 0, 100_013)]}


def test_placeholders_count_only_as_whole_parts(spark):
    # Made-up keys.
    texts = ["example/9fQ2xLr8Zt7Vb3Nw6Ky1Hs", "examples9fQ2xLr8Zt7Vb3Nw6Ky1Hs"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert {r["id"]: len(r["secret_spans"]) for r in secrets.scan_secrets(df).collect()} == {0: 0, 1: 1}
