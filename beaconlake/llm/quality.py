"""Quality rules and an n-gram likelihood ratio for whole documents, as native column expressions.

The rules look at length and repetition. Documents that pass them are scored
by hashed words and word pairs: the log-likelihood ratio between a
multinomial of trusted texts and one of the whole corpus, divided by the
number of n-grams. A document is kept when its ratio reaches a fixed
threshold, so the decision depends on nothing random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.texts import SPACES
from beaconlake.session import table_path

# Words of a window that must not occur twice, and the percentage of words in repeated windows that fails a text.
REPEAT_WORDS, MAX_REPEAT_PERCENT = 5, 20
MIN_WORDS = 10
SYMBOLS = "[#*$%&|<>]"
# Hash buckets of the two multinomials, and trusted texts at most that the target one is fitted on.
BUCKETS, TRUSTED_DOCS = 10_000, 5_000
# Least mean log-likelihood ratio per n-gram.
THRESHOLD = -0.08


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by windows whose hash occurs twice or more in the array."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours in sorted order have equal hashes exactly if the window repeats. Bound to a name, the order is made once.
    same = lambda p, x, k: F.coalesce((F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), F.lit(False))
    found = F.transform(F.array(placed), lambda p: F.filter(p, lambda x, k: same(p, x, k)))[0]
    repeated = F.sort_array(F.transform(found, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(repeated, start, lambda s, i: F.struct(
        (i + size).alias("end"), (s["n"] + i + size - F.greatest(s["end"], i)).alias("n")), lambda s: s["n"])


def with_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with word and repetition counts, ``base_failed`` and the n-gram buckets ``grams``.

    Words are separated by ASCII white space. A null text has no words and
    fails. A column with the name of a result is replaced.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    hashed = (df.withColumn("__words", F.array_remove(F.split(t, SPACES), ""))
              .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w))))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    h, n = F.col("__hashes"), F.size("__hashes")
    ahead = lambda i, k: F.get(h, i + k)
    windows = F.when(n > REPEAT_WORDS, F.transform(F.slice(h, F.lit(1), F.greatest(n - REPEAT_WORDS + 1, F.lit(0))), lambda x, i: F.xxhash64(
        x, *[ahead(i, k) for k in range(1, REPEAT_WORDS)]))).otherwise(F.array().cast("array<bigint>"))
    pairs = F.transform(h, lambda x, i: F.pmod(F.xxhash64(x, ahead(i, 1)), F.lit(BUCKETS)).cast("int"))
    single = F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))
    staged = (hashed.withColumn("__windows", windows)
              .withColumn("__unique", F.size(F.array_distinct("__windows")) == F.size("__windows")))
    return (staged
            .withColumn("n_words", n.cast("long"))
            .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(t, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
            .withColumn("n_repeat_words", F.when(F.col("__unique"), F.lit(0)).otherwise(
                _repeated_words(F.col("__windows"), REPEAT_WORDS)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .withColumn("grams", F.concat(single, pairs))
            .drop("__words", "__hashes", "__windows", "__unique"))


def gram_weights(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> list[float]:
    """Log-likelihood ratio of each bucket, trusted texts against all of ``docs``.

    ``trusted`` holds the ids of trusted documents; at most TRUSTED_DOCS of
    them, drawn by hash, fit the target. The corpus side counts every text.
    """
    drawn = trusted.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_DOCS)
    rows = docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("text"))
    # The outer form keeps the optimiser from copying the n-gram expressions into a filter on their number.
    count = lambda d: (d.select(F.explode_outer("grams").alias("b")).where("b is not null")
                       .groupBy("b").agg(F.count("*").alias("n")).collect())
    raw, target = ([1.0] * BUCKETS for _ in range(2))
    for counts, found in ((raw, count(with_rules(rows))),
                          (target, count(with_rules(rows.join(F.broadcast(drawn), "_id", "left_semi"))))):
        for b, n in found:
            counts[b] += n
    all_raw, all_target = sum(raw), sum(target)
    return [math.log(t / all_target) - math.log(r / all_raw) for t, r in zip(target, raw)]


def judge_quality(df: DataFrame, weights: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``df`` with the rule counts, ``base_failed``, ``ratio`` (mean per n-gram) and ``kept``."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(table, g))
    return (with_rules(df, text)
            .withColumn("ratio", F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).drop("grams"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; texts labelled as good are the trusted target."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    trusted = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    return judge_quality(docs, gram_weights(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
