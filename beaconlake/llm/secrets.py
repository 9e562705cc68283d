"""Secret scans: known credential shapes and high-entropy strings, as native column expressions.

A scan finds the spans of three known shapes and, besides, candidate strings
that look random: a window slides over the characters of a candidate, its
Shannon entropy follows from counts that change by one character in and one
out, and a candidate whose best window passes the threshold of its character
class is reported unless the allow-list explains it. Positions are in
characters (code points), ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.session import table_path

# Known shapes: kind, pattern, the group that must have a least length, and that length.
SHAPES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Strings worth an entropy test: long, unbroken, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
# Least entropy in bits per character of a window, by character class; 20 different characters have 4.32.
HEX_BITS, MIXED_BITS = 3.0, 3.7
# Long strings with digits that are no secrets: UUIDs, dates and versions in names, paths, placeholders.
# Groups never give back what they matched, so the match needs no more stack for a longer string.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[A-Za-z]++([-_/][A-Za-z]++)*+[-_/]?[0-9]{1,8}$"
           r"|^/?[a-z0-9]{1,12}+([-_/][a-z0-9]{1,12}+)++/?$|(?<![A-Za-z0-9])(?i:example|placeholder)(?![A-Za-z0-9])"
           r"|(?i:x{8}|0123456789|abcdefghij)")
MASK = "[secret]"

_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of a string.

    The state holds the count of each character and the sum of c*log2(c);
    a shorter string has 0.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, pair: Column) -> Column:
        into, out = pair["into"], pair["out"]
        counts, added = state["counts"], F.element_at(state["counts"], pair["into"])
        kept = F.when(into == out, added).otherwise(added + 1)
        gone = F.when(out > 0, F.element_at(counts, F.greatest(out, F.lit(1)))).otherwise(F.lit(0))
        total = state["total"] + F.when(into == out, F.lit(0.0)).otherwise(
            term(kept) - term(added) + F.when(out > 0, term(gone - 1) - term(gone)).otherwise(F.lit(0.0)))
        moved = F.transform(counts, lambda c, i: c + (i + 1 == into).cast("int") - (i + 1 == out).cast("int"))
        return F.struct(moved.alias("counts"), total.alias("total"), F.when(
            pair["full"], F.greatest(state["best"], F.log2(F.lit(float(window))) - total / window))
            .otherwise(state["best"]).alias("best"))

    # The characters are split once; the same ones, moved by a window, are those that leave it.
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    zipped = F.arrays_zip(codes.alias("into"), F.concat(F.array_repeat(F.lit(0), window), codes).alias("out"))
    pairs = F.transform(F.slice(zipped, F.lit(1), F.length(text)), lambda p, i: F.struct(
        p["into"].alias("into"), p["out"].alias("out"), (i + 1 >= window).alias("full")))
    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(pairs, start, step, lambda state: state["best"])


def _spans(text: Column, kind: int, pattern: str, group: int = 0) -> Column:
    """All leftmost matches of a pattern with position and the text of one group, in order."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
    lengths = F.arrays_zip(gaps.alias("gap"), F.transform(whole, lambda m: F.length(m)).alias("size"),
                           value.alias("value"))
    empty = F.lit(None).cast("array<struct<start:int,kind:int,end:int,value:string>>")
    state = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:string>>")).alias("found"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        return F.struct(end.alias("at"), F.when(m["size"].isNull(), state["found"]).otherwise(F.array_append(
            state["found"], F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                                     m["value"].alias("value")))).alias("found"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(lengths, state, step, lambda s: s["found"])).otherwise(none)


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def scan_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``secret_spans``: an array of (start, kind, end), ordered.

    Kinds 0 to 2 are the known SHAPES; kind 3 is a random-looking string that
    overlaps none of them. A null text has no spans. A column that is already
    named ``secret_spans`` is replaced.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    long_enough = lambda least: lambda s: F.length(s["value"]) >= least
    known = [F.filter(_spans(t, k, pattern, group), long_enough(least))
             for k, (_, pattern, group, least) in enumerate(SHAPES)]
    found = df.withColumn("__known", _plain(F.concat(*known))).withColumn("__strings", _spans(t, len(SHAPES), CANDIDATE))
    random = F.filter("__strings", lambda s: (
        ~F.exists("__known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        & ~s["value"].rlike(ALLOWED)
        & (window_entropy(s["value"]) >= F.when(s["value"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS))))
    spans = F.when((F.size("__strings") > 0), F.concat("__known", _plain(random))).otherwise(F.col("__known"))
    return found.withColumn("secret_spans", F.array_sort(spans)).drop("__known", "__strings")


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by MASK; other texts stay as they are."""
    # Walks the ordered spans, so overlapping ones get one mask.
    t = F.col(f"`{text}`")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(t, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            (s["start"] < state["at"]), state["out"]).otherwise(F.concat(state["out"], gap, F.lit(MASK))).alias("out"))

    masked = F.aggregate("secret_spans", state, step,
                         lambda s: F.concat(s["out"], F.substring(t, s["at"] + 1, F.length(t))))
    # The other columns wait in one, so that none is taken for the spans.
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text], F.lit(0).alias("__end")).alias("__given")
    found = scan_secrets(df.select(t, others), text).select(F.when(F.size("secret_spans") > 0, masked).otherwise(t).alias(text), "__given")
    return found.select(*[F.col(f"`{text}`") if c == text else F.col("__given")[c].alias(c) for c in df.columns])


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(s[0]) for s in SHAPES], F.lit("entropy"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, a digest of those spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    spans = F.col("secret_spans")
    of_kind = lambda k: lambda s: s["kind"] == k
    counts = [F.size(F.filter(spans, of_kind(k))).cast("long").alias(f"n_{shape[0]}")
              for k, shape in enumerate(SHAPES)]
    base = F.filter(spans, lambda s: s["kind"] < len(SHAPES))
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))
