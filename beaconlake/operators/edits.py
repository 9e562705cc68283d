"""Texts at most a few edits apart, found by equal keys.

Two texts one or two edits apart become equal when as many characters are
deleted from each, so short texts meet by the texts that such deletions leave.
Long texts would leave too many. They are cut into three parts: two edits
spare one part, which then stands in the other text, moved by two characters
at most. All lengths are in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_EDITS = 2
# Texts up to this length meet by deletions.
SHORT = 20


def _without_one(text: Column) -> Column:
    """All texts that one deletion leaves."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _deletions(text: Column, edits: Column) -> Column:
    once = F.when((edits > 0) & (F.length(text) > 0), _without_one(text)).otherwise(F.array().cast("array<string>"))
    twice = F.when((edits > 1) & (F.length(text) > 1), F.flatten(F.transform(_without_one(text), _without_one))).otherwise(F.array().cast("array<string>"))
    return F.transform(F.array_distinct(F.concat(F.array(text), once, twice)), lambda t: F.xxhash64(t))


def _cut(length: Column, part: int) -> Column:
    return F.floor(length * part / (MOST_EDITS + 1)).cast("int")


def _part(text: Column, length: Column, part: int, moved: int = 0) -> Column:
    begin = _cut(length, part)
    return F.xxhash64(length, F.lit(part), F.substring(text, begin + moved + 1, _cut(length, part + 1) - begin))


def _long(text: Column, keys: list[Column], least: int) -> Column:
    return F.when(F.length(text) > least, F.array(*keys)).otherwise(F.array().cast("array<bigint>"))


def query_keys(text: Column, edits: Column) -> Column:
    """Keys of a text that share one with ``target_keys`` of every text at most ``edits`` away."""
    around = range(-MOST_EDITS, MOST_EDITS + 1)
    parts = [_part(text, F.length(text) + d, p, m) for d in around for p in range(MOST_EDITS + 1) for m in around if p or m >= 0]
    return F.when(F.length(text) <= SHORT, _deletions(text, edits)).otherwise(F.array_distinct(_long(text, parts, SHORT)))


def target_keys(text: Column) -> Column:
    """Keys under which a text is found; see ``query_keys``."""
    short = F.when(F.length(text) <= SHORT + MOST_EDITS, _deletions(text, F.lit(MOST_EDITS))).otherwise(F.array().cast("array<bigint>"))
    return F.concat(short, _long(text, [_part(text, F.length(text), p) for p in range(MOST_EDITS + 1)], SHORT - MOST_EDITS))
