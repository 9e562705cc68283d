"""Counting points in boxes by hash joins on decimal blocks.

A range of whole numbers is cut into the fewest blocks 0-9, 10-19, 100-199
and so on that fill it; a number lies in one block of each size. Points and
boxes therefore meet by equal blocks, never all with all. People choose round
bounds, so most ranges have few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIGITS = 18
# Levels that stand for every value (also a missing one), for negative ones, and for those of more than MAX_DIGITS digits.
ALL, BELOW, ABOVE = -1, -2, -3
_BLOCKS = "array<struct<level:int,block:bigint>>"


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("bigint"))


def _block(level: int, block: Column | None = None) -> Column:
    return F.struct(F.lit(level).alias("level"), (F.lit(0) if block is None else block).cast("bigint").alias("block"))


def _only_if(condition: Column, blocks: Column) -> Column:
    return F.when(condition, blocks).otherwise(F.array().cast(_BLOCKS))


def digits_of(df: DataFrame, value: str) -> int:
    """Digits of the largest number in a column."""
    largest = df.agg(F.max(value)).first()[0] or 0
    return min(MAX_DIGITS, len(str(max(largest, 0))))


def point_blocks(value: Column, digits: int) -> Column:
    """The blocks that hold a value."""
    inside = F.array(*[_block(k, _div(value, 10 ** k)) for k in range(digits + 1)])
    placed = F.when(value < 0, F.array(_block(BELOW))).when(value >= 10 ** digits, F.array(_block(ABOVE))).otherwise(inside)
    return F.concat(F.array(_block(ALL)), _only_if(value.isNotNull(), placed)).cast(_BLOCKS)


def range_blocks(low: Column, high: Column, digits: int) -> Column:
    """Disjoint blocks with exactly the values from ``low`` to ``high``; a missing bound is open, two are met by every value.

    Bounds have at most MAX_DIGITS digits and no sign. ``digits`` is that of the points.
    """
    begin = F.coalesce(low, F.lit(0)).cast("bigint")
    end = F.least(F.coalesce(high + 1, F.lit(10 ** digits)), F.lit(10 ** digits)).cast("bigint")

    def some(level: int, a: Column, b: Column) -> Column:
        return _only_if(a < b, F.transform(F.sequence(a, F.greatest(a, b - 1)), lambda x: _block(level, x)))

    parts = [_only_if(low.isNull(), F.array(_block(BELOW))), _only_if(high.isNull(), F.array(_block(ABOVE)))]
    for k in range(digits + 1):
        size = 10 ** k
        first, last = _div(begin + size - 1, size), _div(end, size)
        if k == digits:
            parts.append(some(k, first, last))
        else:
            # What the next larger blocks cover is left out.
            inner, outer = 10 * _div(begin + 10 * size - 1, 10 * size), 10 * _div(end, 10 * size)
            parts.append(F.when(inner < outer, F.concat(some(k, first, inner), some(k, outer, last))).otherwise(some(k, first, last)))
    return F.when(low.isNull() & high.isNull(), F.array(_block(ALL)).cast(_BLOCKS)).otherwise(F.concat(*parts).cast(_BLOCKS))
