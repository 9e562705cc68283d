"""Broadcast only what is proven small.

A dimension is broadcast when a distributed count shows that it holds at
most ``max_rows`` rows and BROADCAST_BYTES bytes; otherwise the join stays a
shuffle join and adaptive execution (skew-join splitting) handles hot keys.
The count reads the dimension only, never the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Row bound under which a dimension side is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes of values (text as stored, eight for any other value) up to which it is broadcast.
BROADCAST_BYTES = 512 << 20


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows and BROADCAST_BYTES bytes."""
    width = F.lit(0).cast("long")
    for field in df.schema:
        text = isinstance(field.dataType, StringType)
        width += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)) if text else F.lit(8)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
