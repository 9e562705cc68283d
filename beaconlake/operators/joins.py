"""Left lookup joins of a large fact side against a keyed dimension.

The dimension is broadcast when its size is proven small. Otherwise both
sides are shuffled on the key; fact rows whose key is NULL (which can never
match) carry a spread-out salt so they do not all land in the one partition
that NULL hashes to, and adaptive execution splits partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most

_NULL_SPREAD = 1024


def left_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``facts`` LEFT JOIN ``dim`` ON fact_key = dim_key; ``dim`` must be unique on its key."""
    if has_at_most(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), F.col(fact_key) == F.col(dim_key), "left")
    salt = F.when(F.col(fact_key).isNull(),
                  F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(_NULL_SPREAD)))
    left = facts.withColumn("_lk_salt", F.coalesce(salt, F.lit(0)))
    right = dim.withColumn("_rk_salt", F.lit(0))
    cond = (F.col(fact_key) == F.col(dim_key)) & (F.col("_lk_salt") == F.col("_rk_salt"))
    return left.join(right, cond, "left").drop("_lk_salt", "_rk_salt")
