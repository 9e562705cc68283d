"""Top-k rows per group without sorting a whole group in one task.

Stage one ranks inside (group, hash bucket) and keeps k rows per bucket;
stage two ranks those candidates (at most k x buckets per group). The
result equals a direct ``row_number() <= k`` because every global top-k
row is within the top k of its own bucket. Ties are broken by the given
order columns, which must make the order total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank",
          buckets: int = 32, bucket_key: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    key = [F.col(c) for c in (bucket_key or df.columns)]
    bucketed = df.withColumn("_topk_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_topk_bucket").orderBy(*order)
    candidates = (bucketed.withColumn("_topk_local", F.row_number().over(local))
                  .where(F.col("_topk_local") <= k).drop("_topk_local", "_topk_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
