"""Exact order statistics that scale with distinct values, not rows.

Rows are first counted per (group, value) with a partial aggregation, so a
hot group is collapsed map-side before any shuffle. Cumulative counts over
a group's distinct values then give the nearest-rank percentile: the
smallest value whose cumulative count reaches the target. Percentages are
integers so the rank test is exact.

The (group, value) counts are range-partitioned on (group, value): each slice of a group is
summed in its own task, the slices' totals (one row per partition and
group) give each slice its offset, and no group is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.session import checkpoint_root


def _cumulative_by_ranges(counts: DataFrame, keys: list[str], value: str, partitions: int) -> DataFrame:
    ranged = (counts.repartitionByRange(partitions, *[F.col(k).asc_nulls_first() for k in keys], F.col(value).asc())
              .withColumn("_part", F.spark_partition_id()))
    # Both branches below must see the same partition numbers, so the ranged rows are stored once.
    checkpoint_root(counts.sparkSession)
    ranged = ranged.checkpoint()
    slices = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_slice"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(before), F.lit(0))).drop("_slice")
    within = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    cond = F.col("_part") == F.col("_o_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    renamed = offsets.select(F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    return (ranged.withColumn("_local", F.sum("_c").over(within))
            .join(renamed, cond, "inner")
            .withColumn("_cum", F.col("_offset") + F.col("_local"))
            .select(*keys, value, "_c", "_cum"))


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                             partitions: int | None = None) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and, for each name -> p in ``percents``,
    the smallest value v with at least p% of the group's values <= v.

    Groups with no non-NULL value are absent from the result.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cum = _cumulative_by_ranges(counts, keys, value, n_parts)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    totals = broadcast_if_small(totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_n"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    cum = cum.join(totals, cond, "inner").drop(*[f"_t_{k}" for k in keys])
    picks = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * F.lit(p), F.col(value))).alias(name)
             for name, p in percents.items()]
    return cum.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)
