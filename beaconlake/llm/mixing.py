"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A histogram of words by source and hash
bucket shows in which bucket a source reaches its budget; only that boundary
bucket is looked at again, in finer buckets. What is left is one hash
threshold per source, and a filter takes the documents below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.llm.texts import SPACES
from beaconlake.operators.sizing import broadcast_if_small
from beaconlake.session import checkpoint_root, table_path

# Source weights, by order of the sources' names and repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of the mix as a share of all words, and how often a document may be repeated.
MIX_SHARE, MAX_REPEATS = 1.5, 2
# Hash bits per histogram and number of histograms: after them a boundary bucket holds one document.
LEVEL_BITS, LEVELS = 12, 4


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE,
                   repeats: float = MAX_REPEATS) -> DataFrame:
    """``target`` words of each row of ``sizes`` (``source``, ``source_size``).

    Targets are in proportion to the weights but stop at ``repeats`` times
    the source; what is cut off goes to the others by weight until none is
    above. One pass finds this fixed point: with sources ordered by how early
    they reach their limit, the first that stays within it ends the cuts.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    ordered = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (
        (F.row_number().over(everything) - 1) % len(weights) + 1).cast("int"))).withColumn("_cap", F.col("source_size") * float(repeats))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    rate = ((F.sum("source_size").over(whole) * float(share) - cut) / (F.sum("_w").over(whole) - used))
    rated = ordered.withColumn("_rate", rate)
    final = F.first(F.when(F.col("_rate") * F.col("_w") <= F.col("_cap"), F.col("_rate")), True).over(whole)
    return (rated.withColumn("_final", final)
            .withColumn("target", F.least(F.coalesce(F.col("_final") * F.col("_w"), F.col("_cap")), F.col("_cap")))
            .select("source", "source_size", "target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``threshold`` per row of ``budgets`` (``source``, ``budget``): documents with a ``place`` below it fill the budget."""
    bounds = budgets.select("source", F.col("budget").alias("_left"), F.lit(0).cast("long").alias("_prefix"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        at = F.shiftright("place", shift)
        sized_here = sized.select("source", "size", at.alias("_bucket"))
        if level > 1:
            inside = bounds.select(F.col("source").alias("_s"), F.col("_prefix").alias("_p"))
            sized_here = sized_here.join(inside, F.col("source").eqNullSafe(F.col("_s"))
                                         & (F.shiftright("_bucket", LEVEL_BITS) == F.col("_p")), "left_semi")
        histogram = sized_here.groupBy("source", "_bucket").agg(F.sum("size").alias("_n"))
        order = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = histogram.withColumn("_sum", F.sum("_n").over(order)).withColumnRenamed("source", "_s")
        # The first bucket that passes what is left; without one, everything is taken.
        last = 1 << LEVEL_BITS
        bounds = (bounds.drop("_n").join(reached, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_sum") > F.col("_left")), "left")
                  .groupBy("source", "_left", "_prefix").agg(F.min(F.struct("_bucket", "_n", "_sum")).alias("_b"))
                  .select("source", F.coalesce(F.col("_left") - F.col("_b._sum") + F.col("_b._n"), F.lit(0.0)).alias("_left"),
                          F.coalesce("_b._bucket", (F.col("_prefix") + 1) * last).alias("_prefix"), F.col("_b._n").alias("_n"))
                  .checkpoint())
    # The last bucket goes to the side that is nearer.
    return bounds.select("source", (F.col("_prefix") + (F.coalesce("_n", F.lit(0)) < 2 * F.col("_left")).cast("long"))
                         .alias("threshold"))


def _place(doc_id: str, text: str):
    """Where a row stands in the order in which its source is drawn."""
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), 64 - LEVEL_BITS * LEVELS)


def _planned(df: DataFrame, doc_id: str, text: str, source: str, weights: tuple, share: float, repeats: int) -> tuple[DataFrame, DataFrame]:
    """Size and place of every row, and per source how often it is taken whole and up to which place once more."""
    checkpoint_root(df.sparkSession)
    words = F.size(F.filter(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), SPACES), lambda w: w != ""))
    sized = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), words.cast("long").alias("size"),
                      _place(doc_id, text).alias("place")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(totals, weights, share, repeats)
               .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("budget", F.col("target") - F.col("_whole") * F.col("source_size"))).checkpoint()
    thresholds = hash_thresholds(sized, targets).withColumnRenamed("source", "_s")
    plan = (targets.join(thresholds, F.col("source").eqNullSafe(F.col("_s")))
            .select(F.col("source").alias("__source"), "source_size", "target", F.col("_whole").alias("__whole"),
                    F.when(F.col("budget") > 0, F.col("threshold")).otherwise(F.lit(0)).alias("__threshold")))
    # One row a source, so a source with most documents needs no task of its own.
    return sized, broadcast_if_small(plan)


def mix_sources(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple = WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every row, with its ``source`` and ``place``.

    ``size`` counts words (0 for null), ``taken`` the words that the mix takes
    from the row, repeats counted. A source whose target exceeds it is taken
    whole as often as it fits and in part once more. Reruns agree. A null
    source is a source of its own.
    """
    sized, plan = _planned(df, doc_id, text, source, weights, share, repeats)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("__source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("__whole") + (F.col("place") < F.col("__threshold")).cast("long"))).alias("taken"),
                    "source", "place"))


def draw_mix(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple = WEIGHTS,
             share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of the mix with the columns of ``df``; a row that the mix takes twice stands there twice.

    Rows without words are in no mix. Texts are filtered where they are.
    """
    _, plan = _planned(df, doc_id, text, source, weights, share, repeats)
    times = F.col("__whole") + (_place(doc_id, text) < F.col("__threshold")).cast("long")
    plan = plan.select("__source", "__whole", "__threshold")
    return (df.where(F.col(f"`{text}`").rlike("[^\\x20\\x09-\\x0D]")).join(plan, F.col(f"`{source}`").eqNullSafe(F.col("__source")))
            .select(F.explode(F.array_repeat(F.struct(*[F.col(f"`{c}`") for c in df.columns]), times.cast("int"))).alias("row")).select("row.*"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    mixed = mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
