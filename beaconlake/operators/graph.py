"""Graph operators on DataFrames: co-occurrence pairs, connected components, PageRank.

All three are iterative or pairwise joins expressed with DataFrame
operations; lineage of iterative loops is cut with reliable checkpoints in
the shared checkpoint folder, so a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators.sizing import DEFAULT_BROADCAST_ROWS
from beaconlake.session import checkpoint_root

# Members of a group that meet in one task, on average; larger groups are split over pairs of salted blocks.
BLOCK_MEMBERS = 500


def co_occurring_pairs(members: DataFrame, group: str, item: str, min_groups: int = 2,
                       block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Unordered item pairs (``item_a`` < ``item_b``) found together in at least ``min_groups`` groups.

    Exact pruning first: an item seen in fewer than ``min_groups`` groups
    cannot be in a qualifying pair, and a group left with one item forms no
    pair. The pair join is keyed by (group, block of a, block of b): a
    group has one block per ``block_members`` items, so the pair work of a
    large group is spread over ever more tasks, none of which grows.
    """
    m = members.select(F.col(group).alias("g"), F.col(item).alias("i")).where(
        F.col("g").isNotNull() & F.col("i").isNotNull()).distinct()
    frequent = m.groupBy("i").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_groups).select("i")
    m = m.join(frequent, "i", "left_semi")
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    nb = F.ceil(F.col("_size") / block_members).cast("int")
    m = m.join(sizes, "g").select("g", "i", nb.alias("_nb"))
    m = m.withColumn("_blk", F.pmod(F.xxhash64("i"), F.col("_nb")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = m.select("g", F.col("i").alias("item_a"), F.col("_blk").alias("_ba"), every_block.alias("_bb"))
    right = m.select(F.col("g").alias("g2"), F.col("i").alias("item_b"), every_block.alias("_ba2"),
                     F.col("_blk").alias("_bb2"))
    cond = ((F.col("g") == F.col("g2")) & (F.col("_ba") == F.col("_ba2")) & (F.col("_bb") == F.col("_bb2"))
            & (F.col("item_a") < F.col("item_b")))
    return (left.join(right, cond).groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= min_groups))


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(low, "hi")
    to_members = joined.where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    to_centre = low.select(F.col("m").alias("lo"), F.col("hi"))
    return to_members.unionByName(to_centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every edge points from a root (never a child) and every child has one root."""
    children = e.select(F.col("hi").alias("c")).distinct()
    chained = e.join(children, F.col("lo") == F.col("c"), "left_semi").limit(1).count() > 0
    if chained:
        return False
    return e.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count() == 0


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component (``component``).

    ``edges`` has columns ``src`` and ``dst``. Alternating large-star and
    small-star rounds (Kiveris et al., 2014) converge in O(log^2 n) rounds;
    each round is a few aggregations and joins, checkpointed reliably.
    """
    e = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct())
    e = _checkpointed(spark, e)
    for _ in range(max_rounds):
        e = _checkpointed(spark, _small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = e.select(F.col("hi").alias("_child"), F.col("lo").alias("_root"))
    n = nodes.select(F.col("node")).distinct()
    return (n.join(roots, F.col("node") == F.col("_child"), "left")
            .select("node", F.coalesce(F.col("_root"), F.col("node")).alias("component")))


def weighted_pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tolerance: float | None = None,
                      max_iterations: int = 1000, check_every: int = 20,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PageRank over an undirected weighted graph (columns ``a``, ``b``, ``w``).

    r_i = (1 - d)/N + d * sum_j r_j * w_ij / W_j, with W_j the total weight
    at j. Iterates until the L1 change between iterations is below
    ``tolerance``. The L1 distance to the fixed point is at most
    d / (1 - d) times the last change and every rank is at least (1 - d) / N,
    so the default 1e-6 / N keeps every rank within a relative 4e-5; ranks sum to 1. When the node count is proven
    at most ``broadcast_rows`` the rank vector is broadcast, so an iteration
    costs one shuffle. Returns ``node``, ``rank``, ``degree``.
    """
    directed = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w"))
                .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("w"))))
    totals = directed.groupBy("src").agg(F.sum("w").alias("_W"), F.count(F.lit(1)).alias("degree"))
    links = _checkpointed(spark, directed.join(totals.select("src", "_W"), "src")
                          .select("src", "dst", (F.col("w") / F.col("_W")).alias("p")))
    nodes = _checkpointed(spark, totals.select(F.col("src").alias("node"), "degree"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"), "degree")
    tolerance = tolerance if tolerance is not None else 1e-6 / n
    small = n <= broadcast_rows
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n

    def step(r: DataFrame) -> DataFrame:
        # Every node has a neighbour, so every node receives some flow.
        current = r.select(F.col("node").alias("src"), "rank")
        return (links.join(F.broadcast(current) if small else current, "src")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")))

    done = 0
    while done < max_iterations:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        previous = _checkpointed(spark, ranks)
        ranks = _checkpointed(spark, step(previous))
        done += check_every
        change = (ranks.join(previous.withColumnRenamed("rank", "_prev"), "node")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).collect()[0][0])
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
    return ranks.join(nodes, "node").select("node", "rank", "degree")
