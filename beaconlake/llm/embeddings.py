"""Near-duplicate vectors by an exact metric range join.

Cosine similarity of unit vectors is a distance, so a threshold is a radius.
Every vector belongs to the cell of its nearest pivot. It is also copied to
the other cells whose vectors can lie within the radius, which the triangle
inequality tells from its distances to the pivots. Cells are then compared
independently; a large cell is cut into blocks. Vectors spread evenly over
many dimensions reach most cells, and then most pairs are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators.graph import connected_components
from beaconlake.session import checkpoint_root, ship_package, table_path

# Vectors per pivot aimed at, and pivots at most (they are broadcast).
CELL_VECTORS, MAX_PIVOTS = 4_000, 4_096
# A task compares so many vectors of a cell with so many that belong to it or may reach it, in slices.
HOME_VECTORS, REACHING_VECTORS, SLICE_VECTORS = 8_192, 16_384, 512
# Cosines in single precision are off by less than this; nearer to the threshold, double precision decides.
SINGLE_ERROR = 1e-4


def _unit(vectors) -> np.ndarray:
    v = np.stack([np.asarray(x, np.float64) for x in vectors])
    # Scaling first keeps the squares of very large or small components finite.
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _deal(frames, pivots: np.ndarray, radius: float, columns: list[str]):
    """Rows of vectors with their own cell and the others they may reach.

    Two cells meet once: which one takes the vectors of the other alternates,
    so that the copies spread evenly.
    """
    # Distances from the products, rounded up: too long a distance only adds vectors to a cell.
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T) + 1e-12)
    cells = np.arange(len(pivots))
    for frame in frames:
        for low in range(0, len(frame), 1024):
            part = frame.iloc[low:low + 1024]
            x = _unit(part["v"])
            squared = np.maximum(0, 2 - 2 * x @ pivots.T)
            home = squared.argmin(1)
            near = squared[np.arange(len(x)), home]
            # A vector of another cell is nearer to its pivot, so it lies behind the plane between both pivots.
            reach = (squared - near[:, None]) / (2 * apart[home]) <= radius + 1e-9
            reach &= (cells < home[:, None]) ^ ((cells + home[:, None]) % 2 == 1)
            reach[np.arange(len(x)), home] = True
            row, cell = np.nonzero(reach)
            out = part[columns].iloc[row].reset_index(drop=True)
            out["cell"], out["home"] = cell.astype(np.int32), cell == home[row]
            yield out


def _close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with a cosine of ``threshold`` or more."""
    cosine = x.astype(np.float32) @ y.astype(np.float32).T
    a, b = np.nonzero(cosine >= threshold - SINGLE_ERROR)
    sure = cosine[a, b] >= threshold + SINGLE_ERROR
    unsure = np.flatnonzero(~sure)
    for low in range(0, len(unsure), 16_384):
        at = unsure[low:low + 16_384]
        sure[at] = np.einsum("ij,ij->i", x[a[at]], y[b[at]]) >= threshold
    return a[sure], b[sure]


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Linked vectors of each vector (copies counted), and edges that join what is linked here.

    Vectors at home meet each other from both sides, so only the left side counts those links.
    """
    left, right = group[group["side"] == 0], group[group["side"] == 1]
    if not len(left) or not len(right):
        return pd.DataFrame({"id": [], "root": [], "links": []})
    x, y = _unit(left["v"]), _unit(right["v"])
    ids, other, n = left["id"].to_numpy(), right["id"].to_numpy(), left["n"].to_numpy()
    copies, foreign = right["n"].to_numpy(), ~right["home"].to_numpy(bool)
    root, links = other.copy(), np.zeros(len(right))
    found = []
    for low in range(0, len(left), SLICE_VECTORS):
        part = ids[low:low + SLICE_VECTORS]
        a, b = _close_pairs(x[low:low + SLICE_VECTORS], y, threshold)
        a, b = (side[part[a] != other[b]] for side in (a, b))
        links += np.bincount(b, n[low + a], len(right))
        mine, before = part.copy(), root.copy()
        while True:
            last = mine.copy()
            np.minimum.at(mine, a, root[b])
            np.minimum.at(root, b, mine[a])
            if (mine == last).all():
                break
        found.append(pd.DataFrame({"id": part, "root": mine, "links": np.bincount(a, copies[b], len(part))}))
        moved = before != root
        found.append(pd.DataFrame({"id": before[moved], "root": root[moved], "links": 0.0}).drop_duplicates())
    found.append(pd.DataFrame({"id": other, "root": other, "links": links})[foreign & (links > 0)])
    out = pd.concat(found, ignore_index=True).astype("int64")
    return out[(out["id"] != out["root"]) | (out["links"] > 0)]


def _links_of_one_length(classes: DataFrame, size: int, threshold: float, kind: str) -> DataFrame:
    """``id``, ``root`` and ``links`` (see ``_compare``) among ``size`` distinct vectors ``v`` of one length."""
    count = min(MAX_PIVOTS, -(-size // CELL_VECTORS))
    pivots = _unit([r["v"] for r in classes.orderBy(F.xxhash64("id"), "id").limit(count).collect()])
    radius = float(np.sqrt(2 - 2 * threshold))
    # Dealing is cheap and its copies are many, so it runs once for the counts and again for the rows.
    sizes = (classes.mapInPandas(lambda f: _deal(f, pivots, radius, ["id"]), "id long, cell int, home boolean")
             .groupBy("cell").agg(F.ceil(F.count_if("home") / HOME_VECTORS).cast("int").alias("lefts"),
                                  F.ceil(F.count("*") / REACHING_VECTORS).cast("int").alias("rights")))
    dealt = classes.mapInPandas(lambda f: _deal(f, pivots, radius, ["v", "id", "n"]),
                                f"v {kind}, id long, n long, cell int, home boolean")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    place = lambda side, block, other: F.struct(F.lit(side).alias("side"), block.alias("block"), other.alias("other"))
    at = lambda blocks: F.pmod(F.hash("id"), F.col(blocks))
    # Vectors at home stand on the left once for each block of the right, where all vectors of the cell stand.
    lefts = F.when(F.col("home"), F.transform(every("rights"), lambda k: place(0, at("lefts"), k))).otherwise(F.array())
    rights = F.transform(every("lefts"), lambda k: place(1, k, at("rights")))
    return (dealt.join(F.broadcast(sizes.where("lefts > 0")), "cell")
             .select("cell", "home", "id", "n", "v", F.explode(F.concat(lefts, rights)).alias("p"))
             .select("cell", "p.*", "home", "id", "n", "v").groupBy("cell", "block", "other")
             .applyInPandas(lambda g: _compare(g, threshold), "id long, root long, links long").checkpoint())


def link_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked if their cosine in double precision is at least
    ``threshold``. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors only with those of
    their own length. Equal vectors are compared once and counted each. Ids
    are whole numbers.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    single = df.schema[vector].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"
    rows = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast(kind).alias("v"))
    sound = (F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull())
    classes = rows.where(sound).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    # Vectors of different lengths have no cosine, so each length is joined by itself.
    lengths = classes.groupBy(F.size("v").alias("d")).count().where("count > 1").orderBy("d").collect()
    found = spark.createDataFrame([], "id long, root long, links long")
    for length in lengths:
        found = found.union(_links_of_one_length(classes.where(F.size("v") == length["d"]), length["count"], threshold, kind))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(spark, classes.select(F.col("id").alias("node")), found.select(F.col("root").alias("src"), F.col("id").alias("dst")))
    known = (classes.join(links, "id", "left").join(joined, F.col("id") == F.col("node"))
             .select(F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component"))
    component = F.coalesce("component", "id")
    return (rows.withColumn("_key", F.when(sound, F.col("v"))).join(known, F.col("_key") == F.col("_v"), "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def embedding_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
