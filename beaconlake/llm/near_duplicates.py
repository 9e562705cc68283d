"""Near-duplicate texts by similarity sketches, banding and exact verification.

A text's set holds the hashes of its distinct word shingles (ASCII letters
lower-cased). Fast similarity sketching fills the coordinates of a sketch in
rounds: each round throws every element into one coordinate with a value
that grows by round, so early rounds win; from round ``size`` on, round i
throws all elements into coordinate i - size, so every coordinate is filled.
Two sets agree in a coordinate with probability equal to their similarity.

Sets that agree in a whole band share a bucket and are candidates. Equal sets
are collapsed first, so a group of copies costs one row. A large bucket often
holds the edits of one original, and a central set reaches most of them: all
sets of a bucket are compared with its most central one, and only what is
still apart then with each other, block by block within a task. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from beaconlake.llm.texts import IS_SPACE, LOWER, buffers, hash_runs, mix, runs, with_text_columns
from beaconlake.operators.graph import connected_components
from beaconlake.session import checkpoint_root, ship_package, table_path

# Bands and coordinates per band: two sets with similarity 0.8 miss each other in 1 of 20,000 cases.
BANDS, BAND_ROWS = 25, 5
# Buckets are cut into blocks of so many sets, two of which meet in a task.
BLOCK_SETS = 1024
# Up to so many candidate pairs (16 bytes each), their ids are broadcast to fetch the texts.
BROADCAST_PAIRS = 1_000_000


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within a text, and the offsets of the texts.

    A text with fewer words than ``shingle`` has one element, its whole
    sequence; a text without words has none.
    """
    data, offsets = buffers(column)
    data = LOWER[data]
    start, end, row = runs(~IS_SPACE[data], offsets)
    words = hash_runs(data, start, end)
    count = np.bincount(row, minlength=len(column))
    first = np.cumsum(count) - count
    hashed = words.copy()
    for k in range(1, shingle):
        hashed[:-k] = mix(hashed[:-k] + np.uint64(k)) + words[k:]
    sets = []
    for low, n in zip(first.tolist(), count.tolist()):
        if n >= shingle:
            sets.append(np.unique(hashed[low:low + n - shingle + 1]))
        elif n:
            with np.errstate(over="ignore"):
                whole = np.uint64(n)
                for w in words[low:low + n]:
                    whole = mix(whole * np.uint64(31) + w)
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def sketches(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` filled coordinates for every non-empty set."""
    count = np.diff(offsets)
    out = np.full((len(count), size), np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(len(count)), count)
    for i in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        place = (hashed >> np.uint64(32)) % np.uint64(size) if i < size else np.uint64(i - size)
        # The round stands in the top bits, so an earlier round always wins.
        value = np.uint64(i << 48) | (mix(hashed) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), row * size + np.asarray(place, np.int64), value)
        unfilled = (out == np.iinfo(np.uint64).max).any(1)[row]
        elements, row = elements[unfilled], row[unfilled]
    return out


def sketch_texts(df: DataFrame, keep: list[str], text: str, shingle: int, bands: int = BANDS,
                 band_rows: int = BAND_ROWS) -> DataFrame:
    """Columns ``keep`` with ``n_shingles``, a 128-bit key of the set and one key per band."""

    def compute():
        def sketch(column: pa.Array) -> list[pa.Array]:
            elements, offsets = shingle_sets(column, shingle)
            count = np.diff(offsets)
            total = np.zeros((2, len(elements) + 1), np.uint64)
            np.cumsum(mix(elements), out=total[0, 1:])
            np.cumsum(mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=total[1, 1:])
            key = (total[:, offsets[1:]] - total[:, offsets[:-1]]).view(np.int64)
            coordinates = sketches(elements, offsets, bands * band_rows).reshape(-1, bands, band_rows)
            band = np.zeros((len(count), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(band_rows):
                band = mix(band * np.uint64(31) + coordinates[:, :, k])
            filled = count > 0
            ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            return [pa.array(count), pa.array(key[0]), pa.array(key[1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(band[filled].reshape(-1).view(np.int64)))]

        return sketch

    fields = [StructField("n_shingles", LongType()), StructField("key_a", LongType()),
              StructField("key_b", LongType()), StructField("bands", ArrayType(LongType()))]
    return with_text_columns(df, text, keep, fields, compute)


def _linked(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets share at least ``percent`` of their union."""
    ship_package(pairs.sparkSession)
    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "id", "left_semi").distinct().checkpoint()
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    def compare(batches):
        for batch in batches:
            # Small blocks, since two texts stand in each row.
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                x, at_x = shingle_sets(part.column(2), shingle)
                y, at_y = shingle_sets(part.column(3), shingle)
                shared = np.array([len(np.intersect1d(x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]], True))
                                   for i in range(part.num_rows)])
                close = 100 * shared >= percent * (np.diff(at_x) + np.diff(at_y) - shared)
                yield part.select([0, 1]).filter(pa.array(close))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.select("a", "b").schema)


def _numbered(column: pa.StructArray) -> np.ndarray:
    """A whole number for every row, the same for equal rows only."""
    number = np.zeros(len(column), np.int64)
    for field in column.flatten():
        coded = field.dictionary_encode()
        number = np.unique(number * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]
    return number


def _linked_in_blocks(members: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the components of buckets, found block against block without writing out pairs."""
    id_type = members.schema["id"].dataType
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    ids = members.groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    texts = docs.join(ids, "id").distinct()
    dealt = (members.withColumn("block", F.pmod(F.hash("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).join(texts, "id")
             .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                     "id", "component", "text", "bands"))

    def compare(group: pa.Table) -> pa.Table:
        band, i, j = (group[c][0].as_py() for c in ("band", "i", "j"))
        elements, at = shingle_sets(group["text"].combine_chunks(), shingle)
        ids, component, size = group["id"].combine_chunks(), _numbered(group["component"].combine_chunks()), np.diff(at)
        left, right = (np.flatnonzero(group["block"].to_numpy() == b) for b in (i, j))
        bands = [set(b) for b in group["bands"].to_pylist()]
        found = []
        for x in left.tolist():
            fit = right[(component[right] != component[x]) & (100 * np.minimum(size[right], size[x])
                                                              >= percent * np.maximum(size[right], size[x]))]
            for y in fit[(fit > x) if i == j else slice(None)].tolist():
                # A pair that meets in several buckets is compared in the first.
                if component[x] == component[y] or min(bands[x] & bands[y]) != band:
                    continue
                shared = len(np.intersect1d(elements[at[x]:at[x + 1]], elements[at[y]:at[y + 1]], True))
                if 100 * shared >= percent * (size[x] + size[y] - shared):
                    found.append((x, y))
                    component[component == component[y]] = component[x]
        return pa.table({name: ids.take(pa.array([pair[k] for pair in found], pa.int64())) for k, name in enumerate(("src", "dst"))})

    ship_package(members.sparkSession)
    return dealt.groupBy("band", "i", "j").applyInArrow(compare, StructType([StructField("src", id_type), StructField("dst", id_type)]))


def _components(members: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set in ``members`` (``band``, ``id``, ``n_shingles``, ``degree``)."""
    spark = members.sparkSession
    nodes = members.select(F.col("id").alias("node")).distinct().checkpoint()
    rooted = members.join(nodes.withColumn("component", F.col("node")), F.col("id") == F.col("node")).select(*members.columns, "component")
    # One candidate pair a member at most: with the central set of its bucket.
    central = (rooted.groupBy("band").agg(F.max(F.struct("degree", "id", "n_shingles")).alias("o"))
               .select("band", F.col("o.id").alias("other"), F.col("o.n_shingles").alias("n")))
    pairs = (rooted.join(central, "band").where("id <> other").where(F.least("n_shingles", "n") * 100 >= F.greatest("n_shingles", "n") * percent)
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    joined = connected_components(spark, nodes, _linked(pairs, docs, shingle, percent).toDF("src", "dst"))

    rooted = members.join(joined, F.col("id") == F.col("node")).select("band", "id", "n_shingles", "component")
    apart = (rooted.groupBy("band").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("band", "size"))
    links = _linked_in_blocks(rooted.join(apart, "band").checkpoint(), docs, shingle, percent)
    return connected_components(spark, nodes, links.union(joined.select("component", "node")))


def _named(doc_id: str, text: str) -> Column:
    """What names a text: an id may stand on several rows with different texts."""
    return F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("digest"))


def _judged(df: DataFrame, doc_id: str, text: str, shingle: int, percent: int) -> DataFrame:
    """``id`` (see ``_named``), ``n_shingles``, ``component`` (the smallest such id) and ``kept`` for every row."""
    checkpoint_root(df.sparkSession)
    docs = df.select(_named(doc_id, text).alias("id"), F.col(f"`{text}`").alias("text"))
    sketched = sketch_texts(docs, ["id"], "text", shingle).checkpoint()
    # One id stands for each distinct set.
    sets = (sketched.where("n_shingles > 0 and id.id is not null").groupBy("key_a", "key_b")
            .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("s")).select("key_a", "key_b", "s.*"))
    buckets = sets.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "band").checkpoint()
    degree = members.groupBy("id").agg(F.sum("n").alias("degree"))
    joined = _components(members.drop("n").join(degree, "id"), docs, shingle, percent)
    of_set = (sets.select("key_a", "key_b", "id").join(joined, F.col("id") == F.col("node"), "left")
              .select("key_a", "key_b", F.coalesce("component", "id").alias("of_set")))
    found = sketched.select("id", "n_shingles", *[F.when(F.col("n_shingles") > 0, F.col(k)).alias(k)
                                                  for k in ("key_a", "key_b")])
    component = F.coalesce("of_set", "id")
    return (found.join(of_set, ["key_a", "key_b"], "left")
            .select("id", "n_shingles", component.alias("component"), (F.col("id.id").isNull() | (F.col("id") == component)).alias("kept")))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts whose sets share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest id reachable over links. A text that is
    null or has no words links with nothing. Rows that repeat an id are judged
    each by its own text. ``kept`` marks the text that stands for its
    component; rows without an id stand for themselves.
    """
    return _judged(df, doc_id, text, shingle, percent).select(
        F.col("id.id").alias(doc_id), "n_shingles", F.col("component.id").alias("component_id"), "kept")


def without_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                            percent: int = 80) -> DataFrame:
    """The rows of ``df``, with one text of each group of near-duplicates and repeated rows given once."""
    removed = _judged(df, doc_id, text, shingle, percent).where(~F.col("kept")).select(F.col("id").alias("__removed")).distinct()
    return df.join(removed, _named(doc_id, text) == F.col("__removed"), "left_anti").dropDuplicates([doc_id, text])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on word pairs, at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle=2)
