"""Removal of passages that an earlier document already has, by FM-indexes.

A window is a run of consecutive words. In each window the word group with
the smallest hash is its anchor, so equal windows have equal anchors.
Windows whose anchor occurs in one document only are unique. The others are
cut out with their words, equal stretches are collapsed, and all stretches of
an anchor meet in one shard. The shard's FM-index finds every window by
backward search, and with it the first document that holds it. An anchor with
too many different stretches for one index is cut into single windows, which
are compared as a whole wherever they land.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from beaconlake.llm.fm_index import FMIndex
from beaconlake.llm.texts import IS_SPACE, buffers, hash_runs, mix, runs, slices, with_text_columns
from beaconlake.session import ship_package, table_path, work_dir

WINDOW = 13
# Words of an anchor. Longer anchors are more, but fewer of them are common phrases.
ANCHOR_WORDS = 5
# Bits of an anchor that are kept. Different anchors may agree in them: their stretches then meet, and differ.
ANCHOR_BITS = np.uint64((1 << 40) - 1)
# Stretches per index on average, and stretches of one anchor at most.
SHARD_STRETCHES = 20_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What names a text: an id may stand on several rows with different texts.
TEXT_KEY = ["id", "digest"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again; columnar and compressed, unlike a checkpoint."""
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    # The table takes the place of the shuffle files that led to it.
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes of a column; start, end and text of each word in them; and the words' hashes."""
    data, offsets = buffers(column)
    start, end, row = runs(~IS_SPACE[data], offsets)
    return data, start, end, row, hash_runs(data, start, end)


def _anchored(words: np.ndarray, row: np.ndarray, texts: int, window: int):
    """The first word of each text, and start, anchor and text of every window."""
    count = np.bincount(row, minlength=texts)
    first = np.cumsum(count) - count
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return first, none, none.astype(np.uint64), none
    size = min(ANCHOR_WORDS, (window + 1) // 2)
    group = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        group = mix(group * np.uint64(31) + words[k:len(words) - size + 1 + k])
    anchor = group[:len(words) - window + 1].copy()
    for k in range(1, window - size + 1):
        np.minimum(anchor, group[k:k + len(anchor)], out=anchor)
    at = np.flatnonzero(row[:len(anchor)] == row[window - 1:])
    return first, at, anchor[at] & ANCHOR_BITS, row[at]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``digest``, a 128-bit key of the text's words, their number, and the distinct anchors of every text."""

    def compute():
        def columns(column: pa.Array) -> list[pa.Array]:
            _, _, _, row, words = _hashed_words(column)
            first, _, anchor, row = _anchored(words, row, len(column), window)
            count = np.diff(np.append(first, len(words)))
            place = (np.arange(len(words)) - np.repeat(first, count)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            keys = []
            for salt in (0, 0x5555555555555555):
                total = np.append(np.uint64(0), np.cumsum(mix(words + place ^ np.uint64(salt))))
                keys.append(pa.array((total[first + count] - total[first]).view(np.int64)))
            ends = np.searchsorted(row, np.arange(len(column) + 1)).tolist()
            distinct = [np.unique(anchor[x:y]) for x, y in zip(ends, ends[1:])]
            ends = np.append(0, np.cumsum([len(x) for x in distinct]))
            flat = np.concatenate(distinct) if distinct else anchor
            return [*keys, pa.array(count), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))]

        return columns

    fields = [StructField(n, LongType()) for n in ("key_a", "key_b", "n_words")] + [StructField("anchors", ArrayType(LongType()))]
    return with_text_columns(docs, "text", TEXT_KEY, fields, compute)


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one shared anchor: ``id``, ``digest``, ``start``, ``anchor``, a ``key`` of the words and the ``words``.

    The words stand at the first of a task's equal stretches only; the others hold null.
    """

    def cut(batches):
        sent = set()
        for batch in batches:
            for part in slices(batch, 2) if batch.num_rows else ():
                data, begin, end, row, words = _hashed_words(part.column(2))
                first, at, anchor, row = _anchored(words, row, part.num_rows, window)
                listed = part.column(3)
                shared = np.zeros(len(at), bool)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                for r in np.unique(row).tolist():
                    own = slice(ends[r], ends[r + 1])
                    shared[own] = np.isin(anchor[own].view(np.int64), listed[r].values.to_numpy())
                at, anchor, row = at[shared], anchor[shared], row[shared]
                if not len(at):
                    continue
                new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])))
                size = np.diff(np.append(new, len(at))) + window - 1
                ends = np.append(0, np.cumsum(size))
                flat = words[np.repeat(at[new] - ends[:-1], size) + np.arange(ends[-1])]
                total = np.append(np.uint64(0), np.cumsum(mix(flat + (np.arange(ends[-1]) - np.repeat(ends[:-1], size)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
                key = (total[ends[1:]] - total[ends[:-1]]).view(np.int64)
                fresh = np.zeros(len(key), bool)
                for k, i in zip(*(x.tolist() for x in np.unique(key, return_index=True))):
                    if k not in sent:
                        sent.add(k)
                        fresh[i] = True
                low, high, data = begin[at[new]].tolist(), end[at[new] + size - 1].tolist(), data.tobytes()
                words_once = pa.array([data[x:y] if f else None for x, y, f in zip(low, high, fresh.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(pa.array(row[new])) for i in range(2)), pa.array(at[new] - first[row[new]]), pa.array(anchor[new].view(np.int64)),
                     pa.array(key), words_once],
                    names=[*TEXT_KEY, "start", "anchor", "key", "words"])

    return docs.select(*TEXT_KEY, "text", "shared").mapInArrow(cut, "id long, digest long, start long, anchor long, key long, words binary")


def first_holders(words: list[np.ndarray], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of every stretch, the smallest of ``ids`` whose stretch holds it."""
    size = np.array([len(w) for w in words])
    # 0 parts the stretches; no window holds it.
    text = np.zeros(int((size + 1).sum()), np.int64)
    begin = np.cumsum(size + 1) - size - 1
    inside = np.ones(len(text), bool)
    inside[begin + size] = False
    text[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
    index = FMIndex(text, window)
    counts = size - window + 1
    ends = np.append(0, np.cumsum(counts))
    at = np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])
    holder = np.repeat(ids, size + 1)[index.suffixes]
    low = np.concatenate([index.search(text[at[k:k + 100_000, None] + np.arange(window)])[0] for k in range(0, len(at), 100_000)])
    # Intervals of equal length patterns are disjoint. Suffixes between two of them start no window.
    starts, which = np.unique(low, return_inverse=True)
    is_window = np.zeros(len(text), bool)
    is_window[at] = True
    holder = np.where(is_window[index.suffixes], holder, np.iinfo(np.int64).max)
    return np.split(np.minimum.reduceat(holder, starts)[which], ends[1:-1])


def _first_of_single_windows(stretches: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``key`` and ``holders`` of ``stretches`` (``anchor``, ``key``, ``id``, ``words``), dealt out by whole windows."""

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 3) if batch.num_rows else ():
                _, _, _, row, words = _hashed_words(part.column(3))
                _, at, _, row = _anchored(words, row, part.num_rows, window)
                total = np.zeros(len(at), np.uint64)
                for k in range(window):
                    total += mix(words[at + k] + np.uint64(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                hashes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(total.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(3)), hashes], names=["anchor", "key", "id", "windows"])

    single = (stretches.select("anchor", "key", "id", "words").mapInArrow(cut, "anchor long, key long, id long, windows array<long>")
              .select("anchor", "key", "id", F.posexplode("windows").alias("place", "hash")))
    holders = single.groupBy("anchor", "hash").agg(F.min("id").alias("holder"))
    return (single.join(holders, ["anchor", "hash"]).groupBy("anchor", "key")
            .agg(F.sort_array(F.collect_list(F.struct("place", "holder")))["holder"].alias("holders")))


def _find_first(stretches: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``key`` and, per window, the first document, for every distinct stretch."""

    def search(firsts: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        group = firsts.merge(texts.drop_duplicates(["anchor", "key"]), on=["anchor", "key"])
        # The only stretch of an anchor has no windows in common with others.
        several = group.duplicated("anchor", keep=False)
        alone, group = group[~several], group[several]
        sizes = [len(w.split()) - window + 1 for w in alone["words"]]
        found = [np.full(n, i) for n, i in zip(sizes, alone["id"].to_numpy())]
        if len(group):
            _, _, _, row, words = _hashed_words(pa.array(group["words"].tolist(), pa.binary()))
            parts = np.split(words, np.searchsorted(row, np.arange(1, len(group))))
            found += first_holders(parts, group["id"].to_numpy(), window)
        return pd.concat([alone, group])[["anchor", "key"]].assign(holders=found)

    # Aliases tell these columns from the same ones of the ids that they meet.
    texts = stretches.where("words is not null").select(*[F.col(c).alias(c) for c in ("anchor", "key", "words")])
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, texts.count() // SHARD_STRETCHES))).alias("shard")
    # Few by their definition: one in SHARD_STRETCHES at most.
    crowded = F.broadcast(texts.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor"))
    # Ids are reduced before they move, and words move once.
    firsts = stretches.groupBy("anchor", "key").agg(F.min("id").alias("id"))
    indexed = (firsts.join(crowded, "anchor", "left_anti").select(shard, "anchor", "key", "id").groupBy("shard")
               .cogroup(texts.join(crowded, "anchor", "left_anti").select(shard, "anchor", "key", "words").groupBy("shard"))
               .applyInPandas(search, "anchor long, key long, holders array<long>"))
    single = texts.join(crowded, "anchor", "left_semi").dropDuplicates(["anchor", "key"]).join(firsts, ["anchor", "key"])
    return indexed.union(_first_of_single_windows(single, window))


def remove_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept_text`` of every row.

    A word goes if a window over it also starts in a document with a smaller
    id. Kept words are joined by single spaces. A null text has no words and
    gives an empty one; rows without an id lose nothing. Rows that repeat an id
    are judged each by its own text and take nothing from each other. Ids are
    whole numbers.
    """
    ship_package(df.sparkSession)
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"),
                     F.xxhash64(F.col(f"`{text}`")).alias("digest"))
    listed = _stored(_anchors(docs.where("id is not null"), window), "anchors")
    # A copy of an earlier text loses all its windows without a search, so only the first of equal texts goes on.
    originals = listed.where(F.col("n_words") >= window).groupBy("key_a", "key_b").agg(F.min("id").alias("original"))
    traced = listed.select(*TEXT_KEY, "key_a", "key_b").join(originals, ["key_a", "key_b"])
    copies = traced.where("original < id").select(*TEXT_KEY).distinct().withColumn("copy", F.lit(True))
    # Texts go by a short name here, since each has many anchors. Two of one name get each other's shared anchors too, which
    # adds stretches to search and changes no result.
    anchors = listed.join(copies, TEXT_KEY, "left_anti").select(F.hash(*TEXT_KEY).alias("name"), F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    searched = anchors.join(shared, "anchor").groupBy("name").agg(F.collect_set("anchor").alias("shared"))
    named = docs.where("id is not null").withColumn("name", F.hash(*TEXT_KEY))
    stretches = _stored(_stretches(named.join(searched, "name"), window), "stretches")
    found = stretches.select(*TEXT_KEY, "start", "anchor", "key").join(_find_first(stretches, window), ["anchor", "key"])
    # Only windows that an earlier document holds matter.
    gone = (found.select(*TEXT_KEY, F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("id"), F.col("start") + i)), lambda x: x.isNotNull()).alias("at"))
            .where(F.size("at") > 0).groupBy(*TEXT_KEY).agg(F.flatten(F.collect_list("at")).alias("windows")))

    def keep(frames):
        for frame in frames:
            out = []
            for content, windows, copy in zip(frame["text"], frame["windows"], frame["copy"]):
                words = content.encode().split() if content else []
                kept = [] if copy and len(words) >= window else words
                if kept and windows is not None and len(windows):
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(windows)
                    at = at[at + window <= len(words)]
                    covered[at] += 1
                    covered[at + window] -= 1
                    kept = [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.concat([frame[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])], axis=1)

    marks = gone.join(copies, TEXT_KEY, "full")
    return (docs.join(marks, TEXT_KEY, "left").select("id", "text", "windows", F.coalesce("copy", F.lit(False)).alias("copy"))
            .mapInPandas(keep, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", doc_id))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
