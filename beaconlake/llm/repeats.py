"""Removal of long byte strings that stand more than once in a corpus, by suffix sorting in shards.

A window is a string of fixed length. The byte group in it with the smallest
hash, the leftmost of equal ones, is its anchor, so equal windows have equal
anchors at equal places. Consecutive windows with one anchor form a piece.
Pieces whose anchor stands nowhere else hold no repeats, and equal pieces
repeat each other entirely. Only different pieces with one anchor are cut out
with their text; they meet in a shard, where neighbours in the sorted suffixes
show which windows repeat. Where an anchor has too many different pieces for
one shard, as in a phrase that each document continues in its own way, pieces
are halved, each half with a longer anchor, until they part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.suffixes import repeated_windows
from beaconlake.llm.texts import buffers, hash_runs, slices
from beaconlake.session import ship_package, table_path, work_dir

WINDOW = 200
# Longer anchors are more, but fewer of them are common phrases.
ANCHOR_BYTES = 112
# Text of a shard on average, and different pieces of one anchor at most. Sorting takes some 120 bytes of memory for each of text.
SHARD_BYTES, ANCHOR_PIECES = 1 << 20, 4096
# Text handled at once elsewhere.
SLICE_BYTES = 1 << 20

# What names a text: two hashes, the same for equal texts.
TEXT = ["text_a", "text_b"]
# Windows of a piece, the place of the anchor in the first, and the least and greatest place that the piece may have.
PLACE = ["start", "windows", "shift", "low", "high"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _pieces(data: np.ndarray, offsets: np.ndarray, window: int, group: int) -> tuple[np.ndarray, ...]:
    """Text number, first byte, number of windows, place of the anchor, its hash and a hash of the bytes, by piece."""
    if len(data) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    at = np.arange(len(data) - group + 1)
    hashed = hash_runs(data, at, at + group)
    # The position fills the low bits, so the leftmost of equal groups wins.
    bits = np.uint64(len(data).bit_length())
    least, width, span = hashed >> bits << bits | at.astype(np.uint64), 1, window - group + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    row = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
    whole = np.flatnonzero(offsets[row + 1] - np.arange(len(least)) >= window)
    anchor = (least[whole] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    start, windows = whole[new], np.diff(np.append(new, len(anchor)))
    return row[start], start, windows, anchor[new] - start, hashed[anchor[new]], hash_runs(data, start, start + windows + window - 1)


def _listed(docs: DataFrame, window: int, group: int) -> DataFrame:
    """All pieces of all texts, without their bytes."""

    def pieces(batches):
        seen = {}
        for batch in batches:
            # Of many equal texts two tell all that there is to know.
            names = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            fresh = []
            for name in names:
                seen[name] = seen.get(name, 0) + 1
                fresh.append(seen[name] <= 2)
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            for part in slices(batch, 0, SLICE_BYTES) if batch.num_rows else ():
                row, start, windows, shift, anchor, content = _pieces(*(found := buffers(part.column(0))), window, group)
                columns = [anchor.view(np.int64), content.view(np.int64), start - found[1][row], windows, shift]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *(part.column(i).take(pa.array(row)) for i in (1, 2))],
                                                 names=["anchor", "content", *PLACE[:3], *TEXT])

    return docs.select("text", *TEXT).mapInArrow(
        pieces, "anchor long, content long, start long, windows long, shift long, text_a long, text_b long")


def _span(window: int) -> list[Column]:
    return [*map(F.col, TEXT), F.col("start").alias("begin"), (F.col("start") + F.col("windows") + window - 1).alias("end")]


def _judged(pieces: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Spans of pieces that stand more than once, and one of each different piece whose anchor has several."""
    rest = [c for c in pieces.columns if c not in ("anchor", "content", "known")]
    contents = _stored(pieces.groupBy("anchor", "content").agg(
        ((F.count("*") > 1) | F.max("known")).alias("known"), F.min(F.struct(*rest)).alias("piece")), "contents")
    repeated = contents.where("known").select("anchor", "content")
    several = contents.groupBy("anchor").count().where("count > 1").select("anchor")
    return (pieces.where("not known").join(repeated, ["anchor", "content"]).select(*_span(window)),
            contents.join(several, "anchor").select("anchor", "content", "known", "piece.*"))


def _with_bytes(pieces: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """``pieces`` with their ``bytes``."""
    wanted = pieces.groupBy(*TEXT).agg(F.collect_list(F.struct("anchor", "content", "known", *PLACE)).alias("pieces"))

    def cut(batches):
        seen = set()
        for batch in batches:
            for a, b, text, listed in zip(*(batch.column(i) for i in range(4))):
                if (name := (a.as_py(), b.as_py())) in seen:
                    continue
                seen.add(name)
                raw, columns = text.as_py().encode(), listed.values.flatten()
                start, windows = (columns[3 + k].to_pylist() for k in (0, 1))
                found = pa.array([raw[s:s + n + window - 1] for s, n in zip(start, windows)], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array([x] * len(start)) for x in name), found],
                                                 names=["anchor", "content", "known", *PLACE, *TEXT, "bytes"])

    return docs.join(wanted, TEXT).select(*TEXT, "text", "pieces").mapInArrow(
        cut, f"anchor long, content long, known boolean, {', '.join(f'{c} long' for c in PLACE)}, text_a long, text_b long, bytes binary")


def _halved(pieces: DataFrame, window: int) -> DataFrame:
    """Pieces cut in two at a fixed place of the anchor; what all windows of a half share becomes its anchor."""
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    halves = F.explode(F.array(F.struct(F.col("low").alias("l"), middle.alias("h")), F.struct((middle + 1).alias("l"), F.col("high").alias("h"))))
    first, last = F.greatest(F.lit(0), F.col("shift") - F.col("h")), F.least(F.col("windows") - 1, F.col("shift") - F.col("l"))
    cut = pieces.select("*", halves.alias("half")).select("*", "half.*").where("l <= h").select("*", first.alias("i"), last.alias("j")).where("i <= j")
    part = lambda begin, size: F.substring("bytes", (begin + 1).cast("int"), size.cast("int"))
    inner = part(F.col("shift") - F.col("l"), F.col("l") - F.col("h") + window)
    outer = part(F.col("i"), F.col("j") - F.col("i") + window)
    return cut.select(F.xxhash64("anchor", inner).alias("anchor"), F.xxhash64(outer).alias("content"), "known", *TEXT,
                      (F.col("start") + F.col("i")).alias("start"), (F.col("j") - F.col("i") + 1).alias("windows"),
                      (F.col("shift") - F.col("i")).alias("shift"), F.col("l").alias("low"), F.col("h").alias("high"), outer.alias("bytes"))


def _sorted_in_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Spans of the windows of ``pieces`` that stand more than once among those with the same anchor."""
    size = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)).alias("shard")

    def search(group: pa.Table) -> pa.Table:
        found = repeated_windows(group["bytes"].to_pylist(), window)
        row, begin, end = [], [], []
        for r, (known, start, windows) in enumerate(zip(group["known"].to_pylist(), group["start"].to_pylist(), found)):
            if not known and windows.any():
                edge = np.flatnonzero(np.diff(np.concatenate([[0], windows.view(np.int8), [0]])))
                row += [r] * (len(edge) // 2)
                begin += (edge[::2] + start).tolist()
                end += (edge[1::2] + start + window - 1).tolist()
        owner = group.select(TEXT).take(pa.array(row, pa.int64()))
        return pa.table([*owner.columns, pa.array(begin, pa.int64()), pa.array(end, pa.int64())], names=[*TEXT, "begin", "end"])

    return (pieces.select(shard, "known", "start", "bytes", *TEXT).groupBy("shard")
            .applyInArrow(search, "text_a long, text_b long, begin long, end long"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``text_a``, ``text_b``, ``begin`` and ``end`` (bytes) of strings that stand more than once in ``docs`` (``text`` and its names)."""
    group = min(ANCHOR_BYTES, (window + 1) // 2)
    listed = _stored(_listed(docs.where(F.octet_length("text") >= window), window, group), "pieces")
    shared = listed.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = _stored(listed.join(shared, "anchor").select(
        "*", F.lit(0).cast("long").alias("low"), F.lit(window - group).cast("long").alias("high"), F.lit(False).alias("known")), "shared-pieces")
    spans, pieces = _judged(pieces, window)
    pieces = _stored(_with_bytes(pieces, docs, window), "cut-pieces")
    while True:
        crowded = pieces.groupBy("anchor").count().where(F.col("count") > ANCHOR_PIECES).select("anchor")
        spans = spans.union(_sorted_in_shards(pieces.join(crowded, "anchor", "left_anti"), window))
        if crowded.isEmpty():
            return spans
        found, pieces = _judged(_stored(_halved(pieces.join(crowded, "anchor"), window), "halves"), window)
        spans, pieces = spans.union(found), _stored(pieces, "cut-pieces")


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes of every row.

    Texts are read as UTF-8. A byte goes if a string of ``window`` bytes over
    it also starts elsewhere, in the same row or another; so of repeated rows
    none keeps such a string. ``spans`` are the longest removed stretches as
    (begin, end), ends exclusive. What is left may begin or end within a
    character. A null text counts as empty, and rows without an id are
    treated like all others.
    """
    ship_package(df.sparkSession)
    docs = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"),
                     F.xxhash64(F.col(f"`{text}`")).alias("text_a"), F.xxhash64(F.lit(1), F.col(f"`{text}`")).alias("text_b"))
    found = repeated_spans(docs.select("text", *TEXT), window).groupBy(*TEXT).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def keep(batches):
        for part in (part for batch in batches if batch.num_rows for part in slices(batch, 1, SLICE_BYTES)):
            kept, merged, sizes = [], [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2)):
                raw, joined = (text or "").encode(), []
                if spans.is_valid:
                    for begin, end in sorted(zip(*(x.to_pylist() for x in spans.values.flatten()))):
                        if joined and begin <= joined[-1][1]:
                            joined[-1] = joined[-1][0], max(end, joined[-1][1])
                        else:
                            joined.append((begin, end))
                edges = [0, *(e for span in joined for e in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"begin": a, "end": b} for a, b in joined])
                sizes.append(len(raw))
            removed = np.array(sizes, np.int64) - np.array([len(k) for k in kept], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed), pa.array(merged, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "spans", "kept"])

    return (docs.join(found, TEXT, "left").select("id", "text", "spans")
            .mapInArrow(keep, f"id {df.schema[doc_id].dataType.simpleString()}, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary")
            .withColumnRenamed("id", doc_id))


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))
