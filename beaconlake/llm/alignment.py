"""Alignment of two tokenizers over a corpus: which tokens stand for the same text, and how often.

Byte offsets where tokens of both end cut a text into groups; every pair of
tokens in a group is linked. How much a link means depends on how many
documents hold it. Documents are aligned in blocks. A block counts its
documents by pair and writes the counts as one compressed run for each radix
partition of the first tokenizer's ids, so a pair moves once a block, not once
a document. A k-way merge of a partition's runs adds the counts up. As all
pairs of one id come in a row, its highest count is known when it ends, and
the totals stream back to the runs that asked, in their order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import os

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.texts import slices
from beaconlake.session import ship_package, table_path, work_dir

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Partitions of pairs: the low bits of the first id. Most frequent ids are small numbers, so neighbours part.
RADIX_BITS = 8
ID_BITS, ROW_BITS = 17, 20

COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """Both tokenizers with the bytes of each token."""

    def __init__(self, rank_lines: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first = lambda texts: [encoding.encode_ordinary(" " + t) for t in texts]
        self.second = lambda texts: pieces.encode(texts, num_threads=1)
        self.bytes_first = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_first[rank] = token
        self.bytes_second = [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self.sizes = [np.array([len(b) for b in x]) for x in (self.bytes_first, self.bytes_second)]
        # Each id as decimal text, with what may follow it.
        self.names = [f"{i}{end}" for i in range(max(map(len, self.sizes))) for end in (",", "|", ";", "")]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and text number of all tokens, by tokenizer; texts that do not decode to themselves have none."""
        filled = [t or "" for t in texts]
        found = [self.first(filled), self.second(filled)]
        for r, text in enumerate(filled):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(raw.__getitem__, ids[r])) != whole
                               for raw, ids in zip((self.bytes_first, self.bytes_second), found)):
                found[0][r] = found[1][r] = []
        return [(np.fromiter(itertools.chain.from_iterable(ids), np.int64), np.repeat(np.arange(len(ids)), [len(x) for x in ids]))
                for ids in found]


def _in_group(group: np.ndarray, ids: np.ndarray, groups: int):
    """Distinct ids of each group with their number, and where each group's ids begin."""
    key, count = np.unique(group << ID_BITS | ids, return_counts=True)
    return key & (1 << ID_BITS) - 1, count, np.searchsorted(key >> ID_BITS, np.arange(groups + 1))


def align(tokenizers: Tokenizers, texts: list[str | None]) -> tuple[dict, np.ndarray, np.ndarray]:
    """Counts and written groups by text, and keys (partition, id pair, text) of all links with their numbers."""
    (a, row_a), (b, row_b) = tokenizers.encode(texts)
    # Both tokenizers cover the same bytes, so running totals are comparable over all texts.
    end_a, end_b = np.cumsum(tokenizers.sizes[0][a]), np.cumsum(tokenizers.sizes[1][b])
    cuts = np.intersect1d(end_a, end_b)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    row = row_a[np.searchsorted(end_a, cuts)]

    left, left_count, left_at = _in_group(group_a, a, len(cuts))
    right, right_count, right_at = _in_group(group_b, b, len(cuts))
    partners = np.repeat(np.diff(right_at), np.diff(left_at))
    ends = np.cumsum(partners)
    other = np.arange(partners.sum()) + np.repeat(np.repeat(right_at[:-1], np.diff(left_at)) - ends + partners, partners)
    links = np.repeat(left_count, partners) * right_count[other]
    first = (left & (1 << RADIX_BITS) - 1) << ID_BITS - RADIX_BITS | left >> RADIX_BITS
    text = np.repeat(np.repeat(row, np.diff(left_at)), partners)
    key = (np.repeat(first, partners) << ID_BITS | right[other]) << ROW_BITS | text
    order = np.argsort(key)
    key, links = key[order], links[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    per_text = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    counts = dict(zip(COLUMNS, (per_text(row_a), per_text(row_b), per_text(row), per_text(text, np.repeat(left_count, partners) * right_count[other]))))

    # Tokens in written order: of each group the first tokenizer's, then the second's.
    written = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.append(group_a[1:] != group_a[:-1], True)[:len(a)], np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
    closing = last_b & np.append(row_b[1:] != row_b[:-1], True)[:len(b)]
    written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a * 4 + last_a
    written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b * 4 + np.where(closing, 3, 2 * last_b)
    bounds = np.append(0, np.cumsum(counts["n_a"] + counts["n_b"])).tolist()
    name = tokenizers.names.__getitem__
    counts["groups"] = ["".join(map(name, written[x:y].tolist())) for x, y in zip(bounds, bounds[1:])]
    return counts, key[new], np.add.reduceat(links, new) if len(new) else links


def _pack(*arrays: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed run."""
    return zstandard.compress(np.stack(arrays).astype(np.int64).tobytes(), 1)


def _unpack(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(columns, -1)


def merge_runs(runs: list[bytes]) -> list[bytes]:
    """For each sorted run of (pair, documents): the pairs' totals over all runs, doubled, plus 1 where it is its first id's highest."""
    totals = [[] for _ in runs]
    entries = [zip(pairs.tolist(), itertools.repeat(k), documents.tolist()) for k, (pairs, documents) in enumerate(_unpack(r, 2) for r in runs)]
    for _, of_id in itertools.groupby(heapq.merge(*entries), lambda e: e[0] >> ID_BITS):
        pairs = []
        for _, of_pair in itertools.groupby(of_id, lambda e: e[0]):
            _, holders, documents = zip(*of_pair)
            pairs.append((sum(documents), holders))
        highest = max(pairs)[0]
        for total, holders in pairs:
            for k in holders:
                totals[k].append(2 * total + (total == highest))
    return [_pack(np.array(t, np.int64)) for t in totals]


def align_tokenizers(df: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """``doc_id`` of every row with counts of tokens, groups and links, ``n_best``, ``count_sum`` and ``groups``.

    The count of a link is the number of rows that hold its id pair.
    ``n_best`` counts the links that no other link of the same first id beats;
    ``count_sum`` adds the counts up. ``groups`` writes the ids of each group
    as ``a1,a2|b1`` and parts groups by ``;``. With ``digest`` it is their
    SHA-256 in hexadecimal. A text that is null or empty, or that one of the
    tokenizers cannot give back exactly, has no tokens: zeros and an empty
    ``groups``. Rows that repeat an id are judged and counted one by one.
    ``folder`` holds both tokenizers' files (default: ``TOKENIZER_DIR``).
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANK_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    shared = spark.sparkContext.broadcast(files)
    id_type = df.schema[doc_id].dataType
    docs = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    parts = 1 << RADIX_BITS

    def blocks(batches):
        tokenizers, number = Tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1) if batch.num_rows else ():
                counts, key, links = align(tokenizers, part.column(1).to_pylist())
                if digest:
                    counts["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in counts["groups"]]
                pair, at = key >> ROW_BITS, key & (1 << ROW_BITS) - 1
                new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
                held = np.diff(np.append(new, len(pair)))
                ends = np.searchsorted(pair[new] >> 2 * ID_BITS - RADIX_BITS, np.arange(parts + 1)).tolist()
                runs = [_pack(pair[new[x:y]], held[x:y]) if x < y else None for x, y in zip(ends, ends[1:])]
                rows = pa.StructArray.from_arrays([part.column(0), *map(pa.array, counts.values())], names=["id", *counts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([_pack(at, links)]),
                     pa.array([_pack(held)]), pa.array([runs], pa.list_(pa.binary()))], names=["block", "rows", "links", "held", "runs"])
                number += 1

    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"block": group["block"], "part": group["part"], "totals": pa.array(merge_runs(group["run"].to_pylist()), pa.binary())})

    def finish(batches):
        for batch in batches:
            for rows, links, held, totals in zip(*(batch.column(i) for i in range(4))):
                rows, (at, number), (held,) = rows.values, _unpack(links.as_py(), 2), _unpack(held.as_py(), 1)
                found = [_unpack(t["totals"], 1)[0] for t in totals.as_py() or ()]
                total = np.repeat(np.concatenate(found) if found else held, held)
                sums = [pa.array(np.bincount(at, number * x, len(rows)).astype(np.int64)) for x in (total & 1, total >> 1)]
                columns = dict(zip(["id", *COLUMNS, "groups"], rows.flatten()))
                groups = columns.pop("groups")
                yield pa.RecordBatch.from_arrays([*columns.values(), *sums, groups], names=[*columns, "n_best", "count_sum", "groups"])

    kind = id_type.simpleString()
    counts = ", ".join(f"{c}: long" for c in COLUMNS)
    path = work_dir(spark, "aligned-blocks")
    docs.mapInArrow(blocks, f"block long, rows array<struct<id: {kind}, {counts}, groups: string>>, links binary, held binary, runs array<binary>").write.parquet(path)
    stored = spark.read.parquet(path)
    runs = stored.select("block", F.posexplode("runs").alias("part", "run")).where("run is not null")
    totals = (runs.groupBy("part").applyInArrow(merge, "block long, part int, totals binary")
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("totals")))
    return (stored.select("block", "rows", "links", "held").join(totals, "block", "left").select("rows", "links", "held", "totals")
            .mapInArrow(finish, f"id {kind}, {counts.replace(':', '')}, n_best long, count_sum long, groups string").withColumnRenamed("id", doc_id))


def alignment_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document, with a digest of the groups."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = align_tokenizers(docs, folder, digest=True)
    return found.select("doc_id", *COLUMNS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
