"""SentencePiece encoding and decoding with a unigram model.

Spaces become the marker U+2581 and one more marker opens a text. A Viterbi
pass picks the segmentation with the highest sum of log scores; the pieces
that end at each character come from a double-array trie. A character
without a piece is encoded as its UTF-8 bytes. No piece holds a marker after
another character, so a text falls apart before each run of markers and every
distinct part is segmented once per task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField

from beaconlake.llm.texts import with_text_columns
from beaconlake.session import table_path

MARKER = "▁"
PIECE_FILE = "piece_bpe_32k.model"
# An unknown character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# Parts of texts that a task remembers, and characters segmented at once; both bound its memory.
REMEMBERED_PARTS, BLOCK_CHARS = 400_000, 400_000


def load_pieces(model_file: str) -> dict:
    """Pieces, log scores and byte pieces of a SentencePiece model file.

    A model trained by merging has ranks in place of log scores; by Zipf's
    law the piece of rank r gets -log(r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    score = np.array([model.get_score(i) for i in ids])
    normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    ranked = normal & (score > -1e8)
    if np.array_equal(score[ranked], np.round(score[ranked])):
        score = np.where(ranked, -np.log1p(-score), np.log(1 / len(score)) * 2)
    return {"pieces": [model.id_to_piece(i) for i in ids], "scores": score.astype(np.float32), "normal": normal,
            "bytes": {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}}


def double_array(words: list[str], values: list[int]) -> dict:
    """Trie of ``words`` as two arrays: the child of s by code c is base[s] + c where check[that] is s."""
    # Frequent characters get small codes, so the children of most states lie close together.
    alphabet = {c: i + 1 for i, (c, _) in enumerate(Counter("".join(words)).most_common())}
    children: list[dict[int, int]] = [{}]
    value = [-1]
    for word, v in zip(words, values):
        node = 0
        for c in word:
            node = children[node].setdefault(alphabet[c], len(children))
            if node == len(children):
                children.append({})
                value.append(-1)
        value[node] = v
    used, base, check, found = bytearray([1]), {}, {}, {}
    queue, free = [(0, 0)], 1
    for node, slot in queue:
        found[slot] = value[node]
        codes = sorted(children[node])
        if not codes:
            continue
        # The search for room goes on where the last one ended.
        at = max(1, free - codes[0])
        while True:
            if len(used) <= at + codes[-1]:
                used.extend(bytes(at + codes[-1] + 1024 - len(used)))
            if not any(used[at + c] for c in codes):
                break
            at += 1
        base[slot] = at
        for c in codes:
            used[at + c] = 1
            check[at + c] = slot
            queue.append((children[node][c], at + c))
        free = max(free, at + codes[0] - 32)
    # Room for every code behind the last state, so that a look-up needs no bound check.
    arrays = [np.full(len(used) + len(alphabet) + 1, fill, np.int32) for fill in (0, -1, -1)]
    for array, entries in zip(arrays, (base, check, found)):
        array[list(entries)] = list(entries.values())
    return {"alphabet": alphabet, "base": arrays[0], "check": arrays[1], "value": arrays[2],
            "longest": max(map(len, words), default=1)}


def build_model(pieces: dict) -> dict:
    """Everything a task needs to encode and decode; its size depends on the vocabulary alone."""
    ids = np.flatnonzero(pieces["normal"]).tolist()
    trie = double_array([pieces["pieces"][i] for i in ids], ids)
    codes = np.zeros(0x110000, np.int32)
    codes[[ord(c) for c in trie["alphabet"]]] = list(trie["alphabet"].values())
    used = np.flatnonzero(codes)
    raw = [p.replace(MARKER, " ").encode() if n else b"" for p, n in zip(pieces["pieces"], pieces["normal"])]
    for byte, i in pieces["bytes"].items():
        raw[i] = bytes([byte])
    scores = pieces["scores"]
    return {**trie, "alphabet": None, "points": used, "codes": codes[used], "scores": scores, "raw": raw,
            "byte_ids": np.array([pieces["bytes"].get(b, -1) for b in range(256)], np.int32),
            "unknown": float(scores[ids].min() - UNKNOWN_PENALTY) if ids else -UNKNOWN_PENALTY,
            "whole_parts": all(MARKER not in pieces["pieces"][i].lstrip(MARKER) for i in ids),
            "newline_alone": all("\n" not in pieces["pieces"][i] or len(pieces["pieces"][i]) == 1 for i in ids)}


def segment(model: dict, codes: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Best segmentation of many parts at once: the piece that ends at each character (-2 none, -1 unknown)."""
    n, longest = len(codes), min(model["longest"], int(length.max()))
    base, check, value, score = model["base"], model["check"], model["value"], model["scores"]
    # Walk the trie from every character at once; gain[j, d] is the score of the piece of d + 1 characters ending at j.
    gain = np.full((n, longest), -np.inf, np.float32)
    piece = np.full((n, longest), -1, np.int32)
    gain[:, 0] = model["unknown"]
    begin = np.arange(n)
    limit = np.repeat(first + length, length)
    node = np.zeros(n, np.int64)
    for d in range(longest):
        inside = begin + d < limit[begin]
        begin, node = begin[inside], node[inside]
        code = codes[begin + d]
        child = base[node] + code
        valid = (code > 0) & (check[child] == node) & (base[node] > 0)
        begin, node = begin[valid], child[valid]
        ends = value[node] >= 0
        at = begin[ends] + d
        piece[at, d] = value[node[ends]]
        gain[at, d] = score[value[node[ends]]]
        if not len(begin):
            break
    order = np.argsort(-length, kind="stable")
    start, size = first[order], length[order]
    active = np.searchsorted(-size, -np.arange(int(size[0])), "left")
    # Before the totals of each part stand cells of -inf and its start; among equal totals the longest last piece wins.
    shift = (order + 1) * longest
    total = np.full(n + longest * (len(order) + 1), -np.inf, np.float32)
    total[start + shift - 1] = 0.0
    taken = np.zeros(n, np.int32)
    back, gain = -np.arange(longest, 0, -1), gain[:, ::-1]
    for t in range(int(size[0])):
        k = active[t]
        at = start[:k] + t
        options = total[(at + shift[:k])[:, None] + back] + gain[at]
        best = options.argmax(1)
        taken[at] = longest - 1 - best
        total[at + shift[:k]] = options[np.arange(k), best]
    # Follow the choices from the ends of the parts.
    chosen = np.full(n, -2, np.int32)
    at, floor = first + length - 1, first
    while len(at):
        chosen[at] = piece[at, taken[at]]
        at = at - taken[at] - 1
        more = at >= floor
        at, floor = at[more], floor[more]
    return chosen


def _encode_parts(model: dict, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all parts in one array, and how many each part has."""
    length = np.array([len(p) for p in parts])
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.minimum(np.searchsorted(model["points"], points), len(model["points"]) - 1)
    codes = np.where(model["points"][at] == points, model["codes"][at], 0)
    first = np.cumsum(length) - length
    chosen = segment(model, codes, first, length)
    ends = np.flatnonzero(chosen > -2)
    tokens = chosen[ends]
    part = np.searchsorted(first, ends, "right") - 1
    unknown = np.flatnonzero(tokens == -1)
    if len(unknown):
        spelled = [model["byte_ids"][list(chr(points[e]).encode("utf-8", "replace"))] for e in ends[unknown]]
        times = np.ones(len(tokens), np.int64)
        times[unknown] = [len(s) for s in spelled]
        spelled_here = np.repeat(tokens == -1, times)
        tokens, part = np.repeat(tokens, times), np.repeat(part, times)
        tokens[spelled_here] = np.concatenate(spelled)
    return tokens, np.bincount(part, minlength=len(parts))


class _Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def encoder(model: dict):
    """A function from texts to their token ids; it remembers the parts that it has met."""
    cuts = re.compile((r"\n| *[^ \n]+| +" if model["newline_alone"] else r" *[^ ]+| +") if model["whole_parts"] else r"(?s).+")
    number = _Numbered()
    tokens, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and the offsets of the texts."""
        nonlocal tokens, counts
        if len(number) > REMEMBERED_PARTS:
            number.clear()
            tokens, counts = tokens[:0], counts[:0]
        split = [cuts.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        size = [len(parts) for parts in split]
        part = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sum(size))
        new, found = [p.replace(" ", MARKER) for p in islice(number, len(counts), None)], [(tokens, counts)]
        reach = np.cumsum([len(p) for p in new])
        low = 0
        while low < len(new):
            high = max(low + 1, int(np.searchsorted(reach, (reach[low - 1] if low else 0) + BLOCK_CHARS)))
            found.append(_encode_parts(model, new[low:high]))
            low = high
        tokens, counts = (np.concatenate(x) for x in zip(*found))
        begin = np.cumsum(counts) - counts
        times = counts[part]
        ends = np.append(0, np.cumsum(times))
        out = tokens[np.repeat(begin[part] - ends[:-1], times) + np.arange(ends[-1])]
        return out, ends[np.append(0, np.cumsum(size)).astype(np.int64)]

    return encode


def decode(model: dict, ids: list[int]) -> str:
    """The text of token ids: markers are spaces, byte pieces join to characters, the opening marker goes."""
    raw = model["raw"]
    text = b"".join([raw[i] for i in ids]).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_texts(df: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every row with ``tokens``, ``n_tokens`` and ``restored``.

    ``restored`` tells whether decoding the tokens gives the text back; only a
    text that itself holds the marker character does not return exactly, since
    the marker decodes as a space. A null or empty text has no tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(build_model(load_pieces(model_file)))

    def compute():
        model = shared.value
        encode = encoder(model)

        def columns(column: pa.Array) -> list[pa.Array]:
            texts = column.to_pylist()
            tokens, ends = encode(texts)
            restored = [decode(model, tokens[a:b].tolist()) == (t or "") for a, b, t in zip(ends, ends[1:], texts)]
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32())),
                    pa.array(np.diff(ends)), pa.array(restored)]

        return columns

    fields = [StructField("tokens", ArrayType(IntegerType())), StructField("n_tokens", LongType()),
              StructField("restored", BooleanType())]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)


def decode_tokens(df: DataFrame, model_file: str, tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every row with ``text`` decoded from its token ids; null tokens give null."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    shared = df.sparkSession.sparkContext.broadcast(build_model(load_pieces(model_file)))

    @F.pandas_udf(StringType())
    def decoded(ids):
        return ids.map(lambda i: None if i is None else decode(shared.value, list(i)))

    keep = [c for c in (df.columns if keep is None else keep) if c != "text"]
    return df.select(*[F.col(f"`{c}`") for c in keep], decoded(F.col(f"`{tokens}`")).alias("text"))


def piece_file() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def sentencepiece_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_texts(docs, model_file or piece_file(), keep=["doc_id"])
