"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words that labelled toxic texts use far more than others. They form
a trie; a Levenshtein automaton for a word of a text walks it and finds terms
within one edit. A term inside quotation marks or after a reporting verb
counts as quoted. A logistic model weighs exact, misspelled and quoted
evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from beaconlake.llm.texts import held_out, with_text_columns
from beaconlake.session import table_path

# Labelled texts that the model learns from at most, drawn by hash, and terms it keeps at most.
SAMPLE_DOCS, MAX_TERMS = 20_000, 2_000
# Toxic texts in which a term must occur, and least log-odds of a term.
MIN_TEXTS, MIN_ODDS = 3, 2.5
# Terms shorter than this must match exactly.
FUZZY_LENGTH = 5
# Words that a quotation mark without a partner covers; a reporting verb covers half as many.
CONTEXT_WORDS = 8
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit",
             "appelé", "dijo", "escribió", "llamó"}
REMEMBERED_WORDS = 1_000_000
# Up to this length a word's neighbours are looked up before the trie is walked; their number times length grows with its square.
SHORT_WORD = 40

_WORD = re.compile(r"\w+")
# A quotation of any length within a paragraph; one that does not end there is taken to end after CONTEXT_WORDS.
_MARK = "[\"“”„«»]"
_PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")
_UNCLOSED = re.compile(rf"(?:\W*\w+){{0,{CONTEXT_WORDS}}}")
_NEVER = (math.inf, math.inf)


def build_trie(terms: dict[str, float]) -> dict:
    """Nested dictionaries by character; the key '' holds a term's weight."""
    root: dict = {}
    for term, weight in terms.items():
        node = root
        for c in term:
            node = node.setdefault(c, {})
        node[""] = weight
    return root


def within_one_edit(word: str, trie: dict) -> float:
    """Highest weight of a term at most one edit away from ``word``; 0 without one.

    The automaton's states are two bit sets: the positions of the word that
    are reached without and with one edit.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(word):
        places[c] = places.get(c, 0) | 1 << i
    end, best, stack = 1 << len(word), 0.0, [(trie, 1, 2)]
    while stack:
        node, clean, edited = stack.pop()
        for c, child in node.items():
            if c == "":
                if (clean | edited) & end:
                    best = max(best, child)
                continue
            here = places.get(c, 0)
            now = (clean & here) << 1
            # Match, another character, a missing one, one too many.
            after = (edited & here) << 1 | clean << 1 | clean | now << 1
            if now | after:
                stack.append((child, now, after))
    return best


def shortened(word: str) -> Iterator[str]:
    """The word, and the word without each of its characters. Words within one edit have one of these in common."""
    yield word
    for i in range(len(word)):
        yield word[:i] + word[i + 1:]


class _Weights(dict):
    """Weight of each word met: positive for a term, negative for a misspelled one, 0 for others."""

    def __init__(self, terms: dict[str, float]):
        super().__init__(terms)
        self.terms = terms
        fuzzy = {t: w for t, w in terms.items() if len(t) >= FUZZY_LENGTH}
        self.trie = build_trie(fuzzy)
        self.near = {s for t in fuzzy if len(t) <= SHORT_WORD + 1 for s in shortened(t)}
        # One edit leaves the first or the second half of a term as it is.
        self.heads = {t[:len(t) // 2] for t in fuzzy}
        self.tails = {t[len(t) // 2:] for t in fuzzy}
        self.head_sizes, self.tail_sizes = (sorted({len(x) for x in s}) for s in (self.heads, self.tails))

    def _may_match(self, word: str) -> bool:
        if len(word) <= SHORT_WORD:
            return len(word) >= FUZZY_LENGTH - 1 and not self.near.isdisjoint(shortened(word))
        return any(word[:k] in self.heads for k in self.head_sizes) or any(word[-k:] in self.tails for k in self.tail_sizes)

    def __missing__(self, word: str) -> float:
        weight = -within_one_edit(word, self.trie) if self._may_match(word) else 0.0
        self[word] = weight
        return weight


def _quotations(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each quotation, in order."""
    low = 0
    while low < len(text):
        gap = _PARAGRAPH_END.search(text, low)
        high = gap.start() if gap else len(text)
        marks = [m.start() for m in re.finditer(_MARK, text[low:high])]
        yield from ((low + a, low + b) for a, b in zip(marks[::2], marks[1::2]))
        if len(marks) % 2:
            yield low + marks[-1], _UNCLOSED.match(text, low + marks[-1], high).end()
        low = gap.end() if gap else high


def evidence(text: str, weights: _Weights) -> tuple[float, float, float, int]:
    """Sums of exact, misspelled and quoted weights, and the number of words."""
    text = text.lower()
    words = _WORD.findall(text)
    found = list(map(weights.__getitem__, words))
    sums, reported = [0.0, 0.0, 0.0], -CONTEXT_WORDS - 1
    if not any(found):
        return 0.0, 0.0, 0.0, len(words)
    if REPORTING.isdisjoint(words) and not re.search(_MARK, text):
        for weight in filter(None, found):
            sums[weight < 0] += abs(weight)
        return (*sums, len(words))
    quotations = _quotations(text)
    opened, closed = next(quotations, _NEVER)
    for at, (place, token, weight) in enumerate(zip(_WORD.finditer(text), words, found)):
        if token in REPORTING:
            reported = at
        if weight:
            while place.start() > closed:
                opened, closed = next(quotations, _NEVER)
            quoted = place.start() > opened or at - reported <= CONTEXT_WORDS // 2
            sums[2 if quoted else int(weight < 0)] += abs(weight)
    return (*sums, len(words))


def _features(found: np.ndarray) -> np.ndarray:
    """Model inputs: each sum on a log scale, and the evidence per word."""
    sums, words = found[:, :3], np.maximum(1, found[:, 3:])
    return np.hstack([np.log1p(sums), sums[:, :2] / np.sqrt(words), np.ones((len(found), 1))])


def _with_evidence(df: DataFrame, text: str, keep: list[str], terms: dict[str, float],
                   coefficients: list[float] | None) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((terms, coefficients))

    def compute():
        known, model = shared.value
        weights = _Weights(known)

        def columns(column: pa.Array) -> list[pa.Array]:
            if len(weights) > REMEMBERED_WORDS:
                weights.clear()
                weights.update(known)
            found = np.array([evidence(t or "", weights) for t in column.to_pylist()], float)
            if model is None:
                return [pa.array(found[:, k]) for k in range(3)] + [pa.array(found[:, 3].astype(np.int64))]
            return [pa.array(1 / (1 + np.exp(-np.clip(_features(found) @ np.array(model), -30, 30))))]

        return columns

    sums = [StructField(n, DoubleType()) for n in ("exact", "misspelled", "quoted")] + [StructField("words", LongType())]
    return with_text_columns(df, text, keep, sums if coefficients is None else [StructField("score", DoubleType())], compute)


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms and log-odds from rows of ``text`` and ``toxic``; the strongest MAX_TERMS."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return {}
    words = labelled.select("toxic", F.explode_outer(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("w"))
    odds = F.log((F.col("bad") + 0.5) / (totals[1] + 1)) - F.log((F.col("good") + 0.5) / (totals[0] + 1))
    rows = (words.where("length(w) >= 3").groupBy("w").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
            .where(F.col("bad") >= MIN_TEXTS).withColumn("odds", odds).where(F.col("odds") >= MIN_ODDS)
            .orderBy((F.col("odds") * F.log1p("bad")).desc(), "w").limit(MAX_TERMS).collect())
    return {r["w"]: r["odds"] for r in rows}


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], list[float]]:
    """Lexicon and logistic coefficients from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``)."""
    drawn = (labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCS))
    labelled = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").where("text is not null")
    # Each half is judged with terms of the other, so rare words of single texts gain no trust; the final terms use both.
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    found = pd.concat([_with_evidence(labelled.where(half == 1 - k), "text", ["toxic"], learn_terms(labelled.where(half == k)),
                                      None).toPandas() for k in (0, 1)])
    terms = learn_terms(labelled)
    x, y = _features(found[["exact", "misspelled", "quoted", "words"]].to_numpy(float)), found["toxic"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
        beta += step
    return terms, beta.tolist()


def score_toxicity(df: DataFrame, model: tuple[dict[str, float], list[float]], text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every row with ``score`` from 0 to 1; a null or empty text has the score of no evidence."""
    return _with_evidence(df, text, df.columns if keep is None else keep, *model)


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return score_toxicity(docs, train_toxicity(docs, labels), keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
