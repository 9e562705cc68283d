"""Language identification of whole texts, including texts that mix languages.

Words are runs of letters. The script of a word's first letter narrows the
candidate languages to those written in it. Each word is scored per language
by hashed byte trigrams and 4-grams; a Viterbi pass over the words of a text,
with a penalty for switching language, labels spans. The prediction is the
language of most words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from beaconlake.llm.texts import LOWER, buffers, held_out, runs, with_text_columns
from beaconlake.session import ship_package, table_path

# Documents per language that the model learns from, drawn by a hash of the text.
SAMPLE_DOCS = 1000
# Hash buckets of n-gram statistics; bounds the model at BUCKETS rows per language.
BUCKETS = 1 << 16
# Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
# First code point of each script's letters; a script reaches to the next entry.
SCRIPT_STARTS = {0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
                 0x0600: "Arabic", 0x0900: "Indic", 0x0E00: "Thai", 0x0E80: "Other", 0x1100: "Hangul",
                 0x1200: "Other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x2E80: "Han",
                 0x3040: "Kana", 0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other"}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
# A language is a candidate in a script that holds at least this share of its words.
SCRIPT_SHARE = 0.01

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _letter_runs(column: pa.Array):
    data, offsets = buffers(column)
    data = LOWER[data]
    return (data, offsets, *runs(_IS_LETTER[data], offsets))


def _scripts(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index into SCRIPTS of the character that begins at each position."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    b0, b1, b2, b3 = (padded[start + i] for i in range(4))
    point = np.where(b0 < 0xC0, b0, np.where(b0 < 0xE0, (b0 & 31) << 6 | b1 & 63, np.where(
        b0 < 0xF0, (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63,
        (b0 & 7) << 18 | (b1 & 63) << 12 | (b2 & 63) << 6 | b3 & 63)))
    where = np.searchsorted(np.array(list(SCRIPT_STARTS)), point, "right") - 1
    return np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])[where]


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams and 4-grams of all words (edges padded), and where each word's grams begin."""
    length = end - start + 2
    first = np.concatenate([[0], np.cumsum(length)])
    spaced = np.zeros(first[-1] + 1, np.uint32)
    inside = np.ones(first[-1], bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    word_byte = np.zeros(len(data) + 1, np.int8)
    word_byte[start] += 1
    word_byte[end] -= 1
    spaced[:-1][inside] = data[np.cumsum(word_byte[:-1]) > 0]
    three = spaced[:-3] << 16 | spaced[1:-2] << 8 | spaced[2:-1]
    four = three << 8 | spaced[3:]
    salt = np.uint32(2654435761)
    hashed = np.stack([three * salt >> 16, (four ^ four >> 15) * salt >> 16], 1) % np.uint32(BUCKETS)
    return hashed, first[:-1]


def _count_grams(batches, languages: list[str]):
    """Per task: how often each gram bucket (or, past BUCKETS, each script) occurs in each language."""
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)), np.int64)
    for batch in batches:
        data, _, start, end, row = _letter_runs(batch.column(0))
        if not len(start):
            continue
        hashed, first = _grams(data, start, end)
        known = np.array([languages.index(x) for x in batch.column(1).to_pylist()])
        per_word = np.diff(np.append(first, len(hashed)))
        per_word[-1] = max(0, len(hashed) - first[-1])
        at = np.repeat(known[row], per_word)
        for k in (0, 1):
            np.add.at(counts, (at, hashed[:, k]), 1)
        np.add.at(counts, (known[row], BUCKETS + _scripts(data, start)), 1)
    lang, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])],
                                     names=["lang", "bucket", "n"])


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         sample_docs: int = SAMPLE_DOCS) -> dict:
    """Gram log-probabilities and scripts per language, from about ``sample_docs`` labelled texts of each.

    Rows with a null text or language teach nothing. The model is a few
    megabytes at any corpus size.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    found = {r["l"]: r["count"] for r in labelled.groupBy("l").count().collect()}
    languages = sorted(found)
    if not languages:
        return {"languages": [], "weights": np.zeros((BUCKETS, 0), np.float32), "scripts": np.zeros((0, len(SCRIPTS)), bool)}
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / found[k]))])
    drawn = labelled.where(F.pmod(F.xxhash64("t"), F.lit(1 << 20)) < F.element_at(share, F.col("l")) * (1 << 20))
    counted = (drawn.mapInArrow(lambda b: _count_grams(b, languages), "lang long, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[counted["bucket"], counted["lang"]] = counted["n"]
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:].T
    return {"languages": languages, "weights": np.log(grams / grams.sum(0)).astype(np.float32),
            "scripts": scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))}


def word_scores(model: dict, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word per language; languages not written in the word's script are out of the running."""
    hashed, first = _grams(data, start, end)
    each = model["weights"][hashed[:, 0]] + model["weights"][hashed[:, 1]]
    scores = np.add.reduceat(each, np.minimum(first, len(each) - 1), axis=0)
    candidate = model["scripts"].T[_scripts(data, start)]
    candidate[~candidate.any(1)] = True
    return np.where(candidate, scores - scores.max(1, keepdims=True), -1e4).astype(np.float32)


def viterbi(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word; texts begin at ``first``, hold ``count`` words and advance in step."""
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), "left")
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = first[:n] + t, total[:n]
        if t:
            best = now.argmax(1)
            leap = (now.max(1) - penalty)[:, None]
            source[at] = best
            switched[at] = now < leap
            np.maximum(now, leap, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], source[at], state[:n])
    return label


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


SPAN = StructType([StructField("lang", StringType()), StructField("first_word", LongType()),
                   StructField("words", LongType())])


def identify_languages(df: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None,
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred``, ``score`` and ``lang_spans``.

    ``score`` is the share of words in the predicted language; spans list
    language, first word and word count in text order. A text that is null
    or has no letter is ``und`` with score 0 and no spans. Ties go to the
    language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute():
        known = shared.value
        names = np.array([*known["languages"], "und"], object)
        kinds = len(names) - 1

        def label(column: pa.Array) -> list[pa.Array]:
            data, offsets, start, end, row = _letter_runs(column)
            n = len(column)
            votes = np.zeros((n, kinds + 1), np.int64)
            spans = np.zeros(n + 1, np.int64)
            kind = at = length = np.zeros(0, np.int64)
            if len(start) and kinds:
                # A run of non-ASCII bytes may hold no letter (dashes, digits of other scripts).
                plain = np.add.reduceat(np.append(data < 128, False) & np.append(_IS_LETTER[data], False), start) > 0
                doubtful = np.setdiff1d(np.unique(row), row[plain])
                none = [r for r in doubtful.tolist() if not _has_letter(column[r].as_py())]
                fine = ~np.isin(row, none)
                start, end, row = start[fine], end[fine], row[fine]
            if len(start) and kinds:
                count = np.bincount(row, minlength=n)
                first = np.cumsum(count) - count
                path = viterbi(word_scores(known, data, start, end), first, count, penalty)
                np.add.at(votes, (row, path), 1)
                new = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (row[1:] != row[:-1])))
                kind, length = path[new], np.diff(np.append(new, len(path)))
                at = new - first[row[new]]
                spans[1:] = np.cumsum(np.bincount(row[new], minlength=n))
            words = votes.sum(1)
            best = np.where(words > 0, votes.argmax(1), kinds)
            share = votes.max(1) / np.maximum(1, words)
            items = pa.StructArray.from_arrays([pa.array(names[kind], pa.string()), pa.array(at, pa.int64()),
                                                pa.array(length, pa.int64())], names=["lang", "first_word", "words"])
            return [pa.array(names[best], pa.string()), pa.array(share, pa.float64()),
                    pa.ListArray.from_arrays(pa.array(spans, pa.int32()), items)]

        return label

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("lang_spans", ArrayType(SPAN))]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)


def language_identification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_language_model(docs.where(~held_out()))
    labelled = identify_languages(docs, model, keep=["doc_id"])
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                           F.size("lang_spans").alias("n_spans"))
