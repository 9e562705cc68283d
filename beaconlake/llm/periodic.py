"""Periodic runs: stretches of a text that repeat the same words at a fixed distance.

A run of period q shows as a diagonal: every word from the (q+1)th on equals
the word q places before. The diagonals are followed online and sparsely. Word
groups are read in order, and each earlier occurrence of a group lengthens the
match of its lag; a lag that the next group does not lengthen has ended, and
its diagonal is emitted if it can be long enough.

A run of period q holds at least two periods, so a lag q needs a match of at
least q words. Large lags therefore go by large groups, read once a group
length: a level costs at most two occurrences a word, however repetitive the
text is, and all levels together n log n.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from beaconlake.llm.texts import IS_SPACE, buffers, hash_runs, mix, runs, with_text_columns

LEAST_WORDS = 12
RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def _occurrences(group: np.ndarray, alive: np.ndarray, size: int, low: int, high: int):
    """Every ``size``-th word with the lags (``low`` to ``high``) of its group's earlier occurrences, and all positions of repeated groups."""
    order = np.argsort(group[alive], kind="stable")
    name, at = group[alive][order], alive[order]
    same = name[1:] == name[:-1]
    repeated = np.append(False, same) | np.append(same, False)
    at, first = at[repeated], np.append(True, ~same)[repeated]
    # Keys order the positions by group, then place; groups lie len(group) apart.
    base = np.cumsum(first) * len(group)
    key = base + at
    read = np.flatnonzero(at % size == 0)
    begin = np.searchsorted(key, np.maximum(key[read] - high, base[read]))
    count = np.maximum(np.searchsorted(key, key[read] - low, "right") - begin, 0)
    ends = np.cumsum(count)
    earlier = np.repeat(begin - ends + count, count) + np.arange(count.sum())
    here = np.repeat(at[read], count)
    lag = here - at[earlier]
    order = np.argsort(here, kind="stable")
    return here[order], lag[order], np.sort(at)


def _diagonals(here: np.ndarray, lag: np.ndarray, size: int, least: int) -> np.ndarray:
    """Start, end and lag of each match, from occurrences in reading order."""
    end, length, ended = {}, {}, []

    def emit(d: int) -> None:
        # The ends may still grow by less than a group each.
        if length[d] + 2 * (size - 1) >= max(d, least - d):
            ended.append((end[d] - length[d], end[d], d))

    for i, d in zip(here.tolist(), lag.tolist()):
        if end.get(d) == i:
            length[d] += size
        else:
            if d in end:
                emit(d)
            length[d] = size
        end[d] = i + size
    for d in end:
        emit(d)
    return np.array(ended, np.int64).reshape(-1, 3).T


def find_runs(words: np.ndarray, row: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Start, length and smallest period of every maximal run, by start, then period.

    ``words`` holds word hashes of texts one after another, ``row`` the text
    of each word. A run has at least ``least`` words (five or more) and two periods.
    """
    n = len(words)
    # Words of different texts differ. The factor keeps their hashes apart from those of the text numbers.
    groups, alive, found = [mix(words * np.uint64(31) + mix(row.astype(np.uint64) + np.uint64(1)))], np.arange(n), []
    size, low, high = 2, 1, 6
    longest = int(np.bincount(row).max(initial=0))
    while 2 * low <= longest and len(alive):
        # Groups that reach past the last word equal no other.
        past = mix(np.arange(size // 2, dtype=np.uint64) + np.uint64(size << 40))
        groups.append(mix(groups[-1] * np.uint64(31) + np.append(groups[-1], past)[size // 2:]))
        here, lag, alive = _occurrences(groups[-1], alive, size, low, high)
        start, end, period = _diagonals(here, lag, size, least)
        for k in range(len(groups) - 2, -1, -1):
            step, group = 1 << k, groups[k]
            end = end + step * ((end + step <= n) & (group[np.minimum(end, n - 1)] == group[end - period]))
            back = start - step - period
            start = start - step * ((back >= 0) & (group[np.maximum(start - step, 0)] == group[np.maximum(back, 0)]))
        enough = end - start >= np.maximum(period, least - period)
        found.append(np.stack([start - period, end - start + period, period])[:, enough])
        size, low, high = 2 * size, 4 * size - 1, 8 * size - 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A stretch with several periods is the run of the smallest; the others are its multiples.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_periodic_runs(df: DataFrame, text: str = "text", keep: list[str] | None = None, least: int = LEAST_WORDS) -> DataFrame:
    """Columns ``keep`` of every row with its ``runs`` and the ``collapsed`` text.

    ``runs`` lists (start, length, period) in words from 0. ``collapsed`` keeps
    the first period of every run and all words outside, joined by single
    spaces. A null text, like one without words, has no runs and collapses to
    an empty text. Columns already named ``runs`` or ``collapsed`` are
    replaced; repeated rows are judged each on its own.
    """

    def compute():
        def columns(column: pa.Array) -> list[pa.Array]:
            data, offsets = buffers(column)
            begin, end, row = runs(~IS_SPACE[data], offsets)
            start, length, period = find_runs(hash_runs(data, begin, end), row, least)
            change = np.bincount(start + period, minlength=len(row) + 1) - np.bincount(start + length, minlength=len(row) + 1)
            kept = np.cumsum(change)[:len(row)] == 0
            first = np.searchsorted(row, np.arange(len(column) + 1))
            of_text = row[start]
            raw, bounds, shortened, texts = data.tobytes(), offsets.tolist(), set(of_text.tolist()), []
            for r in range(len(column)):
                words = raw[bounds[r]:bounds[r + 1]].split()
                if r in shortened:
                    words = [w for w, k in zip(words, kept[first[r]:first[r + 1]].tolist()) if k]
                texts.append(b" ".join(words))
            ends = np.searchsorted(of_text, np.arange(len(column) + 1))
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[of_text], length, period)], names=RUN.names)
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), pa.array(texts, pa.binary()).cast(pa.string())]

        return columns

    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. Without runs its four columns are null.
    """
    found = with_periodic_runs(docs.select("doc_id", "text"), keep=["doc_id"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in RUN.names]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.order")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.order") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
