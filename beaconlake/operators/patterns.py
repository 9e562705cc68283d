"""Event patterns as finite automata, without putting any one key in one task.

An automaton is a table ``steps[symbol][state]`` of next states. State 0 is
idle; FINISHED ends a match and returns to idle. What a stretch of rows does
can be worked out for every state it might be entered in, and two
neighbouring stretches combine into one. So rows are range-partitioned on
the full order (key first), every partition reports what it does as a whole
(one row per partition), and with its entry state known each partition then
labels its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconlake.session import checkpoint_root, ship_package

FINISHED = -1


def run_automaton(symbols: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State and finished matches after each row, one column for each state before the first row.

    ``starts`` marks rows that begin a new key: they start idle, with no match
    finished. Ranges of rows are combined in doubling lengths.
    """
    states = steps[symbols]
    finished = (states == FINISHED).astype(np.int64)
    states = np.maximum(states, 0)
    states[starts], finished[starts] = states[starts, :1], finished[starts, :1]
    settled, length = starts.copy(), 1
    while length < len(symbols) and not settled[length:].all():
        open_rows = np.flatnonzero(~settled[length:])
        rows, before = open_rows + length, states[open_rows]
        total = finished[open_rows] + np.take_along_axis(finished[rows], before, 1)
        states[rows], finished[rows] = np.take_along_axis(states[rows], before, 1), total
        settled[rows] = settled[open_rows]
        length *= 2
    return states, finished


def _key_starts(keys: pa.Array, previous: str | None) -> np.ndarray:
    """Rows whose key differs from that of the row before; ``previous`` is the key before the first row."""
    changed = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[keys[0].as_py() != previous], changed]).astype(bool)


def _summarise(steps: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a partition does as a whole: its end state and matches for each entry state."""
    def partition(batches):
        states, finished = np.arange(steps.shape[1]), np.zeros(steps.shape[1], np.int64)
        part = first = last = None
        one_key = True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["_key"]
            if part is None:
                part, first = batch["_part"][0].as_py(), keys[0].as_py()
                last = first
            starts = _key_starts(keys, last)
            after, count = run_automaton(batch["_symbol"].to_numpy(), starts, steps)
            finished = count[-1, states] + (0 if starts.any() else finished)
            states = after[-1, states]
            one_key, last = one_key and not starts.any(), keys[-1].as_py()
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "one_key": one_key,
                                               "states": states.tolist(), "finished": finished.tolist()}])
    return partition


def _label(steps: np.ndarray, entries: dict[int, tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``match`` and ``finishes`` to every row, given each partition's entry key, state and matches."""
    def partition(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                last, state, count = entries[batch["_part"][0].as_py()]
            keys, symbols = batch["_key"], batch["_symbol"].to_numpy()
            starts = _key_starts(keys, last)
            after, finished = (x[:, state] for x in run_automaton(symbols, starts, steps))
            finished = finished + np.where(np.logical_or.accumulate(starts), 0, count)
            before = np.where(starts, 0, np.concatenate([[state], after[:-1]]))
            ends = steps[symbols, before] == FINISHED
            match = pa.array(finished - ends + 1, mask=~(ends | (after > 0)))
            names = [n for n in batch.schema.names if n not in ("_key", "_symbol", "_part")]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), match, pa.array(ends)], [*names, "match", "finishes"])
            last, state, count = keys[-1].as_py(), int(after[-1]), int(finished[-1])
    return partition


def match_pattern(df: DataFrame, key: str, order: Sequence[str], symbol: str, steps: Sequence[Sequence[int]],
                  partitions: int | None = None) -> DataFrame:
    """All rows of ``df`` with a text ``key``, labelled with the matches of an automaton.

    Rows of a key are read by ``order`` (ascending); ``symbol`` (an int column) picks the row of ``steps``.
    Adds ``match`` (1, 2, ... within the key; NULL while idle; the last match of a key may be unfinished) and
    ``finishes`` (true on the row that ends a match). ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    table = np.array(steps, np.int64)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.where(F.col(key).isNotNull())
    by = [F.col(key), *[F.col(c) for c in order]]
    # Stored once, so that both passes see the same partitions, also after an executor is lost.
    ranged = (rows.repartitionByRange(partitions, *by).sortWithinPartitions(*by)
              .select("*", F.col(key).alias("_key"), F.col(symbol).cast("long").alias("_symbol"),
                      F.spark_partition_id().alias("_part")).checkpoint(eager=True))
    parts = ranged.select("_key", "_symbol", "_part").mapInArrow(
        _summarise(table), "part long, first string, last string, one_key boolean, states array<long>, finished array<long>")
    entries, last, state, count = {}, None, 0, 0
    # One row per partition, whatever the size of the table.
    for p in sorted(parts.collect(), key=lambda r: r["part"]):
        if p["first"] != last:
            state, count = 0, 0
        entries[p["part"]] = (p["first"], state, count)
        state, count = p["states"][state], p["finished"][state] + (count if p["one_key"] else 0)
        last = p["last"]
    schema = T.StructType([*df.schema.fields, T.StructField("match", T.LongType()), T.StructField("finishes", T.BooleanType())])
    return ranged.mapInArrow(_label(table, entries), schema)
