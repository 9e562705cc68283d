"""Vectorised text handling inside Arrow tasks: words, stable word hashes, appended columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from beaconlake.session import ship_package

# Bytes of text handled at once; bounds the memory of the per-byte arrays. A longer text is handled alone.
SLICE_BYTES = 4 << 20
# The characters that separate words, as a regular expression: ASCII white space.
SPACES = "[\\x20\\x09-\\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones((2, 1), np.uint64)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        n = max(n, 2 * _powers.shape[1])
        table = np.empty((2, n), np.uint64)
        for row, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table[row] = np.uint64(base)
            table[row, 0] = 1
            np.multiply.accumulate(table[row], out=table[row])
        _powers = table
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of true bytes; runs never cross rows."""
    breaks = offsets[1:-1][offsets[1:-1] < len(inside)]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks[breaks > 0] - 1] = inside[breaks[breaks > 0] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """64-bit hash of each byte run, the same on every machine."""
    out, a = np.empty(len(start), np.uint64), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(start, start[a] + block)))
        low = start[a]
        part = data[low:end[b - 1]]
        power, inverse = _power_table(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        out[a:b] = (total[end[a:b] - low] - total[start[a:b] - low]) * inverse[start[a:b] - low]
        a = b
    return mix(out)


def slices(batch: pa.RecordBatch, text: int | str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices with about ``limit`` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + limit)))
        yield batch.slice(low, high - low)
        low = high


def with_text_columns(df: DataFrame, text: str, keep: list[str], fields: list[StructField],
                      compute: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                      limit: int = SLICE_BYTES) -> DataFrame:
    """Columns ``keep`` of every row, followed by columns computed from its whole text.

    ``compute()`` runs once per task and returns a function from a text
    column to the arrays of ``fields``. A kept column named like a computed
    one gives way to it.
    """
    ship_package(df.sparkSession)
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    schema = StructType([df.schema[c] for c in keep] + fields)
    # A kept text travels once.
    at = keep.index(text) if text in keep else len(keep)
    sent = df.select(*[F.col(f"`{c}`") for c in keep], *([] if text in keep else [F.col(f"`{text}`")]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in slices(batch, at, limit) if batch.num_rows else ():
                columns = [part.column(i) for i in range(len(keep))] + list(function(part.column(at)))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    return sent.mapInArrow(rows, schema)
