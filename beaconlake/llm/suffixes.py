"""Suffix sorting by external induction, with common-prefix lengths.

A suffix that begins a rising stretch after a falling one is a seed. Seeds are
named by the symbols up to the next seed; if names repeat, the sequence of
names is sorted in the same way, recursively. The order of the seeds then
induces that of all others: a suffix stands in the queue of its first symbol
in the order in which its successors leave theirs. Since entries arrive in
order, a queue of queues, taken by first symbol, is a priority queue. Queues
carry suffixes with the length of the prefix that each shares with the one
before it; beyond a limit of memory they continue on disk.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

# Entries (16 bytes each) that queues hold in memory, and names that are sorted there without further recursion.
QUEUED, NAMED = 1 << 20, 1 << 22


class Queues:
    """First-in, first-out queues of (suffix, common prefix), one for each symbol, partly on disk."""

    def __init__(self, symbols: int, limit: int):
        self.parts = [[] for _ in range(symbols)]
        self.limit, self.held, self.file = limit, 0, None

    def put(self, symbol: int, entries: np.ndarray) -> None:
        self.parts[symbol].append(entries)
        self.held += entries.shape[1]
        if self.held > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for parts in self.parts:
                for k, part in enumerate(parts):
                    if isinstance(part, np.ndarray):
                        parts[k] = (self.file.tell(), part.shape[1])
                        self.file.write(np.ascontiguousarray(part, np.int64))
            self.held = 0

    def take(self, symbol: int) -> Iterator[np.ndarray]:
        """Entries of one symbol, also those that arrive meanwhile, joined to batches of about the limit."""
        parts = self.parts[symbol]
        while parts:
            batch, size = [], 0
            while parts and size < self.limit:
                part = parts.pop(0)
                if isinstance(part, np.ndarray):
                    self.held -= part.shape[1]
                else:
                    self.file.seek(part[0])
                    part = np.frombuffer(self.file.read(16 * part[1]), np.int64).reshape(2, -1)
                batch.append(part)
                size += part.shape[1]
            yield np.concatenate(batch, axis=1)


class Induction:
    """Passes entries on to the queues of the suffixes that begin one symbol earlier."""

    def __init__(self, text: np.ndarray, rising: np.ndarray, wanted: bool, depth: int, limit: int):
        self.text, self.rising, self.wanted, self.depth = text, rising, wanted, depth
        symbols = int(text.max()) + 1
        self.queues = Queues(symbols, limit)
        # Shortest common prefix since the last entry for each symbol; the first entry of a queue shares nothing.
        self.low = np.full(symbols, -1, np.int64)

    def read(self, suffix: np.ndarray, common: np.ndarray) -> None:
        before = suffix - 1
        valid = np.flatnonzero((suffix > 0) & (self.rising[before] == self.wanted))
        symbol = self.text[before[valid]].astype(np.int64)
        order = np.argsort(symbol, kind="stable")
        valid, symbol = valid[order], symbol[order]
        ends = np.append(np.flatnonzero(symbol[1:] != symbol[:-1]) + 1, len(symbol)) if len(symbol) else symbol
        padded, low, shortest = np.append(common, self.depth), self.low.copy(), common.min()
        np.minimum(self.low, shortest, out=self.low)
        begin = 0
        for end in ends.tolist():
            at, s = valid[begin:end], int(symbol[begin])
            between = np.minimum.reduceat(padded, np.append(0, at + 1))
            between[0] = min(between[0], low[s])
            self.low[s] = between[-1]
            self.queues.put(s, np.stack([before[at], np.minimum(between[:-1] + 1, self.depth)]))
            begin = end


def _doubled(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` names, in memory."""
    rank, step = names.astype(np.int64), 1
    while step < depth and rank.max() + 1 < len(rank):
        ahead = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def _named(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the stretches from each seed to the next, equal for equal stretches."""
    last = np.append(seeds[1:], seeds[-1])
    bits = (2 * int(text.max()) + 1).bit_length()
    width = 62 // bits
    rank, tied, read = np.zeros(len(seeds), np.int64), np.arange(len(seeds)), 0
    while len(tied) and read < depth:
        packed = np.zeros(len(tied), np.int64)
        for k in range(read, read + width):
            at = np.minimum(seeds[tied] + k, len(text) - 1)
            packed = packed << bits | np.where(seeds[tied] + k <= last[tied], 2 * text[at].astype(np.int64) + rising[at], 0)
        order = np.lexsort((packed, rank[tied]))
        tied, packed = tied[order], packed[order]
        old = np.append(True, rank[tied][1:] != rank[tied][:-1])
        new = old | np.append(True, packed[1:] != packed[:-1])
        place = np.arange(len(tied))
        rank[tied] += np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
        read += width
        alone = new & np.append(new[1:], True)
        tied = tied[~alone & (seeds[tied] + read <= last[tied])]
    return np.unique(rank, return_inverse=True)[1]


def _common(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix, ``depth`` at most, that each of ``order`` shares with the one before."""
    common, going, width = np.zeros(len(order), np.int64), np.arange(1, len(order)), 8
    while len(going):
        at = common[going, None] + np.arange(width)
        left, right = (np.minimum(x[:, None] + at, len(text) - 1) for x in (order[going - 1], order[going]))
        differ = text[left] != text[right]
        ended = differ.any(1)
        common[going] += np.where(ended, differ.argmax(1), width)
        going = going[~ended & (common[going] < depth)]
    return np.minimum(common, depth)


def sorted_suffixes(text: np.ndarray, depth: int, queued: int = QUEUED, named: int = NAMED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes but the last in falling order by their first ``depth`` symbols, in batches.

    Each comes with the length of the prefix, ``depth`` at most, that it
    shares with the one given before it. ``text`` holds whole numbers and ends
    with its only 0.
    """
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    size = np.diff(np.append(begin, len(text)))
    up = np.append(text[begin][1:] > text[begin][:-1], True)
    rising = np.repeat(up, size)
    alike = np.repeat(begin + size, size) - np.arange(len(text))
    seeds = begin[up & np.append(False, ~up[:-1])]
    if not len(seeds):
        return
    names = _named(text, rising, seeds, depth)
    if names.max() + 1 == len(names):
        order = np.argsort(names)
    elif len(names) <= named:
        order = _doubled(names, depth // 2 + 1)
    else:
        batches = [suffix for suffix, _ in sorted_suffixes(names, depth // 2 + 1, queued, named)]
        order = np.concatenate([*batches, [len(names) - 1]])[::-1]
    seeds = seeds[order]
    common = _common(text, seeds, depth)
    first = np.searchsorted(text[seeds], np.arange(int(text.max()) + 2))

    falling = Queues(int(text.max()) + 1, queued)
    upward = Induction(text, rising, False, depth, queued)
    for symbol in range(len(first) - 1):
        last = None
        for suffix, shared in upward.queues.take(symbol):
            upward.read(suffix, shared)
            falling.put(symbol, np.stack([suffix, shared]))
            last = suffix[-1]
        own = slice(first[symbol], first[symbol + 1])
        if own.start < own.stop:
            shared = common[own].copy()
            # A falling and a rising suffix share only the repeated first symbol.
            shared[0] = 0 if last is None else min(alike[last], alike[seeds[own.start]], depth)
            upward.read(seeds[own], shared)

    downward = Induction(text, rising, True, depth, queued)
    for symbol in range(len(first) - 2, 0, -1):
        last = None
        for suffix, shared in downward.queues.take(symbol):
            downward.read(suffix, shared)
            yield suffix, shared
            last = suffix[-1]
        parts = list(falling.take(symbol))
        for suffix, shared in reversed(parts):
            with_next = 0 if last is None else min(alike[last], alike[suffix[-1]], depth) if rising[last] else carried
            carried, last = shared[0], suffix[0]
            suffix, shared = suffix[::-1], np.append(with_next, shared[:0:-1])
            downward.read(suffix, shared)
            yield suffix, shared


def repeated_windows(texts: list[bytes], window: int, queued: int = QUEUED, named: int = NAMED) -> list[np.ndarray]:
    """For each text, which of its ``window``-byte strings also start elsewhere in these texts."""
    size = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 2
    begin = np.cumsum(size + 1) - size - 1
    joined[begin + size] = 1
    found, last = np.zeros(len(joined) + 1, bool), len(joined)
    for suffix, shared in sorted_suffixes(np.append(joined, np.int16(0)), window, queued, named):
        same = shared >= window
        found[suffix[same]] = True
        found[np.append(last, suffix[:-1])[same]] = True
        last = suffix[-1]
    return [found[b:b + max(0, n - window + 1)] for b, n in zip(begin.tolist(), size.tolist())]
