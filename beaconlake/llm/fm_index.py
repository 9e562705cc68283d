"""FM-index over sequences of whole numbers: backward search on a wavelet matrix, for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit array packed into words, with a running count before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(-len(packed) % 8 + 8), np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Index of ``text`` for patterns of at most ``depth`` symbols; suffixes are sorted only so far.

    ``text`` must end with a symbol that no pattern holds.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, step = text.astype(np.int64) + 1, 1
        while step < depth:
            ahead = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n]
            rank = np.unique(rank * (n + int(text.max(initial=0)) + 2) + ahead, return_inverse=True)[1] + 1
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(max(1, int(text.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(n - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(len(self.first) - 1)
        self.zero = self._place(every, np.zeros(len(every), np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of ``suffixes`` that begin with each row of ``patterns``, from the last symbol backwards."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes), np.int64)
        for symbol in patterns.T[::-1]:
            start = self.first[symbol] - self.zero[symbol]
            low, high = (start + self._place(symbol, x) for x in (low, high))
        return low, high
