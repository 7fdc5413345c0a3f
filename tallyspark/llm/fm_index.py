"""A full-text index of an integer sequence: backward search over a wavelet matrix."""

from __future__ import annotations

import numpy as np

from tallyspark.llm.suffixes import rank_levels, suffix_array

SAMPLE = 8


class FMIndex:
    """Finds all occurrences of symbol phrases; symbol 0 may only end the sequence."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        order = suffix_array(rank_levels(symbols))
        last = symbols[order - 1]
        self.size = len(symbols)
        self.before = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max()) + 2))
        # Per bit of a symbol, highest first: running counts of set bits, and the clear ones.
        self.ranks, self.clear = [], []
        self.bits = max(1, int(symbols.max()).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.ranks.append(np.append(0, np.cumsum(ones)))
            self.clear.append(int((~ones).sum()))
            last = np.concatenate([last[~ones], last[ones]])
        # Every eighth text position keeps its place; the others walk back to one.
        self.sampled = order % SAMPLE == 0
        self.places = order[self.sampled]
        self.sample_rank = np.append(0, np.cumsum(self.sampled))

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` precedes the first ``row`` suffixes."""
        start = np.zeros_like(row)
        for depth in range(self.bits):
            one = (symbol >> (self.bits - 1 - depth) & 1).astype(bool)
            ranks, clear = self.ranks[depth], self.clear[depth]
            row = np.where(one, clear + ranks[row], row - ranks[row])
            start = np.where(one, clear + ranks[start], start - ranks[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of the suffixes that start with each phrase.

        ``phrases`` has one phrase a row, filled up with -1 at the end.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, column]
            live = np.flatnonzero((symbol >= 0) & (low < high))
            symbol = symbol[live]
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            first = self.before[symbol]
            low[live] = first + self.rank(symbol, low[live])
            high[live] = first + self.rank(symbol, high[live])
        return low, high

    def _preceding(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each suffix."""
        symbol = np.zeros_like(row)
        for depth in range(self.bits):
            ranks, clear = self.ranks[depth], self.clear[depth]
            one = ranks[row + 1] > ranks[row]
            symbol = symbol << 1 | one
            row = np.where(one, clear + ranks[row], row - ranks[row])
        return symbol

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each suffix row."""
        row, steps = row.copy(), np.zeros_like(row)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            at = row[walking]
            symbol = self._preceding(at)
            row[walking] = self.before[symbol] + self.rank(symbol, at)
            steps[walking] += 1
        return self.places[self.sample_rank[row]] + steps
