"""Suffix arrays of integer sequences by prefix doubling, in numpy."""

from __future__ import annotations

import numpy as np


def rank_levels(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols.

    Suffixes equal so far share the rank of the first of them.  The last level
    ranks whole suffixes, all distinct; only those still tied are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(symbols[order], symbols[order])
    levels, size = [rank], 1
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        after = np.where(tied + size < n, rank[np.minimum(tied + size, n - 1)] + 1, 0)
        keys = rank[tied] * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        place, group = np.arange(len(tied)), rank[tied]
        first_key = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), place, 0))
        first_rank = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), place, 0))
        rank = rank.copy()
        rank[tied] = group + first_key - first_rank
        levels.append(rank)
        size *= 2
        tied = tied[np.bincount(first_key, minlength=len(tied))[first_key] > 1]
    return levels


def suffix_array(levels: list[np.ndarray]) -> np.ndarray:
    """Start of each suffix, in sorted order."""
    order = np.empty(len(levels[-1]), np.int64)
    order[levels[-1]] = np.arange(len(order))
    return order


def common_prefixes(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``left`` and ``right`` share, pair by pair."""
    n, shared = len(levels[0]), np.zeros(len(left), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = (a < n) & (b < n)
        same = inside & (levels[depth][np.minimum(a, n - 1)] == levels[depth][np.minimum(b, n - 1)])
        shared[same] += 1 << depth
    return shared
