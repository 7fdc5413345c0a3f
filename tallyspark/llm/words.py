"""Texts of an Arrow batch as flat numpy arrays: words, word hashes and shingles.

Spark hands its tasks Arrow batches, whose string column is one run of UTF-8
bytes.  The functions here work on such runs directly, a bounded number of
bytes at a time, so that memory does not depend on the batch size and no
Python object is made for a word.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


class Texts(NamedTuple):
    """Consecutive rows of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of several texts; text i owns ``[bounds[i], bounds[i + 1])``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def delimiters(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes that separate words, from inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# ASCII white space: space and the control characters from tab to return.
WHITE_SPACE = delimiters((0x20, 0x20), (0x09, 0x0D))
# Everything in ASCII but digits and letters (letters are lower-cased first).
PUNCTUATION = delimiters((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``max_bytes``; one row is never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


_NEAR = 12


@lru_cache(maxsize=2)
def _near_powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full((1 << _NEAR) - 1, np.uint64(base))))


def _powers(base: np.uint64, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``far`` and ``near``: power k below ``count`` is ``far[k >> 12] * near[k & 4095]``.

    Two short tables, so that no worker keeps one as long as its longest text.
    """
    near = _near_powers(int(base))
    far = np.full((count >> _NEAR) + 1, np.uint64(pow(int(base), 1 << _NEAR, 1 << 64)))
    far[0] = 1
    return np.multiply.accumulate(far), near


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``, whatever its place."""
    far, near = _powers(_BASE, len(data))
    values = (far[:, None] * near).ravel()[: len(data)]
    values *= _BYTE_VALUES[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    far, near = _powers(_BASE_INVERSE, len(data) + 1)
    back = far[starts >> _NEAR] * near[starts & (1 << _NEAR) - 1]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def split_words(texts: Texts, separators: np.ndarray, lower: bool = True) -> Words:
    """The words of each text, with hashes of their (lower-cased) bytes."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(
        span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, texts.bounds)
    )


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, whole texts or not."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted.

    A text of fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    shingles = shingle_hashes(words.hashes, size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        else:
            yield shingle_hashes(words.hashes[first:last], max(1, last - first))[: last - first]
