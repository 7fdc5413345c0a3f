"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and each bin has a learned
addend.  Shallow trees are boosted in turn on one feature after another, then
on the pairs whose joint bins explain most of what is left; adding a tree to
the lookup table of its feature keeps the model readable and its scores cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_sample
from tallyspark.llm.words import WHITE_SPACE, Texts, delimiters, split_words, text_slices

FEATURES = (
    "log_words", "word_length", "long_words", "short_words", "symbols", "digits", "capitals",
    "stops", "commas", "non_ascii", "same_next", "same_in_two", "distinct_words", "lone_signs",
    "line_words", "repeated_lines",
)
BINS = 32
PAIR_BINS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=+~^_\\/@"))
_DIGITS, _CAPITALS = delimiters((0x30, 0x39)), delimiters((0x41, 0x5A))
_STOPS, _COMMAS = np.isin(np.arange(256), list(b".!?")), np.isin(np.arange(256), list(b",;:"))
_SIGNS = delimiters((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def text_features(texts: Texts) -> np.ndarray:
    """One row of features per text; all are 0 for a text without words."""
    words = split_words(texts, WHITE_SPACE)
    n = np.diff(words.bounds)
    some, size = np.maximum(n, 1), np.maximum(np.diff(texts.bounds), 1)
    text = np.repeat(np.arange(len(texts)), n)
    per_word = lambda x: np.bincount(text, x, len(texts)) / some
    byte = lambda table: np.diff(np.append(0, np.cumsum(table[texts.data]))[texts.bounds]) / size
    length = words.ends - words.starts
    same = lambda k: np.append((words.hashes[k:] == words.hashes[:-k]) & (text[k:] == text[:-k]), np.zeros(min(k, len(text)), bool))[: len(text)]
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
    lines = split_words(texts, np.arange(256) == 10)
    n_lines = np.diff(lines.bounds)
    line_text = np.repeat(np.arange(len(texts)), n_lines)
    line_order = np.lexsort((lines.hashes, line_text))
    again = np.zeros(len(line_text), bool)
    again[1:] = (np.diff(line_text[line_order]) == 0) & (lines.hashes[line_order][1:] == lines.hashes[line_order][:-1])
    signs = _SIGNS[texts.data[words.starts]] & (length == 1) if len(text) else np.zeros(0)
    return np.stack([
        np.log1p(n), per_word(length), per_word(length > 12), per_word(length < 4), byte(_SYMBOLS),
        byte(_DIGITS), byte(_CAPITALS), byte(_STOPS), byte(_COMMAS), byte(np.arange(256) > 127),
        per_word(same(1)), per_word(same(2)), np.bincount(text[order], new, len(texts)) / some,
        per_word(signs), n / np.maximum(n_lines, 1),
        np.bincount(line_text[line_order], again, len(texts)) / np.maximum(n_lines, 1),
    ], 1)


class QualityModel(NamedTuple):
    """Bin edges, one table of addends per feature, and tables for pairs of features."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]
    intercept: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        bins = self.bins(features)
        total = self.intercept + self.tables[np.arange(len(self.edges)), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            total = total + table[coarse[:, a], coarse[:, b]]
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what the cut gains."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1.0
    gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 2.0) - g[-1] ** 2 / w[-1]
    return int(np.argmax(gain)) + 1, float(gain.max())


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Addends of a tree with up to four leaves over a feature's bins."""
    middle, _ = _best_cut(gradient, weight)
    cuts = [0, middle, len(gradient)]
    for low, high in ((0, middle), (middle, len(gradient))):
        if high - low > 1:
            cuts.append(low + _best_cut(gradient[low:high], weight[low:high])[0])
    cuts = sorted(cuts)
    starts = np.array(cuts[:-1])
    leaves = np.add.reduceat(gradient, starts) / (np.add.reduceat(weight, starts) + 1.0)
    return np.repeat(leaves, np.diff(cuts))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Addends of one cut along each of two features, and their gain."""
    a, _ = _best_cut(gradient.sum(1), weight.sum(1))
    b, _ = _best_cut(gradient.sum(0), weight.sum(0))
    addends, gain = np.zeros_like(gradient), 0.0
    for rows in (slice(0, a), slice(a, None)):
        for columns in (slice(0, b), slice(b, None)):
            g, w = gradient[rows, columns].sum(), weight[rows, columns].sum() + 1.0
            addends[rows, columns] = g / w
            gain += g * g / w
    return addends, gain


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> QualityModel:
    """Boost the tables of all features in turn, then those of the best pairs."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, quantiles) for x in features.T]
    k = len(edges)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = QualityModel(edges, np.zeros((k, BINS)), [], float(np.log(share / (1 - share))))
    bins, total = model.bins(features), np.full(len(labels), model.intercept)
    for _ in range(rounds):
        for f in range(k):
            p = _logistic(total)
            step = rate * _tree(np.bincount(bins[:, f], labels - p, BINS), np.bincount(bins[:, f], p * (1 - p), BINS))
            model.tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS

    def sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        p, cell = _logistic(total), coarse[:, a] * PAIR_BINS + coarse[:, b]
        return tuple(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, -1) for x in (labels - p, p * (1 - p)))

    gains = sorted(((_pair_tree(*sums(a, b))[1], a, b) for a in range(k) for b in range(a)), reverse=True)
    for _, a, b in gains[:pairs]:
        model.pairs.append((a, b, np.zeros((PAIR_BINS, PAIR_BINS))))
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            step = rate * _pair_tree(*sums(a, b))[0]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def _feature_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values = pa.array(list(text_features(texts)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), values], ["label", "features"])

    return docs.select("label", "text").mapInArrow(run, "label int, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 40_000) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, whose features the driver gets.

    Without labels the model gives every document the same score.
    """
    known = _feature_rows(labelled_sample(docs, labels, "quality", rows)).toPandas()
    if not len(known):
        return fit_additive_model(np.zeros((1, len(FEATURES))), np.ones(1), rounds=0, pairs=0)
    return fit_additive_model(np.stack(known["features"].to_list()), known["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of each document; null texts are scored as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                scores = model.score(text_features(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
