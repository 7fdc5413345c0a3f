"""Toxic passages by maximum-scoring segments of word log-odds.

Each word has the log-odds of toxic against clean documents, with the corpus as
a Dirichlet prior, reduced to what its sampling error leaves.  One scan over a
text finds all its maximal segments, those that no extension and no part can
beat.  Long texts reach high scores by chance; the extreme-value distribution
of clean documents' best segments tells how far a segment is beyond that, and a
logistic curve turns the evidence of all segments into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_sample
from tallyspark.llm.words import PUNCTUATION, split_words, text_slices
from tallyspark.sources.staging import stage

PRIOR_WORDS = 50_000.0
DRIFT = 1.0
ERRORS = 1.0


class ToxicityModel(NamedTuple):
    """Hashes in order of words with a score of their own, the scores, extreme-value scale and the logistic curve."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    curve: tuple[float, float]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often the word of each hash occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words, n = np.unique(split_words(texts, PUNCTUATION).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(toxic: np.ndarray, clean: np.ndarray, share: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log-odds with a Dirichlet prior, drawn to zero by their sampling error, less the drift.

    ``share`` is each word's part of the whole corpus, ``totals`` are all words
    of toxic and of clean documents.
    """
    prior = PRIOR_WORDS * share
    odds, spread = 0.0, 0.0
    for counts, total, sign in ((toxic, totals[0], 1), (clean, totals[1], -1)):
        seen = counts + prior
        odds = odds + sign * np.log(seen / (total + PRIOR_WORDS - seen))
        spread = spread + 1 / seen
    sure = np.sign(odds) * np.maximum(np.abs(odds) - ERRORS * np.sqrt(spread), 0)
    return (np.clip(sure, -2, 6) - DRIFT).astype(np.float32)


def scores_of(hashes: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The score of each word; those that tell nothing only drift."""
    if not len(model.words):
        return np.full(len(hashes), -DRIFT, np.float32)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    return np.where(model.words[at] == hashes, model.scores[at], np.float32(-DRIFT))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)``, in one scan.

    Only positive scores are visited; running sums stand for those between.
    """
    sums = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, end, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


def _evidence(segments: list[tuple[int, int, float]], n_words: int, decay: float) -> float:
    """How far the segments together exceed the best that chance gives ``n_words``."""
    if not segments:
        return -np.log1p(n_words)
    scores = decay * np.array([s for _, _, s in segments])
    return float(np.logaddexp.reduce(scores) - np.log1p(n_words))


def _probability(evidence: np.ndarray, model: ToxicityModel) -> np.ndarray:
    slope, offset = model.curve
    return 1 / (1 + np.exp(-np.clip(slope * evidence + offset, -50, 50)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each text by itself, for filters that need no join."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        evidence = []
        for texts in text_slices(column):
            words = split_words(texts, PUNCTUATION)
            scores = scores_of(words.hashes, model)
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                evidence.append(_evidence(maximal_segments(scores[a:b]), b - a, model.decay))
        return pa.array(_probability(np.array(evidence, np.float64), model))

    return score(text)


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``n_words``, ``evidence``, ``score`` and the significant ``passages``.

    Needs ``doc_id`` and ``text``; returns ``doc_id`` and the new columns.
    ``passages`` are word ranges whose own score is beyond chance for the text's
    length.  Null and empty texts have no passage and the lowest evidence.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, PUNCTUATION)
                scores = scores_of(words.hashes, model)
                evidence, passages = [], []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    segments = maximal_segments(scores[a:b])
                    evidence.append(_evidence(segments, b - a, model.decay))
                    passages.append([
                        {"start": s, "end": e, "score": x}
                        for s, e, x in segments if model.decay * x > np.log1p(b - a)
                    ])
                evidence = np.array(evidence, np.float64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(words.bounds)),
                        pa.array(evidence),
                        pa.array(_probability(evidence, model)),
                        pa.array(passages, kind),
                    ],
                    ["doc_id", "n_words", "evidence", "score", "passages"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, evidence double, score double, "
        "passages array<struct<start:long,end:long,score:double>>",
    )


def chance_decay(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The rate at which chance segments of higher scores get rarer.

    It solves ``sum(frequency * exp(rate * score)) = 1``; words that drift down
    on average have exactly one such rate above zero.
    """
    share, low, high = frequency / max(1, frequency.sum()), 0.0, 8.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return max(low, 1e-3)


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the best logistic curve through labelled values."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(curvature, design.T @ (y - p) - 1e-3 * weights)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 50_000) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents and the word counts of all.

    Without labels of both kinds every score is 0.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    toxic, clean = (word_counts(sample.filter(f"label = {k}")).withColumnRenamed("n", f"n_{k}") for k in (1, 0))
    corpus = stage(word_counts(docs), "word_counts")
    total = corpus.agg(F.sum(F.col("n") + 0.5)).first()[0]
    seen = stage(toxic.join(clean, "word", "full").join(corpus, "word").fillna(0), "sample_words")
    totals = tuple(seen.agg(F.sum("n_1"), F.sum("n_0")).first())
    if not all(totals):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), 1.0, (0.0, -50.0))

    @F.pandas_udf("float")
    def score(toxic: pd.Series, clean: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(word_scores(toxic.to_numpy(), clean.to_numpy(), (n.to_numpy() + 0.5) / total, totals))

    # Most words of the sample tell nothing and only drift; they needn't be known one by one.
    scored = seen.select("word", "n_0", score("n_1", "n_0", "n").alias("score")).filter(F.col("score") != -DRIFT)
    telling = scored.toArrow()
    words = telling["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    scores, clean = telling["score"].to_numpy()[order], telling["n_0"].to_numpy()[order]
    decay = chance_decay(np.append(scores, -DRIFT), np.append(clean, totals[1] - clean.sum()))
    model = ToxicityModel(words[order], scores, decay, (1.0, 0.0))
    scored = toxic_passages(sample, model).select("doc_id", "evidence")
    known = sample.select("doc_id", "label").join(scored, "doc_id").select("evidence", "label").toArrow()
    return model._replace(curve=logistic_curve(known["evidence"].to_numpy(), known["label"].to_numpy()))
