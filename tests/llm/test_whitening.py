"""Whitened embeddings against exact products and a plain eigendecomposition."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tallyspark.llm.whitening import cross_products, whiten_embeddings


def test_shared_bits_give_exact_products():
    draw = np.random.default_rng(1)
    for rows, low, high in ((1, 0, 5), (77, -3, 4), (200, 10**6, 10**6 + 100), (65, -(2**35), 2**35)):
        x = draw.integers(low, high, (rows, 4))
        x[:, 2] = x[0, 2]
        whole = x.astype(object)
        assert (cross_products(x) == whole.T @ whole).all()


def test_whitened_rows(spark):
    # Made-up vectors: copies, and some with nulls, infinities or another length.
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))).tolist()
    vectors = good + good[:1] * 50 + [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0], []]
    rows = [(k if k else None, v, k) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    found = whiten_embeddings(table, components=3).collect()
    assert len(found) == 350 * 3

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors[:350]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.zeros((350, 3))
    for r in found:
        got[r.vec_id or 0, r.component - 1] = r.whitened
        row = x[r.vec_id or 0].tolist()
        assert r.n == n and r.deviation == sum((n * a - int(b)) ** 2 for a, b in zip(row, sums, strict=True))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-8
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-6


def test_no_variance_gives_no_components(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25])] * 4, "vec_id long, embedding array<float>")
    assert whiten_embeddings(table).count() == 0
    assert whiten_embeddings(table.limit(0)).count() == 0


def test_sums_beyond_a_double(spark):
    """Large means don't cost digits: the deviation is exact."""
    table = spark.createDataFrame([(k, [float(k), 1e9 + k % 2]) for k in range(100)], "vec_id long, embedding array<double>")
    sums = [sum(64 * k + 10**6 for k in range(100)), sum(64 * (10**9 + k % 2) + 10**6 for k in range(100))]
    for r in whiten_embeddings(table, components=1).collect():
        x = [64 * r.vec_id + 10**6, 64 * (10**9 + r.vec_id % 2) + 10**6]
        assert Fraction(r.deviation) == sum((100 * a - b) ** 2 for a, b in zip(x, sums, strict=True))
