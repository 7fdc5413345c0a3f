"""Whitening of embeddings from an exact scatter matrix.

Entries become whole numbers.  Each task packs every bit of every dimension
over its rows into words; the ones that two such planes share, weighted by the
bits' values, add up to the exact products of two dimensions.  Sums stay whole
numbers until they are centred, so no digit is lost to large means.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.staging import stage

SCALE = 64
OFFSET = 1_000_000
# A component with a smaller part of the variance than this has no direction of its own.
LEAST_VARIANCE = 1e-12
# Rows whose planes are packed together.
PACKED_ROWS = 8192


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors, with the components as columns, their eigenvalues and the trace."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred rows of ``x`` on each component, in units of its deviation."""
        return (x - self.sums.astype(np.float64) / self.n) @ (self.components / np.sqrt(self.variances))


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` with ``x``: ``floor(64 * c) + 1000000`` of each entry.

    Vectors that are null, or hold null or non-finite entries, are left out, and
    so are those of another length than most.
    """
    entry = lambda c: F.floor(c.cast("double") * SCALE) + OFFSET
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = embeddings.filter(F.col(column).isNotNull() & F.forall(column, finite))
    lengths = usable.groupBy(F.size(column).alias("d")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    return usable.filter(F.size(column) == (most["d"] if most else 0)).withColumn("x", F.transform(column, entry))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact products ``x.T @ x`` of whole numbers, as Python integers, by counting shared bits."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    planes, weights, dimensions = [], [], []
    for d in range(x.shape[1]):
        for bit in range(int(shifted[:, d].max()).bit_length()):
            planes.append(np.packbits((shifted[:, d] >> np.uint64(bit)) & np.uint64(1) == 1))
            weights.append(1 << bit)
            dimensions.append(d)
    products = np.zeros((x.shape[1], x.shape[1]), object)
    if planes:
        packed = np.stack(planes)
        words = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        shared = np.stack([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])
        weights = np.array(weights, object)
        weighted = shared.astype(object) * weights * weights[:, None]
        # Add up the planes of each dimension; a dimension without any has one value only.
        present, first = np.unique(dimensions, return_index=True)
        products[np.ix_(present, present)] = np.add.reduceat(np.add.reduceat(weighted, first, axis=0), first, axis=1)
    low, ones = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, ones) + np.outer(ones, low) + len(x) * np.outer(low, low)


def _scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and products of all ``x``, exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            x = _matrix(batch.column(0))
            for start in range(0, len(x), PACKED_ROWS):
                part = x[start:start + PACKED_ROWS]
                n += len(part)
                sums = sums + part.sum(axis=0).astype(object)
                products = products + cross_products(part)
        if n:
            d = len(sums)
            i, j = np.triu_indices(d)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([[-1], np.full(d, -1), i]).astype(np.int32)),
                    pa.array(np.concatenate([[-1], np.arange(d), j]).astype(np.int32)),
                    pa.array([Decimal(v) for v in (n, *sums, *products[i, j])], pa.decimal128(38, 0)),
                ],
                ["i", "j", "total"],
            )

    # One row for each pair of dimensions and task.
    parts = vectors.select("x").mapInArrow(run, "i int, j int, total decimal(38,0)")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow().to_pylist()
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    d = 1 + max(row["j"] for row in found)
    sums, products, n = np.zeros(d, object), np.zeros((d, d), object), 0
    for row in found:
        i, j, total = row["i"], row["j"], int(row["total"])
        if j < 0:
            n = total
        elif i < 0:
            sums[j] = total
        else:
            products[i, j] = products[j, i] = total
    return n, sums, products


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """The leading ``components`` of the distinct vectors ``x``, without those that hold no variance."""
    n, sums, products = _scatter(vectors)
    if not n or not len(sums):
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()], np.float64)
    variances, directions = np.linalg.eigh(covariance)
    trace = float(sum(centred.diagonal()) / (n * n))
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * trace]
    return Whitening(n, sums, directions[:, order], variances[order], trace)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened fit vectors and the identity."""
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            white = model.apply(_matrix(batch.column(0)))
            total, products = total + white.sum(axis=0), products + white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([np.append(total, products).tolist()])], ["sums"])

    if not k:
        return 0.0
    parts = vectors.select("x").mapInArrow(run, "sums array<double>").select(F.posexplode("sums"))
    sums = parts.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    values = np.array([value for _, value in sums]) / model.n
    mean, products = values[:k], values[k:].reshape(k, k)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """The sum of ``(n * x - sums)`` squared of each row; null where a long can't hold it."""
    far = (x.astype(np.float64) * model.n - model.sums.astype(np.float64))
    fits = (far * far).sum(axis=1) < 2.0**62
    exact = np.zeros(len(x), np.int64)
    gaps = x[fits] * np.int64(model.n) - model.sums.astype(np.int64)
    exact[fits] = (gaps * gaps).sum(axis=1)
    return pa.array(exact, mask=~fits)


def whiten_embeddings(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, with the vector's whitened value.

    Needs ``vec_id`` and ``embedding``.  The components come from the distinct
    vectors, so copies don't count twice there, but each copy gets its rows.
    Vectors that ``whole_vectors`` leaves out have no rows; nor has any vector
    where all are equal, as there is no component then.  ``n`` must stay below
    about 10 million million for sums to fit a long.
    """
    whole = whole_vectors(embeddings.select(F.col("vec_id").cast("long"), "embedding")).select("vec_id", "x")
    fitted = stage(whole.select("x").distinct(), "fit-vectors")
    model = fit_whitening(fitted, components)
    error = identity_error(fitted, model)
    explained = model.variances / model.trace if model.trace else model.variances

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x, rows = _matrix(batch.column(1)), np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), model.n, np.int64)),
                    _deviations(x, model).take(pa.array(rows)),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(
        run,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
