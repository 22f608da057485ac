"""Whiten vectors: project them on the leading components of their covariance
and scale each projection to variance 1.

The covariance is added up by Spark; only this one matrix comes to the driver,
where spectrum slicing finds its leading eigenvalues. An LDLᵀ factorisation of
the matrix less a shift has as many positive pivots as there are eigenvalues
above the shift, so halving an interval isolates the eigenvalue of each number.
Rayleigh quotient iteration then converges to it cubically, and two more counts
certify that it is the one asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.integer_vectors import matrix
from returnscope.llm.stored import stored

COMPONENTS = 32
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``count`` and ``sums`` of the fitted vectors, and per component, in
    falling order, its eigenvalue, its share of the variance and its unit
    vector (the columns of ``directions``)."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    directions: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exact."""
        highest = int(np.abs(x).max(initial=0)) * self.count + int(np.abs(self.sums).max(initial=0))
        if highest >= 1 << 63:
            x = x.astype(object)
        return x * self.count - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.count).astype(float)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.values)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same
    eigenvalues, by reflections."""
    a = symmetric.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of LDLᵀ."""
    squares = np.concatenate([[0.0], beside * beside]).tolist()
    tiny = EPS * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) ** 2 + 1e-300
    pivot, above = 1.0, 0
    for entry, square in zip(diagonal.tolist(), squares):
        pivot = entry - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(symmetric: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues, falling, and their unit vectors.

    Equal eigenvalues get vectors at right angles. Those below about a billionth
    of the largest are left out, as rounding would show in them."""
    size = len(symmetric)
    diagonal, beside = tridiagonal(symmetric)
    reach = np.abs(symmetric).sum(axis=1).max(initial=0)
    noise = 4 * size * EPS * reach
    number = min(number, count_above(diagonal, beside, 1e4 * noise))
    values, vectors = np.zeros(number), np.zeros((size, number))
    for k in range(number):
        low, high = 0.0, reach * (1 + 1e-12)

        def halve() -> None:
            nonlocal low, high
            middle = (low + high) / 2
            if count_above(diagonal, beside, middle) > k:
                low = middle
            else:
                high = middle

        def alone() -> bool:
            return (count_above(diagonal, beside, low) == k + 1
                    and count_above(diagonal, beside, high) == k)

        while not alone() and high - low > noise:
            halve()
        before = vectors[:, :k]
        while True:
            value, vector = _rayleigh(symmetric, (low + high) / 2, before, noise)
            # The counts on both sides certify the eigenvalue's number.
            if (count_above(diagonal, beside, value - noise) > k
                    >= count_above(diagonal, beside, value + noise)) or high - low <= noise:
                break
            halve()
        values[k], vectors[:, k] = value, vector
    return values, vectors


def _rayleigh(symmetric: np.ndarray, value: float, before: np.ndarray,
              noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value`` on, at right angles to the
    vectors found before."""
    one = np.eye(len(symmetric))
    vector = np.random.default_rng(len(before.T)).normal(size=len(symmetric))
    for step in range(30):
        try:
            vector = np.linalg.solve(symmetric - value * one, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(symmetric - (value + noise) * one, vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= before @ (before.T @ vector)
        vector /= np.linalg.norm(vector)
        # The first steps keep the shift, so that they settle on what is near.
        quotient = float(vector @ symmetric @ vector)
        if np.linalg.norm(symmetric @ vector - quotient * vector) <= noise / 4:
            return quotient, vector
        if step >= 2:
            value = quotient
    return quotient, vector


def _sum_of_products(rows: DataFrame, centre, width: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``centre(x)`` with itself."""
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                own = centre(matrix(batch))
                total += own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["at", "total"])

    out = np.zeros((width, width))
    for at, total in (rows.select("x").mapInArrow(run, "at long, total double")
                      .groupBy("at").agg(F.sum("total")).collect()):
        out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = total
    return out


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of the vectors ``x`` (long, all of one length) in ``rows``.

    With fewer components of any variance than asked for, it has only those:
    none for an empty table, a single vector or equal ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = matrix(batch).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(sums))), pa.array(sums),
                     pa.array(np.full(len(sums), batch.num_rows))], names=["at", "total", "rows"])

    found = (rows.select("x").mapInArrow(run, "at long, total long, rows long").groupBy("at")
             .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).orderBy("at").collect())
    count = found[0]["rows"] if found else 0
    sums = np.array([r["total"] for r in found], np.int64)
    nothing = Whitening(count, sums, np.zeros(0), np.zeros(0), np.zeros((len(sums), 0)))
    if count < 2:
        return nothing
    covariance = _sum_of_products(rows, nothing.centred, len(sums)) / count
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(count, sums, values, values / np.trace(covariance), directions)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the
    identity, 0 without components."""
    width = len(model.values)
    if not width:
        return 0.0
    # The mean of what is whitened is 0, as it was centred before.
    covariance = _sum_of_products(rows, model.apply, width) / model.count
    return float(np.abs(covariance - np.eye(width)).max())


def transform(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` per row: the whitened vector (array of
    double) and the exact sum of squares of ``count * x - sums``. A sum that
    does not fit into a long is an error. Repeated rows are each returned."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch)
            far = model.deviations(x)
            if far.dtype != object and float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= 2.0 ** 62:
                far = far.astype(object)
            white = model.apply(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((far * far).sum(axis=1), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")


def whiten(rows: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """The whitened rows, the model and its ``identity_error``. ``rows`` has
    ``vec_id`` and ``x`` and is stored once."""
    rows = stored(rows.select("vec_id", "x"))
    model = fit(rows, components)
    return transform(rows, model), model, identity_error(rows, model)
