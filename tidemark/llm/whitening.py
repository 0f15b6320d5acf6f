"""Whitened embeddings: their leading principal components, scaled to variance one.

The components are eigenvectors of a covariance matrix. They are found interval
by interval (FEAST): solving with the matrix, shifted to points around an
interval, projects start vectors onto the eigenvectors within it, and
Rayleigh-Ritz extracts these. Counts of the eigenvalues on either side of a
shift place the intervals and verify that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir


class Spectrum:
    """How many eigenvalues of a symmetric matrix lie above a shift.

    The matrix is reduced to a tridiagonal one of the same eigenvalues. By
    Sylvester's law of inertia, as many lie above a shift as pivots are
    positive when the shifted matrix is eliminated.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        for i in range(len(a) - 2):  # Householder reflections
            v = a[i + 1:, i].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            if (size := v @ v) > 0:
                p = a[i + 1:, i + 1:] @ v * (2 / size)
                p -= v * (p @ v / size)
                a[i + 1:, i + 1:] -= np.outer(v, p) + np.outer(p, v)
                a[i + 1, i] = -np.copysign(np.sqrt(a[i + 1:, i] @ a[i + 1:, i]), a[i + 1, i])
        self.diagonal, self.beside = np.diag(a).tolist(), [0.0, *(np.diag(a, -1) ** 2).tolist()]
        self.reach = float(np.abs(matrix).sum(axis=1).max())

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for d, b in zip(self.diagonal, self.beside):
            pivot = d - shift - b / pivot
            if pivot == 0:
                pivot = -1e-300 - 1e-17 * self.reach
            count += pivot > 0
        return count

    def value(self, k: int) -> float:
        """The ``k``-th largest eigenvalue, by bisection."""
        low, high = -1.01 * self.reach, 1.01 * self.reach
        for _ in range(64):
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int, nodes: int = 8) -> np.ndarray:
    """The ``count`` unit eigenvectors with eigenvalues in ``(low, high)``, as columns."""
    centre, radius, size = (low + high) / 2, (high - low) / 2, len(matrix)
    at, weight = np.polynomial.legendre.leggauss(nodes)
    around = radius * np.exp(0.5j * np.pi * (1 + at))
    basis = np.random.default_rng(8).standard_normal((size, min(size, count + 2)))
    best = None
    for _ in range(12):
        projected = sum(w / 2 * (z * np.linalg.solve((centre + z) * np.eye(size) - matrix, basis)).real
                        for z, w in zip(around, weight))
        basis = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        found = np.flatnonzero((values > low) & (values < high))
        rest = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if len(found) == count:
            if best is not None and rest >= best[0] / 2:  # as exact as rounding allows
                break
            best = rest, basis[:, found]
    if best is None:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {len(found)} were extracted")
    return best[1]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    At most ``most``, and none that is zero but for rounding.
    """
    spectrum, size, zero = Spectrum(matrix), len(matrix), 1e-12 * np.trace(matrix)
    apart = 1e-9 * spectrum.reach
    values = []
    # Go on to the first gap behind those wanted: eigenvalues that are almost equal share an interval.
    while len(values) < size and (len(values) <= most or values[-2] - values[-1] <= apart):
        values.append(spectrum.value(len(values) + 1))
    edges = [0, *(i for i in range(1, len(values)) if values[i - 1] - values[i] > apart), len(values)]
    found = []
    for first, end in zip(edges, edges[1:]):
        if first >= most or values[first] <= zero:
            break
        gaps = [values[first - 1] - values[first]] if first else []
        gaps += [values[end - 1] - values[end]] if end < len(values) else []
        margin = min(gaps, default=spectrum.reach) / 2
        low, high = values[end - 1] - margin, values[first] + margin
        found.append(interval_vectors(matrix, low, high, spectrum.above(low) - spectrum.above(high)))
    if not found:
        return np.zeros(0), np.zeros((size, 0))
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:most]
    order = order[values[order] > zero]
    return values[order], basis @ turn[:, order]


@dataclass
class Whitening:
    """What whitens vectors of one length. ``total`` holds the fitted vectors' exact sums per dimension."""
    n: int
    total: list[int]
    covariance: np.ndarray
    values: np.ndarray
    scaled: np.ndarray

    @classmethod
    def of(cls, n: int, total: list[int], covariance: np.ndarray, most: int) -> Whitening:
        values, vectors = leading_components(covariance, most)
        return cls(n, total, covariance, values, vectors / np.sqrt(values))

    @property
    def mean(self) -> np.ndarray:
        return np.array([t / self.n for t in self.total])

    @property
    def identity_error(self) -> float:
        """How far the whitened vectors' covariance is from the identity, at its worst entry."""
        return float(np.abs(self.scaled.T @ self.covariance @ self.scaled - np.eye(len(self.values))).max(initial=0))

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Sum over the dimensions of (n x - total) squared, exactly."""
        largest = max(map(abs, self.total)) + self.n * int(max(x.max(initial=0), -int(x.min(initial=0))))
        if largest ** 2 * len(self.total) >= 2 ** 63:
            x = x.astype(object)
        return ((x * self.n - np.array(self.total, dtype=x.dtype)) ** 2).sum(axis=1).tolist()


def by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """``(length, rows, matrix)`` for the vectors of each length in a batch."""
    lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        some = batch if (lengths == length).all() else batch.take(pa.array(np.flatnonzero(lengths == length)))
        yield int(length), some, some.column(column).flatten().to_numpy().reshape(len(some), -1)


def fit_whitening(vectors: DataFrame, x: str, most: int = 4) -> dict[int, Whitening]:
    """Fit on the distinct integer vectors in ``x``, those of each length by themselves.

    The vectors are read twice, first for their sums, then for products of what
    is left without the mean; only these reach the driver.
    """
    path = new_run_dir(vectors.sparkSession, "whitening")
    vectors.select(F.col(x).alias("x")).distinct().write.parquet(path)
    fitted = vectors.sparkSession.read.parquet(path)
    sums: dict[int, list] = {}
    for r in (fitted.select(F.size("x").alias("length"), F.posexplode("x"))
              .groupBy("length", "pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(19,0)")).alias("total"))
              .orderBy("length", "pos").collect()):
        sums.setdefault(r["length"], []).append((r["n"], int(r["total"])))
    mean = {length: np.array([total / n for n, total in of]) for length, of in sums.items()}

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, rows in by_length(batch, 0):
                centred = rows - mean[length]
                found[length] = found.get(length, 0) + centred.T @ centred
        for length, matrix in found.items():
            place = np.flatnonzero(np.tri(length, dtype=bool).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), length, dtype=np.int32)), pa.array(place),
                                              pa.array(matrix.ravel()[place])], ["length", "place", "product"])

    covariance = {length: np.zeros(length * length) for length in sums}
    for r in (fitted.mapInArrow(products, "length int, place long, product double")
              .groupBy("length", "place").agg(F.sum("product").alias("product")).collect()):
        covariance[r["length"]][r["place"]] = r["product"] / sums[r["length"]][0][0]
    found = {}
    for length, of in sums.items():
        lower = covariance[length].reshape(length, length)
        found[length] = Whitening.of(of[0][0], [total for _, total in of], lower + np.tril(lower, -1).T, most)
    return found


def whiten(vectors: DataFrame, vec_id: str, embedding: str, steps: int = 256, most: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    Vectors are first made integers, floor(``steps`` * c) for each entry c, so that sums are exact; beyond
    the range of a long, its ends are taken. Each distinct vector is fitted once, ``n`` in all.
    ``deviation`` is the vector's squared distance from the mean, times n squared. ``whitened`` is the
    value of one of the ``most`` components with the largest variance, numbered from 1 and scaled to variance
    one; ``explained`` is the component's share of all variance.

    Null and empty vectors and those with null or non-finite entries are left out. Vectors of each length are
    whitened by themselves. A component without variance is left out, so that equal vectors give no rows.
    Repeated rows are whitened each.
    """
    usable = (F.size(embedding) > 0) & F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    x = F.transform(embedding, lambda c: F.floor(c.cast("double") * steps))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(vec_id).alias("vec_id"), x.alias("x"))
    fits = fit_whitening(rows, "x", most)
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, x in by_length(batch, 1):
                fit = fits[length]
                k, number = len(fit.values), np.arange(len(some))
                if k:
                    deviation = pa.array(map(Decimal, fit.deviations(x)), pa.decimal128(38, 0))
                    each, size = pa.array(np.repeat(number, k)), k * len(some)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(some))),
                         pa.array(np.full(size, fit.n)), deviation.take(each), pa.array(((x - fit.mean) @ fit.scaled).ravel()),
                         pa.array(np.tile(fit.values / np.trace(fit.covariance), len(some))), pa.array(np.full(size, fit.identity_error))],
                        ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
