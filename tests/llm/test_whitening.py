"""Whitened vectors against a dense eigensolver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import whitening


def symmetric(values: list[float], seed: int) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [900.0, 30.0, 29.999, 7.0, 6.9, *[1.0] * 40], [5.0, 5.0, 5.0, 5.0, 5.0, 1.0], [3.0, 2.0], [4.0], [1e6, 1e3, 1.0, 1e-2, 1e-8],
    [8.0, 8.0 - 1e-7, 2.0, 2.0, 2.0 - 1e-12, 0.0, 0.0], list(np.linspace(1, 2, 64))])
def test_components_equal_dense_eigenvectors(values):
    matrix = symmetric(values, len(values))
    expected = sorted(values, reverse=True)[:4]
    expected = [v for v in expected if v > 1e-12 * sum(values)]
    found, vectors = whitening.leading_components(matrix, 4)
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-13 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(expected))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_counts_place_every_eigenvalue():
    values = [9.0, 4.0, 4.0, 1.0, 0.0, -2.0]
    spectrum = whitening.Spectrum(symmetric(values, 1))
    assert [spectrum.above(s) for s in (10, 5, 3, 0.5, -1, -3)] == [0, 1, 3, 4, 5, 6]
    assert [spectrum.value(k) for k in range(1, 7)] == pytest.approx(values, abs=1e-12)
    assert whitening.Spectrum(np.zeros((3, 3))).above(0.0) == 0


def test_whitens_every_usable_row(spark):
    r = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(r.standard_normal((300, 8)) * np.arange(1, 9))]
    rows += [(300 + i, rows[7][1]) for i in range(150)]                    # copies are fitted once
    rows += [(500 + i, v.tolist()) for i, v in enumerate(r.standard_normal((20, 3)) * 1e12)]  # another length, large numbers
    odd = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [math.nan] * 8), (904, [math.inf] + [0.0] * 7), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found: dict[int, dict] = {}
    for row in whitening.whiten(vectors, "vec_id", "embedding").collect():
        found.setdefault(row["vec_id"], {})[row["component"]] = row
    assert set(found) == {i for i, _ in rows}  # a single vector of its length has no variance
    for size, count in ((8, 4), (3, 3)):
        x = {i: [math.floor(256 * c) for c in v] for i, v in rows if len(v) == size}
        fit = sorted({tuple(v) for v in x.values()})
        n, total = len(fit), [sum(c) for c in zip(*fit)]
        centred = np.array(fit) - np.array([t / n for t in total])
        values, vectors = np.linalg.eigh(centred.T @ centred / n)
        values, vectors = values[::-1], vectors[:, ::-1]
        for k in range(count):
            expected = {i: (np.array(v) - np.array([t / n for t in total])) @ vectors[:, k] / math.sqrt(values[k]) for i, v in x.items()}
            got = {i: found[i][k + 1]["whitened"] for i in x}
            sign = math.copysign(1, sum(expected[i] * got[i] for i in x))
            assert [sign * got[i] for i in x] == pytest.approx([expected[i] for i in x], abs=1e-9)
        for i, v in x.items():
            assert len(found[i]) == count and found[i][1]["n"] == n
            assert int(found[i][1]["deviation"]) == sum((n * c - t) ** 2 for c, t in zip(v, total))
            assert found[i][2]["explained"] == pytest.approx(values[1] / values.sum()) and found[i][1]["identity_error"] < 1e-9


def test_equal_or_no_vectors_give_no_rows(spark):
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(4)], "vec_id long, embedding array<float>")
    assert whitening.whiten(equal, "vec_id", "embedding").collect() == []
    assert whitening.whiten(equal.limit(0), "vec_id", "embedding").collect() == []
