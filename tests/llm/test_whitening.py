"""Exact polynomials, roots and components against NumPy and plain sums."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodecon.llm import whitening
from floodecon.llm.whitening import Scatter


def test_polynomial_and_roots_of_a_known_matrix(spark):
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]])  # orthogonal, with columns of length 3
    matrix = turn @ np.diag([7, 7, 2]) @ turn.T  # roots 63, 63 and 18
    polynomial = whitening.characteristic_polynomial(spark, matrix.astype(object))
    assert polynomial == [-63 * 63 * 18, 63 * 63 + 2 * 63 * 18, -(63 + 63 + 18), 1]
    roots = whitening.largest_roots(polynomial, 8)
    assert [float(r) for r in roots] == [63, 63, 18]
    vectors = whitening.null_vectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(matrix @ vectors.T, vectors.T * [63, 63, 18], atol=1e-12)


def test_components_match_a_dense_solver(spark):
    x = np.random.default_rng(5).integers(-900, 900, (40, 12)).astype(object)
    fit = Scatter(40, list(x.sum(axis=0)), 40 * x.T @ x - np.outer(x.sum(axis=0), x.sum(axis=0)))
    found = whitening.components(spark, fit, 5)
    values, vectors = np.linalg.eigh(fit.matrix.astype(float))
    assert np.allclose([float(r) for r in found.roots], values[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(found.vectors * vectors.T[::-1][:5], axis=1)), 1, atol=1e-12)


def frame(spark, rows):
    raw = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    return raw.select("vec_id", whitening.to_integers(F.col("embedding"), 1024, 100_000).alias("x"))


def test_whitens_usable_rows(spark):
    draw = np.random.default_rng(2)
    good = [[float(np.float32(v)) for v in row] for row in draw.normal(size=(60, 6)) * [9, 5, 3, 2, 1, 0]]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1.0] * 4]
    rows = [(i, v, "other") for i, v in enumerate([*good, good[0]])] + [(None, good[1], "other")] + [(i, v, "other") for i, v in enumerate(odd)]
    found = whitening.whiten(frame(spark, rows), 8).collect()

    kept = [*good, good[0], good[1]]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in row] for row in kept])
    assert len(found) == len(kept) * 5  # the last dimension is constant, so five components have variance
    apart = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    ids = [*range(61), None]
    for row in found:
        at, k = ids.index(row.vec_id), -row.component
        assert row.n == 62 and int(row.deviation) == (apart[at] ** 2).sum()
        assert row.explained == pytest.approx(values[k] / values.sum())
        assert abs(row.whitened) == pytest.approx(abs(apart[at] / 62 @ vectors[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert row.identity_error < 1e-9


def test_without_variance_or_rows_there_are_no_components(spark):
    assert whitening.whiten(frame(spark, [(1, [2.0, 3.0], "a"), (2, [2.0, 3.0], "a")])).count() == 0
    assert whitening.whiten(frame(spark, []).where("false")).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [(i, [10**11 + i * 10**9, -i]) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).where("component = 1").collect()
    assert {int(r.deviation) for r in found} == {(5 * 10**9 * k) ** 2 + (5 * k) ** 2 for k in (0, 1, 2)}
