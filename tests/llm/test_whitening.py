"""Whitening against exact sums and a standard eigensolver. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from commerce_marts.llm import whitening


def _vectors(seed, rows, width):
    rng = np.random.default_rng(seed)
    mixing = rng.normal(size=(width, width)) * np.geomspace(3, 0.05, width)
    return (rng.normal(size=(rows, width)) @ mixing.T).astype(np.float32)


def _frame(spark, vectors):
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")


@pytest.mark.parametrize("width", [1, 2, 7, 24])
def test_coordinates_match_a_standard_eigensolver(spark, width):
    vectors = [v.tolist() for v in _vectors(width, 300, width)]
    vectors += vectors[:50] * 3 + [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    grid = whitening.on_grid(_frame(spark, vectors))
    model = whitening.learn(grid, components=5)
    got = {r.vec_id: r for r in whitening.whitened(grid, model).collect()}

    x = np.floor(64 * np.array(vectors[:450], float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True).reshape(width, width))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert model.n == n and sorted(got) == list(range(450))
    assert model.eigenvalues == pytest.approx(values, rel=1e-10)
    assert model.identity_error < 1e-9
    expected = (x - sums / n) @ axes / np.sqrt(values)
    white = np.array([got[i].whitened for i in range(450)])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-8
    assert [got[i].deviation for i in range(450)] == [sum(int(d) ** 2 for d in n * row - sums) for row in x]


def test_factor_of_a_singular_matrix():
    thin = np.random.default_rng(1).normal(size=(9, 4)) * [1, 1e2, 1e-2, 1]
    matrix = thin @ thin.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-10)
    values, axes = whitening.principal_components(matrix)
    assert np.allclose(matrix @ axes, axes * values, rtol=0, atol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(4), rtol=0, atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, vectors):
    grid = whitening.on_grid(_frame(spark, vectors))
    model = whitening.learn(grid)
    assert len(model.eigenvalues) == 0 and model.identity_error == 0
    assert all(r.whitened == [] for r in whitening.whitened(grid, model).collect())


def test_short_and_very_large_entries(spark):
    vectors = [[1.0, 5.0], [2.0], [0.0, 1e30], [3.0, -1e30]]
    grid = whitening.on_grid(_frame(spark, vectors))
    assert len(whitening.whitened(grid, whitening.learn(grid)).collect()) == 4


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(2**31, np.array([2**31 * 1_000_000]), np.ones((1, 1)), np.ones(1), 1.0)
    assert model.deviation(np.array([[1_000_001], [1_000_002]])).to_pylist() == [2**62, None]
