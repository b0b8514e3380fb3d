"""Exact components against numpy and against plain integers, on vectors made up for the test."""

import math

import numpy as np
import pytest

from airlens.llm import whitening

KIND = "vec_id long, embedding array<float>, n long, component int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, x, 1, 2) for i, x in vectors], KIND)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(0)
    values = (rng.normal(size=(400, 12)) * np.r_[9, 5, 5, 3, np.full(8, 0.5)]).astype(np.float32)
    odd = [(None, values[0].tolist()), (900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [float("inf")] * 12), (904, [1.0, 2.0])]
    df = frame(spark, [(i, x.tolist()) for i, x in enumerate(values)] + odd)
    fitted = whitening.fit(df)
    grid = [[math.floor(1024 * float(c)) + 100_000 for c in x] for x in [*values, values[0]]]
    n, sums = len(grid), [sum(x) for x in zip(*grid, strict=True)]
    covariance = np.cov(np.array(grid, float).T, bias=True)
    exact = np.linalg.eigvalsh(covariance)[::-1][:8]
    assert fitted.n == n and fitted.values == pytest.approx(exact, rel=1e-11)
    assert fitted.shares == pytest.approx(exact / np.trace(covariance), rel=1e-11)
    assert np.abs(fitted.vectors.T @ fitted.vectors - np.eye(8)).max() < 1e-15
    assert np.abs(covariance @ fitted.vectors - fitted.vectors * fitted.values).max() < 1e-6
    points = whitening.whitened(df, fitted)
    found = {x.vec_id: x for x in points.collect()}
    assert set(found) == {None, *range(400)}
    for i in range(400):
        assert found[i].deviation == sum((n * x - s) ** 2 for x, s in zip(grid[i], sums, strict=True))
    expected = (np.array(grid[:400]) - np.array(sums) / n) @ fitted.vectors / np.sqrt(fitted.values)
    assert np.abs(np.array([found[i].whitened for i in range(400)]) - expected).max() < 1e-9
    assert whitening.identity_error(points, 8) < 1e-10


def test_repeated_roots_and_missing_directions(spark):
    """Two directions with equal variance, one without any, and large entries."""
    corners = [[a, b, 0.0, 0.0] for a in (-1e9, 1e9) for b in (-1e9, 1e9)] + [[0.0, 0.0, c, 0.0] for c in (-3.0, 3.0)]
    df = frame(spark, list(enumerate(corners)))
    fitted = whitening.fit(df)
    assert len(fitted.values) == 3 and fitted.values[0] == fitted.values[1]
    points = whitening.whitened(df, fitted)
    assert whitening.identity_error(points, 3) < 1e-12
    grid = [[math.floor(1024 * c) for c in x] for x in corners]
    sums = [sum(x) for x in zip(*grid, strict=True)]
    assert {x.vec_id: int(x.deviation) for x in points.collect()} == {
        i: sum((6 * a - s) ** 2 for a, s in zip(x, sums, strict=True)) for i, x in enumerate(grid)}


def test_polynomials_against_products_of_roots(spark):
    roots = [0, 3, 3, 70, 1_000_000_007]
    basis = np.array([[int(i == j) + 2 * (j > i) for j in range(5)] for i in range(5)], object)
    inverse = np.round(np.linalg.inv(basis.astype(float))).astype(int).astype(object)
    matrix = basis @ np.diag(np.array(roots, object)) @ inverse
    expected = [1]
    for root in roots:
        expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0], strict=True)]
    for p in whitening.primes(3):
        assert whitening.polynomial_modulo(matrix, p).tolist() == [x % p for x in expected]
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == expected
    assert whitening.largest_roots(found, 4) == [x << whitening.ROOT_BITS for x in (1_000_000_007, 70, 3, 3)]


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance(spark, vectors):
    fitted = whitening.fit(frame(spark, vectors))
    assert fitted.values == [] and all(x.whitened == [] for x in whitening.whitened(frame(spark, vectors), fitted).collect())
