"""Smoothing splines, sparse least squares, bound queries and de-duplication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.operators.clean import dedupe
from shoal.operators.linear import solve_sparse
from shoal.plans.extra import process_error, spline_residuals
from shoal.sources.io import run_query

YEARS = np.array([2003, 2004, 2005, 2007, 2011, 2012, 2014])  # with gaps
INDEX = np.array([10.0, 14.0, 9.0, 12.0, 20.0, 17.0, 16.0])


def roughness(x, f):
    """Integral of the squared second derivative of the natural cubic spline through f."""
    h, n = np.diff(x), len(x)
    a, b = np.eye(n), np.zeros(n)
    for k in range(1, n - 1):
        a[k, k - 1:k + 2] = h[k - 1], 2 * (h[k - 1] + h[k]), h[k]
        b[k] = 6 * ((f[k + 1] - f[k]) / h[k] - (f[k] - f[k - 1]) / h[k - 1])
    m = np.linalg.solve(a, b)
    return float(np.sum(h / 3 * (m[:-1] ** 2 + m[:-1] * m[1:] + m[1:] ** 2)))


def test_spline_over_real_years():
    n, unit = len(YEARS), np.eye(len(YEARS))
    own = [roughness(YEARS, u) for u in unit]
    k = np.array([[(roughness(YEARS, unit[i] + unit[j]) - own[i] - own[j]) / 2 for j in range(n)] for i in range(n)])
    for smoothing in (0.01, 1.0, 30.0):
        hat = np.linalg.inv(np.eye(n) + smoothing * k)
        want = float(np.sum((INDEX - hat @ INDEX) ** 2))
        assert spline_residuals(YEARS, INDEX, np.array([np.trace(hat)]))[0] == pytest.approx(want, rel=1e-6)
    # two degrees of freedom are a straight line, as many as years fit all
    line = INDEX - np.polyval(np.polyfit(YEARS - 2008, INDEX, 1), YEARS - 2008)
    assert spline_residuals(YEARS, INDEX, np.array([2.0, n])) == pytest.approx([float(line @ line), 0.0], abs=1e-6)
    assert process_error(YEARS, 3.0 * YEARS)[2] == pytest.approx(0, abs=1e-9)
    assert process_error(YEARS, INDEX)[2] != pytest.approx(process_error(np.arange(n), INDEX)[2], rel=1e-3)


def test_sparse_solution_is_the_smallest():
    r = np.random.default_rng(3)
    rows = 400
    x = np.zeros((rows, 24))
    x[:, 0], x[:, 1] = 1, r.normal(2, 1, rows)
    x[np.arange(rows), 2 + r.integers(0, 20, rows)] = 1
    x[:, 22] = x[:, 23] = r.integers(0, 2, rows)  # one column twice, and the levels add up to the intercept
    y = x @ r.normal(size=24) + r.normal(size=rows)
    full = x.T @ x
    i, j = np.nonzero(full)
    assert solve_sparse(i, j, full[i, j], x.T @ y) == pytest.approx(np.linalg.pinv(x) @ y, abs=1e-7)


def test_bound_query(spark):
    # the second name would end the text if it were spliced in
    catch = spark.createDataFrame([(3, "o'hara"), (4, "'; drop"), (5, "ann")], "major int, vessel string")
    sql = "SELECT major FROM {catch} WHERE (:majors IS NULL OR array_contains(CAST(:majors AS ARRAY<INT>), major)) AND (:vessel IS NULL OR vessel = :vessel) ORDER BY 1"
    found = [[r[0] for r in run_query(spark, sql, {"majors": m, "vessel": v}, catch=catch).collect()]
             for m, v in ((None, None), ([3, 5], None), ((4,), "'; drop"), (None, "o'hara"))]
    assert found == [[3, 4, 5], [3, 5], [4], [3]]


def test_dedupe(spark):
    rows = [(1, 5, "b"), (1, 4, "c"), (1, 4, "a"), (2, None, "x"), (None, 1, "n"), (None, 2, "m")]
    first, repeated = dedupe(spark.createDataFrame(rows, "k int, t int, v string"), ["k"], [F.col("t"), F.col("v")])
    assert {tuple(r) for r in first.collect()} == {(1, 4, "a"), (2, None, "x"), (None, 1, "n")}
    assert {tuple(r) for r in repeated.collect()} == {(1, 3), (None, 2)}
