"""Odds ratios against Newton's method in NumPy."""

import numpy as np
import pytest

from cardiolens.plans import risk_factors


def newton(x, y):
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(information, x.T @ (y - p))
    return b[:-1], np.sqrt(np.diagonal(np.linalg.inv(information)))[:-1]


def test_odds_ratios(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((600, 3)) * [10, 1, 0.1] + [50, 0, 3]
    x[:, 1] += x[:, 0] / 20
    y = (rng.random(600) < 1 / (1 + np.exp(3 - x[:, 0] / 15 - x[:, 1]))).astype(int)
    rows = [(*map(float, r), 7.0, None, int(ill)) for r, ill in zip(x, y)]
    patients = spark.createDataFrame(rows, "a double, b double, c double, same double, none double, ill int").repartition(4)
    found = {r["feature"]: tuple(r)[1:] for r in risk_factors.odds_ratios(patients, ["a", "same", "b", "none", "c"], "ill").collect()}
    for c, b, s in zip("abc", *newton(x, y)):
        assert found[c] == pytest.approx((np.exp(b), np.exp(b - 1.96 * s), np.exp(b + 1.96 * s)), rel=1e-6)
    assert found["same"] == found["none"] == (1.0, None, None)
    healthy = patients.where("ill = 0")
    assert [tuple(r)[1:] for r in risk_factors.odds_ratios(healthy, ["a", "same"], "ill").collect()] == [(None, None, None), (1.0, None, None)]
    assert risk_factors.odds_ratios(patients.limit(0), ["a"], "ill").count() == 1
