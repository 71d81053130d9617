"""Exact quantiles against NumPy."""

import numpy as np
import pytest

from cardiolens.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("most_sorted", [1, 50, 100_000])
def test_quantiles(spark, most_sorted):
    rng = np.random.default_rng(6)
    columns = {
        "fine": rng.standard_normal(5001) * 1e6,
        "ties": rng.choice([1.0, 2.0, 2.0, 2.0, 9.0], 5001),
        "ends": np.concatenate([np.zeros(2500), rng.random(1), np.ones(2500)]),
        "gaps": np.where(rng.random(5001) < 0.4, np.nan, rng.integers(0, 700, 5001)),
        "none": np.full(5001, np.nan),
    }
    rows = [tuple(float(x) if i % 2 or x == x else None for x in r) for i, r in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(7).cache()
    found = exact_quantiles(df, list(columns), SHARES, most_sorted)
    for c, values in columns.items():
        present = values[~np.isnan(values)]
        assert found[c] == (pytest.approx(np.quantile(present, SHARES), rel=1e-15) if len(present) else [None] * 5)


def test_quantiles_of_few_rows(spark):
    df = spark.createDataFrame([(3.0, 1)], "x double, n int")
    assert exact_quantiles(df, ["x", "n"], [0.5]) == {"x": [3.0], "n": [1.0]}
    assert exact_quantiles(df.limit(0), ["x"], [0.5, 1.0]) == {"x": [None, None]}
