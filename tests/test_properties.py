"""Differential tests against pandas on generated columns with gaps and ties."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cardiolens.operators.fill import fill

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5).map(float), st.sampled_from([0.5, 2.25, 100.0]))
columns = st.lists(st.tuples(values, values), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "k long, a double, b double")


@SETTINGS
@given(rows=columns, direction=st.sampled_from(["forward", "backward"]), per_bucket=st.integers(1, 8))
def test_fill_matches_pandas(spark, rows, direction, per_bucket):
    df = _frame(spark, rows)
    got = fill(df, "k", ["a", "b"], direction, rows_per_range=per_bucket).orderBy("k").toPandas()
    pdf = pd.DataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], columns=["k", "a", "b"], dtype="float64")
    expected = pdf.ffill() if direction == "forward" else pdf.bfill()
    for c in ("a", "b"):
        assert got[c].isna().tolist() == expected[c].isna().tolist()
        assert [v for v in got[c] if v == v] == [v for v in expected[c] if v == v]
