"""General operators against brute-force versions on small hand-made tables."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardiolens.operators.cleaning import exact_medians, impute_medians
from cardiolens.operators.cohort import filter_ranges, top_k_per_group
from cardiolens.operators.fill import fill
from cardiolens.operators.versions import latest_versions


def test_latest_versions_keeps_newest_row_whole(spark):
    rows = [
        (1, "2024-01-01 00:00:00", "a.csv", 1, 100.0),
        (1, "2024-02-01 00:00:00", "b.csv", 7, None),  # newest, NULL kept
        (2, "2024-01-01 00:00:00", "a.csv", 2, 5.0),
        (2, "2024-01-01 00:00:00", "c.csv", 1, 6.0),  # same time, greater file
        (3, "2024-01-01 00:00:00", "a.csv", 3, float("nan")),
        (3, "2024-01-01 00:00:00", "a.csv", 3, float("nan")),  # repeated line
    ]
    df = spark.createDataFrame(rows, "id long, ts string, f string, line int, v double").withColumn(
        "ts", F.to_timestamp_ntz("ts")
    )
    got = {r["id"]: r for r in latest_versions(df, "id", ["ts", "f", "line"]).collect()}
    assert got[1]["v"] is None and got[1]["f"] == "b.csv"
    assert got[2]["v"] == 6.0
    assert math.isnan(got[3]["v"])
    assert len(got) == 3


def test_latest_versions_of_a_large_table_sort_rows_once(spark):
    # Made up: key 7 and the missing key have most rows, all others two.
    df = spark.range(4000).selectExpr("CASE WHEN id % 4 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE 100 + id % 1000 END AS id", "id AS ts", "string(id) AS v")
    few, many = latest_versions(df, "id", ["ts"]), latest_versions(df, "id", ["ts"], rows_per_task=500)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) and many.count() == 502
    first = latest_versions(df, "id", ["ts"], rows_per_task=500, pick=F.min)
    assert {r["id"]: r["ts"] for r in first.collect()} == {r["id"]: r["ts"] for r in df.groupBy("id").agg(F.min("ts").alias("ts")).collect()}
    rare = latest_versions(df.where("id > 99"), "id", ["ts"], rows_per_task=500)
    plan = rare._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("partial_max") < plan.index("Exchange")  # rows are dealt out before they are sorted
    assert rare.count() == 500 and rare.rdd.getNumPartitions() == 4


def test_exact_medians_interpolate_and_ignore_nan(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (float("nan"), None)], "x double, y double")
    assert exact_medians(df, ["x", "y"]) == {"x": 2.5, "y": None}
    filled = impute_medians(df, ["x"]).collect()
    assert [r.x for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5]


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_fill_matches_pandas_across_buckets(spark, direction):
    rng = random.Random(7)
    ids = sorted(rng.sample(range(10_000), 400))
    rows = []
    for i in ids:
        # long runs of NULL, including whole NULL buckets
        a = None if (rng.random() < 0.6 or 3000 < i < 5000) else float(rng.randint(0, 9))
        b = None if rng.random() < 0.3 else rng.random()
        rows.append((i, a, b))
    rows[0] = (rows[0][0], None, None)
    df = spark.createDataFrame(rows, "k long, a double, b double")
    got = fill(df, "k", ["a", "b"], direction, rows_per_range=16).orderBy("k").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "a", "b"]).sort_values("k")
    exp = pdf.ffill() if direction == "forward" else pdf.bfill()
    pd.testing.assert_frame_equal(got.reset_index(drop=True), exp.reset_index(drop=True), check_dtype=False)


def test_top_k_keeps_ties(spark):
    rows = [("a", 10.0), ("a", 9.0), ("a", 8.0), ("a", 8.0), ("a", 7.0), ("a", None), ("b", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(
        (r.g, r.v, r.rank) for r in top_k_per_group(df, "g", F.col("v").desc_nulls_last(), 3).collect()
    )
    assert got == [("a", 8.0, 3), ("a", 8.0, 3), ("a", 9.0, 2), ("a", 10.0, 1), ("b", 1.0, 1)]


def test_filter_ranges_optional_bounds(spark):
    df = spark.createDataFrame([(30.0, 0.0), (50.0, 1.0), (70.0, 9.0)], "age double, sex double")
    assert filter_ranges(df, {"age": (None, None), "sex": (None, None)}).count() == 3
    assert filter_ranges(df, {"age": (50.0, None)}).count() == 2
    assert filter_ranges(df, {"age": (60.0, 40.0)}).count() == 0
    assert filter_ranges(df, {"age": (None, 50.0), "sex": (1.0, 1.0)}).count() == 1


def test_medians_from_histogram_match_exact_medians(spark):
    from cardiolens.operators.cleaning import medians_from_histogram, value_histogram

    rows = [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 7.0, None), (10.0, float("nan"), None), (2.0, None, None)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    hist = value_histogram(df, ["x", "y", "z"], keys=[])
    assert medians_from_histogram(hist, ["x", "y", "z"]) == exact_medians(df, ["x", "y", "z"]) == {"x": 2.0, "y": 5.0, "z": None}
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert medians_from_histogram(value_histogram(even, ["x"]), ["x"]) == {"x": 2.5}
