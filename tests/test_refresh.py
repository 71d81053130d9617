"""Saved results follow their input, and summaries don't drop values."""

import pandas as pd

from cardiolens.functions.expressions import half_up_mean_sql
from cardiolens.plans import reports


def test_reports_see_files_that_arrive_later(spark, sf001, tmp_path):
    exams = spark.read.parquet(f"{sf001}/exam_records.parquet")
    target = str(tmp_path / "exam_records.parquet")
    exams.where("record_id % 2 = 0").write.parquet(target)
    first = reports.view_kpis(spark, str(tmp_path)).first()
    assert reports.view_kpis(spark, str(tmp_path)).first() == first
    exams.where("record_id % 2 = 1").write.mode("append").parquet(target)
    second = reports.view_kpis(spark, str(tmp_path)).first()
    assert second[0] > first[0]


def test_large_values_count_in_a_mean(spark):
    df = spark.createDataFrame([(1.0,), (2e12,), (3.0,), (float("nan"),), (None,)], "x double")
    assert df.selectExpr(half_up_mean_sql("x", 1)).first()[0] == round((2e12 + 4) / 3, 1)
