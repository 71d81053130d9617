"""Physical plans keep the properties the jobs rely on at scale."""

import io
from contextlib import redirect_stdout

from cardiolens.plans import dashboard, patients, reports, sites

from .conftest import data_dir, rows_of


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    folder = data_dir("sf0.01")
    plan = _plan(dashboard.dashboard_distribution_job(spark, folder, 40.0, 60.0, 1.0, 1.0))
    assert "GreaterThanOrEqual(age,40.0)" in plan and "LessThanOrEqual(sex,1.0)" in plan
    assert "ReadSchema: struct<age:double,sex:double,num:int>" in plan


def test_top_k_limits_rows_before_the_shuffle(spark):
    plan = _plan(reports.report_top_cholesterol(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2  # partial (before the exchange) and final


def test_grouped_reports_aggregate_partially_before_shuffling(spark):
    plan = _plan(sites.late_delivery_audit(spark, data_dir("sf0.01")))
    assert "partial_count" in plan
    plan = _plan(patients.current_records(patients.exam_records(spark, data_dir("sf0.01"))))
    assert "partial_max" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark):
    folder = data_dir("sf0.01")
    jobs = [reports.report_chest_pain_severity, reports.cohort_cross_tab, sites.duplicate_audit, dashboard.dashboard_requests_batch_job]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of(job(spark, folder).collect()) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of(job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
