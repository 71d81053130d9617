"""Reviews of values and delays, and exams in earlier versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardiolens.plans import past_versions, patients, reviews
from cardiolens.sources import catalog

from .conftest import assert_same_rows, data_dir, duck_for

EXACT = [
    (reviews.outlier_review, reviews.OUTLIER_REVIEW_SQL),
    (past_versions.exams_as_scored, past_versions.EXAMS_AS_SCORED_SQL),
    (past_versions.withdraw_deliveries, past_versions.WITHDRAW_DELIVERIES_SQL),
    (reviews.site_measurement_shift, reviews.SITE_MEASUREMENT_SHIFT_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[job.__name__ for job, _ in EXACT])
def test_same_as_sql(spark, name, job, sql):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_delivery_delays(spark, name):
    folder = data_dir(name)
    found = {r.site_code: tuple(r)[1:] for r in reviews.delivery_delays(spark, folder).collect()}
    wanted = {r[0]: r[1:] for r in duck_for(folder).execute(reviews.DELIVERY_DELAYS_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    for site, figures in wanted.items():
        assert found[site] == pytest.approx(figures, rel=1e-12, abs=1e-6)
    assert sum(n for site, (n, *_) in found.items() if site is not None) == found[None][0]


def test_shift_is_reached_at_its_value(spark):
    rng = np.random.default_rng(7)
    sites = {"a": rng.normal(0, 1, 200).round(1), "b": rng.normal(1, 2, 90).round(1), "c": np.zeros(30), "d": np.full(5, 9.0)}
    df = spark.createDataFrame([(s, "x", float(v)) for s, vs in sites.items() for v in vs] + [("a", "alone", 1.0)], "site_code string, column_name string, value double")
    found = reviews.distribution_shift(df).collect()
    assert {(r.site_code, r.column_name) for r in found} == {(s, "x") for s in sites}
    for r in found:
        own, others = sites[r.site_code], np.concatenate([v for s, v in sites.items() if s != r.site_code])
        apart = lambda x: abs((own <= x).mean() - (others <= x).mean())
        assert r.n == len(own) and r["shift"] == pytest.approx(max(map(apart, np.concatenate([own, others]))))
        assert apart(r.at_value) == pytest.approx(r["shift"])


def test_withdrawal_changes_the_saved_table_once(spark):
    folder = data_dir("sf0.001")
    changed = past_versions.withdraw_deliveries(spark, folder)
    db = catalog.database_for(spark, folder)
    exams = patients.exam_records(spark, folder)
    faulty = F.col("file_ts").between(F.lit("2025-01-01").cast("timestamp_ntz"), F.lit("2025-06-30 23:59:59.999999").cast("timestamp_ntz"))
    wanted = patients.current_records(exams.where(~faulty))
    table = spark.table(f"{db}.{past_versions.CURRENT_TABLE}")
    files = set(table.inputFiles())
    assert table.exceptAll(wanted).isEmpty() and wanted.exceptAll(table).isEmpty()
    assert past_versions.withdraw(spark, exams, db, past_versions.CURRENT_TABLE, faulty).isEmpty()
    assert set(spark.table(f"{db}.{past_versions.CURRENT_TABLE}").inputFiles()) == files
    assert not changed.isEmpty()


def test_exam_delivered_after_scoring(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    empty = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in patients.CLINICAL[1:-1])
    exams = spark.createDataFrame([(1, at(5), "b", 1, 50.0, 1), (1, at(2), "a", 1, None, 0), (2, at(9), "c", 1, 60.0, 2)], "record_id long, file_ts timestamp_ntz, source_file string, source_line int, age double, num int")
    runs = spark.createDataFrame([("m", 1, at(3), 0, 1), ("m", 1, at(3), 0, 1), ("m", 2, at(3), None, 1), ("M", 1, at(5), 1, 1), ("m", 3, at(3), 1, 1)], "model_run string, record_id long, scored_at timestamp_ntz, label int, prediction int")
    found = past_versions.versions_as_scored(runs, exams.selectExpr("*", *empty.split(", "))).collect()
    assert {(r.model_run, r.record_id, r.outdated, r.source_file, r.age, r.num) for r in found} == {
        ("m", 1, True, "a", None, 0), ("m", 2, True, None, None, None), ("M", 1, False, "b", 50.0, 1), ("m", 3, False, None, None, None),
    }
    assert len(found) == 4
