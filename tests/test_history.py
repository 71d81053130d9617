"""Past headline figures against clean tables built month by month."""

import datetime as dt

import pytest

from cardiolens.plans import history, reports

from .conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_kpi_history(spark, name):
    folder = data_dir(name)
    assert_same_rows(history.kpi_history(spark, folder), duck_for(folder), history.KPI_HISTORY_SQL)


def test_last_month_is_the_present(spark):
    folder = data_dir("sf0.001")
    months = history.kpi_history(spark, folder).orderBy("delivery_month").collect()
    assert tuple(months[-1])[1:] == tuple(reports.view_kpis(spark, folder).first())
    assert all(a.total_pacientes <= b.total_pacientes for a, b in zip(months, months[1:]))


def test_corrections_count_from_their_own_month(spark, tmp_path):
    at = lambda month: dt.datetime(2025, month, 5)
    columns = "record_id long, file_ts timestamp_ntz, source_file string, source_line int, age double, chol double, num int"
    rows = [
        (1, at(1), "a", 1, 40.0, 200.0, 0), (1, at(1), "a", 1, 40.0, 200.0, 0), (1, at(3), "c", 1, 50.0, None, 2),
        (2, at(2), "b", 1, float("nan"), 300.0, None),
        (1, at(4), "d", 1, 50.0, None, 2),
    ]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "exam_records.parquet"))
    found = history.kpi_history(spark, str(tmp_path)).orderBy("delivery_month").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 0.0, 40.0, 200.0), (2, 0.0, 40.0, 250.0), (2, 100.0, 50.0, 300.0), (2, 100.0, 50.0, 300.0)]
    assert [r.delivery_month.month for r in found] == [1, 2, 3, 4]
