"""Loading CSV files, made up for these tests, into catalog tables."""

import datetime as dt

import pytest

from cardiolens.plans.landing import load_delivery_files, load_exam_lines, load_header_csv, merge_site_files
from cardiolens.schema import CLINICAL, EXAM_RECORD_SCHEMA
from cardiolens.sources import csv_io
from cardiolens.sources.csv_io import write_csv_exact


def test_header_csv_replaces_its_table(spark, tmp_path):
    file = tmp_path / "patients.csv"
    file.write_text("age,name,chol\n63,Ana,233.5\n41,,204\n")
    first = load_header_csv(spark, str(tmp_path))
    assert [t for _, t in first.dtypes] == ["int", "string", "double"]
    assert sorted(map(tuple, first.collect())) == [(41, None, 204.0), (63, "Ana", 233.5)]
    file.write_text("age,name,chol\n50,Eva,200.5\n")
    assert list(map(tuple, load_header_csv(spark, str(tmp_path)).collect())) == [(50, "Eva", 200.5)]


def test_exam_lines_get_names_and_missing_values(spark, tmp_path):
    (tmp_path / "exams.data").write_text("67,1,4,160,286,0,2,108,1,1.5,2,?,3,2\n")
    loaded = load_exam_lines(spark, str(tmp_path))
    assert loaded.columns == CLINICAL
    assert tuple(loaded.first()) == (67.0, 1.0, 4.0, 160.0, 286.0, 0.0, 2.0, 108.0, 1.0, 1.5, 2.0, None, 3.0, 2.0)


TEXTS = ["", " ", "007", " outer ", "a,b", 'say ""', '"', "two\nlines", "cr\rlf\r\n", "\\", "\\N", "?", "null", "NaN", "é😀", "#x", "1e5"]


def test_delivery_files_lose_nothing(spark, tmp_path):
    time = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    row = lambda i, text: (i, text, text + "x", i, time, dt.datetime(2023, 1, 1), *[0.1 + 0.2, -0.0, 1e-300, 1e300, None], *[None] * 8, None)
    rows = [row(i, text) for i, text in enumerate(TEXTS)] * 2
    write_csv_exact(spark.createDataFrame(rows, EXAM_RECORD_SCHEMA).repartition(3), str(tmp_path / "one"))
    for _ in range(2):
        loaded = load_delivery_files(spark, str(tmp_path / "one"))
        assert loaded.dtypes == spark.createDataFrame([], EXAM_RECORD_SCHEMA).dtypes
        assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, rows))


def test_large_deliveries_come_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id AS record_id", *(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in EXAM_RECORD_SCHEMA[1:]))
    write_csv_exact(rows.coalesce(1), str(tmp_path / "many"))
    assert len(list((tmp_path / "many").glob("part-*"))) == 4
    assert sorted(r.record_id for r in load_delivery_files(spark, str(tmp_path / "many")).collect()) == list(range(35))


def test_other_columns_stop_the_load(spark, tmp_path):
    (tmp_path / "wrong.csv").write_text("record_id,age\n1,50\n")
    with pytest.raises(Exception, match="header|CSV|column"):
        load_delivery_files(spark, str(tmp_path))


def test_sites_keep_their_exact_codes(spark, tmp_path):
    codes = ["CLN-1", "cln-1", "CLN-1 ", " CLN-1", "007", "7", "7.0", "a/b=c%20", "2024-01-01", "ü"]
    rows = [(code, *[float(i)] * 12, None, i) for i, code in enumerate(codes)] + [("7", *[None] * 13, None)] * 2
    columns = "site_code string, " + ", ".join(f"{c} double" for c in CLINICAL[:-1]) + ", num int"
    spark.createDataFrame(rows, columns).write.partitionBy("site_code").option("nullValue", "?").csv(str(tmp_path / "sites"))
    merged = merge_site_files(spark, str(tmp_path / "sites"))
    assert sorted(map(repr, map(tuple, merged.collect()))) == sorted(map(repr, rows))
