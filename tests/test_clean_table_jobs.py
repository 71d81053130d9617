"""Jobs over the clean table against plain NumPy and the laws they keep."""

import numpy as np
import pandas as pd
import pytest

from cardiolens.plans import exploration, patients

from .conftest import data_dir, norm


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return patients.ensure_patient_table(spark, folder).toPandas()


def test_export_reads_back_without_gaps(spark, folder, clean):
    got = {r.column_name: r.null_count for r in patients.verify_clean_export(spark, folder).collect()}
    assert got == {c: int(clean[c].isna().sum()) for c in clean.columns}


def test_exports_are_compressed_and_hold_every_row(spark, folder, clean, tmp_path):
    patients.clean_patient_table_job(spark, folder, str(tmp_path))
    for name in ("original", "clean", "normalized"):
        files = list((tmp_path / name).glob("part-*"))
        assert files and all(f.name.endswith(".csv.gz") for f in files)
        back = pd.concat(map(pd.read_csv, files))
        assert sorted(back.record_id) == sorted(clean.record_id)


def test_preview_holds_rows_of_the_clean_table(spark, folder, clean):
    got = exploration.preview_records(spark, folder)
    known = {tuple(map(norm, r)) for r in clean[got.columns].itertuples(index=False)}
    rows = [tuple(map(norm, r)) for r in got.toPandas().itertuples(index=False)]
    assert len(rows) == len(set(rows)) == min(10, len(clean)) and set(rows) <= known


def test_exploration_saves_what_it_names(spark, folder, clean):
    rows = exploration.explore_patients(spark, folder).collect()
    saved = {r.item: r.value for r in rows if r.section == "saved_table"}
    assert len(saved) == 5 and {name: spark.table(name).count() for name in saved} == saved
    projection = next(name for name in saved if name.endswith("explored_projection"))
    assert {r.record_id for r in spark.table(projection).collect()} == set(clean.record_id)
    assert {r.item: r.value for r in rows if r.section == "shape"}.keys() == {"clean_table"}
