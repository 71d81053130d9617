"""A saved forest that scores archives as they land, and the dashboard from ZIP files. Archive lines are made up for the tests."""

import zipfile

from cardiolens.plans import project
from cardiolens.sources import catalog

LINES = "63,1,4,150,260,0,2,110,1,2.5,2,2,7,3\n40,0,2,120,?,0,0,170,0,0.0,1,0,3,0\r\nnot,an,exam\n40,0,2,120,?,0,0,170,0,0.0,1,0,3,?\n"


def test_zip_to_dashboard(spark, tmp_path):
    for name in ("one", "two"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            archive.writestr("exams.data", LINES)
            archive.writestr("notes.txt", "1,2,3")
    for _ in range(2):  # a second run replaces everything
        shown = {(r.chart, r.category, r.measure): r.value for r in project.zip_to_dashboard(spark, str(tmp_path)).collect()}
    # Of six patients two have no diagnosis; the median of the others, 1.5, rounds down to 1.
    assert [shown["chart_diag", level, "pacientes"] for level in "013"] == [2, 2, 2]
    assert shown["kpi_total", None, "total_pacientes"] == 6 and shown["kpi_pct", None, "pct_con_enfermedad"] == 66.7
    assert shown["kpi_chol", None, "colesterol_promedio"] == 260
    database = catalog.database_for(spark, str(tmp_path))
    assert spark.table(f"`{database}`.archive_quarantine").count() == 2
    assert len(catalog.list_tables(spark, database, "zip_vw_*")) == 8 and not catalog.table_exists(spark, database, "patients_clean")
