"""Catalog tables and published views over the clean patient table."""

from cardiolens.plans import patients, reports
from cardiolens.sources import catalog

from .conftest import data_dir, rows_of


def test_ensure_writes_once_and_views_match_reports(spark):
    folder = data_dir("sf0.001")
    db = catalog.database_for(spark, folder)
    first = patients.ensure_patient_table(spark, folder)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`patients_clean`").where("col_name = 'Location'").first()[1]
    assert catalog.ensure_table(spark, db, "patients_clean", lambda: 1 / 0) is False  # existing table is never rebuilt
    assert first.count() == patients.clean_table(spark, folder).count()

    sizes = {r.view_name: r.row_count for r in reports.publish_dashboard_views(spark, folder).collect()}
    again = {r.view_name: r.row_count for r in reports.publish_dashboard_views(spark, folder).collect()}
    assert sizes == again and set(sizes) == set(reports.DASHBOARD_VIEWS)
    assert set(catalog.list_tables(spark, db, "vw_*")) == set(reports.DASHBOARD_VIEWS)

    clean = spark.table(f"`{db}`.`patients_clean`")
    for name, spec in reports.DASHBOARD_VIEWS.items():
        view = spark.table(f"`{db}`.`{name}`")
        assert rows_of(view.collect()) == rows_of(spec.apply(clean).collect())
        assert sizes[name] == view.count()
    # views are permanent and refer to the saved table, not to a temporary view
    text = spark.sql(f"SHOW CREATE TABLE `{db}`.`vw_riesgo_por_sexo`").first()[0]
    assert "patients_clean" in text
    assert location


def test_results_stay_readable_after_reports_and_deliveries(spark, tmp_path):
    folder = str(tmp_path)
    exams = spark.read.parquet(data_dir("sf0.001") + "/exam_records.parquet")
    exams.where("record_id % 2 = 0").write.parquet(folder + "/exam_records.parquet")
    built = patients.clean_patient_table(spark, folder)
    ensured = patients.ensure_patient_table(spark, folder)
    before = reports.view_kpis(spark, folder).first()
    location = lambda: spark.sql(f"DESCRIBE TABLE EXTENDED `{catalog.database_for(spark, folder)}`.`patients_clean`").where("col_name = 'Location'").first()[1]
    first_location = location()
    assert reports.view_kpis(spark, folder).first() == before and location() == first_location  # no report rebuilt it
    exams.where("record_id % 2 = 1").write.mode("append").parquet(folder + "/exam_records.parquet")
    assert reports.view_kpis(spark, folder).first().total_pacientes > before.total_pacientes
    assert built.count() == ensured.count() == before.total_pacientes
