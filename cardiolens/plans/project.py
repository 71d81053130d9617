"""From a folder of ZIP archives to everything that the dashboard shows, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CLINICAL
from ..session import run_dir
from ..sources import catalog
from ..sources.zip_archives import read_zip_archives
from .archives import QUARANTINE_TABLE, clean_archive_exams_job, quarantine_bad_lines
from .dashboard import KPI_FIELDS, dashboard_counters, dashboard_distribution, dashboard_series
from .reports import DASHBOARD_VIEWS

TABLE = "zip_patients"
KPI_CHARTS = dict(zip(KPI_FIELDS, ["kpi_total", "kpi_pct", "kpi_edad", "kpi_chol"], strict=True))


def zip_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean table and its views from the ZIP files in ``folder``; returns ``(chart, category, measure, value)``.

    Archives are unpacked once. Lines that can't be read go to table
    ``archive_quarantine`` with the reason; the cleaning job reports missing
    values before and after imputation and exports the original, clean and
    normalized rows. The clean CSV is then loaded as table ``zip_patients``,
    and the eight dashboard views are created over it as ``zip_vw_...``. Tables
    and views that were built from exam records stay as they are.
    """
    run = run_dir(spark, "zip_to_dashboard")
    read_zip_archives(spark, folder).write.parquet(f"{run}/archive_members.parquet")
    database = catalog.database_for(spark, folder)
    catalog.save_table(quarantine_bad_lines(spark, run), database, QUARANTINE_TABLE)

    cleaned = clean_archive_exams_job(spark, run, f"{run}/export")
    exported = spark.read.schema(cleaned.schema).option("header", True).csv(f"{run}/export/clean")
    catalog.save_table(exported.select(*CLINICAL), database, TABLE)
    name = f"`{database}`.`{TABLE}`"
    for view, summary in DASHBOARD_VIEWS.items():
        catalog.publish_view(spark, database, f"zip_{view}", summary.sql(name))

    clean = spark.table(name)
    levels = dashboard_distribution(clean).select(F.lit("chart_diag").alias("chart"), F.col("nivel_enfermedad").cast("string").alias("category"), F.lit("pacientes").alias("measure"), F.col("pacientes").cast("double").alias("value"))
    charts = F.create_map(*(F.lit(x) for pair in KPI_CHARTS.items() for x in pair))
    kpis = dashboard_counters(clean).select(charts[F.col("metric")].alias("chart"), F.lit(None).cast("string").alias("category"), F.col("metric").alias("measure"), "value")
    return dashboard_series(clean).unionByName(levels).unionByName(kpis)
