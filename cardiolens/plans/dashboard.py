"""Data behind the dashboard: counters, chart series, filtered distribution.

The counters and charts read the published views and ignore the age and sex
sliders; only the diagnosis distribution responds to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cohort import filter_ranges
from . import reports as R
from .patients import CLEAN_TABLE_CTE
from .reports import _AGE, _CASES, _CHOL, _CP, _SEX, KPIS_SQL, _mean, _pct

KPI_FIELDS = ["total_pacientes", "pct_con_enfermedad", "edad_promedio", "colesterol_promedio"]


def dashboard_counters(clean: DataFrame) -> DataFrame:
    """The four headline figures as ``(metric, value)`` rows."""
    kpis = R.KPIS.apply(clean).select(*[F.col(c).cast("double").alias(c) for c in KPI_FIELDS])
    return kpis.unpivot([], KPI_FIELDS, "metric", "value")


def _series(view: DataFrame, chart: str, category: str, measures: list[str]) -> DataFrame:
    long = view.select(
        F.col(category).cast("string").alias("category"), *[F.col(m).cast("double").alias(m) for m in measures]
    ).unpivot(["category"], measures, "measure", "value")
    return long.select(F.lit(chart).alias("chart"), "category", "measure", "value")


def dashboard_series(clean: DataFrame) -> DataFrame:
    """Every chart series in one long table ``(chart, category, measure, value)``."""
    parts = [
        _series(R.VIEW_RISK_BY_SEX.apply(clean), "chart_sexo", "sexo", ["pct_enfermedad"]),
        _series(R.VIEW_CHEST_PAIN_SEVERITY.apply(clean), "chart_cp", "tipo_dolor_pecho", ["severidad_promedio"]),
        _series(
            R.VIEW_CHOLESTEROL_RISK.apply(clean, ordered=False), "chart_chol", "categoria_colesterol", ["pct_con_enfermedad"]
        ),
        _series(
            R.VIEW_AGE_BANDS.apply(clean, ordered=False),
            "chart_edad",
            "grupo_edad",
            ["colesterol_promedio", "pacientes", "con_enfermedad"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_distribution(
    clean: DataFrame,
    age_min: float | None = None,
    age_max: float | None = None,
    sex_min: float | None = None,
    sex_max: float | None = None,
) -> DataFrame:
    """Patients per diagnosis level among rows inside the optional inclusive ranges."""
    passing = filter_ranges(clean, {"age": (age_min, age_max), "sex": (sex_min, sex_max)})
    return passing.groupBy(F.col("num").alias("nivel_enfermedad")).agg(F.count(F.lit(1)).alias("pacientes"))


def dashboard_filter_bounds(clean: DataFrame) -> DataFrame:
    """Slider limits: smallest and largest age and sex code."""
    return clean.agg(
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.min("sex").alias("sex_min"),
        F.max("sex").alias("sex_max"),
    )


BOUNDS = ["age_min", "age_max", "sex_min", "sex_max"]
#: Ages are joined by whole years; the first and last bucket also take all ages beyond, and one more takes rows without age.
YOUNGEST, OLDEST, NO_AGE = 0, 120, -1


def _age_bucket(age: str) -> F.Column:
    return F.floor(F.least(F.greatest(F.col(age), F.lit(float(YOUNGEST))), F.lit(float(OLDEST)))).cast("int")


def dashboard_requests_batch(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged filter request: patients per diagnosis level under its ranges.

    Rows are first reduced to a histogram over ``(age, sex, num)``, and
    requests to their distinct bounds.  Each set of bounds is expanded over the
    whole-year age buckets it spans and joined with the histogram on the
    bucket, then the exact inclusive bounds are applied.  So no request is
    compared with every row.  A bound that isn't set lets every row pass, also
    those without a value.
    """
    cells = (
        clean.groupBy("age", "sex", "num")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.when(F.col("age").isNull(), NO_AGE).otherwise(_age_bucket("age")))
    )
    start = F.when(F.col("age_min").isNull(), F.when(F.col("age_max").isNull(), NO_AGE).otherwise(YOUNGEST)).otherwise(_age_bucket("age_min"))
    stop = F.when(F.col("age_max").isNull(), OLDEST).otherwise(_age_bucket("age_max"))
    spans = requests.select(*BOUNDS).distinct().withColumn("bucket", F.explode(F.when(start <= stop, F.sequence(start, stop))))
    age_ok = (F.col("age_min").isNull() | (F.col("age") >= F.col("age_min"))) & (
        F.col("age_max").isNull() | (F.col("age") <= F.col("age_max"))
    )
    sex_ok = (F.col("sex_min").isNull() | (F.col("sex") >= F.col("sex_min"))) & (
        F.col("sex_max").isNull() | (F.col("sex") <= F.col("sex_max"))
    )
    matched = spans.join(cells, "bucket").where(age_ok & sex_ok)
    per_set = matched.groupBy(*BOUNDS, "num").agg(F.sum("n").alias("pacientes"))

    r = requests.select("request_id", *BOUNDS).alias("r")
    s = per_set.alias("s")
    cond = [F.col(f"r.{b}").eqNullSafe(F.col(f"s.{b}")) for b in BOUNDS]
    return r.join(s, cond).select(
        F.col("r.request_id").alias("request_id"),
        F.col("s.num").alias("nivel_enfermedad"),
        F.col("s.pacientes").cast("long").alias("pacientes"),
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder (the saved clean table, built once per folder).

def _clean(spark, folder):
    from .patients import patient_table

    return patient_table(spark, folder)


def dashboard_counters_job(spark, folder: str) -> DataFrame:
    """The four dashboard counters as (metric, value) rows."""
    return dashboard_counters(_clean(spark, folder))


def dashboard_series_job(spark, folder: str) -> DataFrame:
    """Every dashboard chart series as (chart, category, measure, value) rows."""
    return dashboard_series(_clean(spark, folder))


def dashboard_distribution_job(
    spark, folder: str, age_min=None, age_max=None, sex_min=None, sex_max=None
) -> DataFrame:
    """Patients per diagnosis level under optional inclusive age and sex ranges."""
    return dashboard_distribution(_clean(spark, folder), age_min, age_max, sex_min, sex_max)


def dashboard_filter_bounds_job(spark, folder: str) -> DataFrame:
    """Smallest and largest age and sex code, for the dashboard sliders."""
    return dashboard_filter_bounds(_clean(spark, folder))


def dashboard_requests_batch_job(spark, folder: str) -> DataFrame:
    """Patients per diagnosis level for every logged filter request."""
    from ..sources.tables import read_table

    return dashboard_requests_batch(_clean(spark, folder), read_table(spark, folder, "filter_requests"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests.

DASHBOARD_COUNTERS_SQL = f"""
WITH k AS ({KPIS_SQL})
SELECT 'total_pacientes' AS metric, CAST(total_pacientes AS DOUBLE) AS value FROM k
UNION ALL SELECT 'pct_con_enfermedad', pct_con_enfermedad FROM k
UNION ALL SELECT 'edad_promedio', edad_promedio FROM k
UNION ALL SELECT 'colesterol_promedio', colesterol_promedio FROM k
"""

DASHBOARD_SERIES_SQL = CLEAN_TABLE_CTE + f"""
SELECT 'chart_sexo' AS chart, {_SEX} AS category, 'pct_enfermedad' AS measure, {_pct(_CASES)} AS value
FROM clean GROUP BY sex
UNION ALL
SELECT 'chart_cp', {_CP}, 'severidad_promedio', {_mean('num', 2)} FROM clean GROUP BY cp
UNION ALL
SELECT 'chart_chol', {_CHOL}, 'pct_con_enfermedad', {_pct(_CASES)} FROM clean GROUP BY 2
UNION ALL
SELECT 'chart_edad', {_AGE}, 'colesterol_promedio', {_mean('chol', 1)} FROM clean GROUP BY 2
UNION ALL
SELECT 'chart_edad', {_AGE}, 'pacientes', CAST(COUNT(*) AS DOUBLE) FROM clean GROUP BY 2
UNION ALL
SELECT 'chart_edad', {_AGE}, 'con_enfermedad', CAST({_CASES} AS DOUBLE) FROM clean GROUP BY 2
"""

DASHBOARD_DISTRIBUTION_SQL = CLEAN_TABLE_CTE + """
SELECT num AS nivel_enfermedad, COUNT(*) AS pacientes FROM clean GROUP BY num
"""

DASHBOARD_FILTER_BOUNDS_SQL = CLEAN_TABLE_CTE + """
SELECT MIN(age) AS age_min, MAX(age) AS age_max, MIN(sex) AS sex_min, MAX(sex) AS sex_max FROM clean
"""

# Brute force: every request compared with every clean row.
DASHBOARD_REQUESTS_BATCH_SQL = CLEAN_TABLE_CTE + """
SELECT r.request_id, c.num AS nivel_enfermedad, COUNT(*) AS pacientes
FROM filter_requests r JOIN clean c
  ON (r.age_min IS NULL OR c.age >= r.age_min) AND (r.age_max IS NULL OR c.age <= r.age_max)
 AND (r.sex_min IS NULL OR c.sex >= r.sex_min) AND (r.sex_max IS NULL OR c.sex <= r.sex_max)
GROUP BY 1, 2
"""
