"""Cohort reports and dashboard views over the clean patient table.

Each report is a :class:`~cardiolens.operators.summary.Summary`: one grouped
aggregation (partial aggregates before a shuffle on a handful of keys), then
a projection that labels the groups.  Reports that group by a raw code and
label afterwards (sex, chest-pain type) keep unknown codes as their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dimensions as D
from ..functions.expressions import q
from ..operators import summary as S
from ..operators.cohort import top_k_per_group
from ..sources import catalog
from .patients import CLEAN_TABLE, CLEAN_TABLE_CTE, patient_table

ILL = D.ILL_PREDICATE


def _keep(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, q(n)) for n in names)


SEVERITY_DISTRIBUTION = S.Summary(
    keys=(("nivel_enfermedad", q("num")),),
    measures=(S.rows("pacientes"),),
    order=("nivel_enfermedad",),
)

MEANS_BY_DIAGNOSIS = S.Summary(
    keys=(("diagnostico", D.diagnosis_sql()),),
    measures=(
        S.rows("pacientes"),
        S.mean_half_up("edad_promedio", "age", 1),
        S.mean_half_up("colesterol_promedio", "chol", 1),
        S.mean_half_up("presion_promedio", "trestbps", 1),
        S.mean_half_up("frecuencia_max_promedio", "thalach", 1),
    ),
)

RISK_BY_SEX = S.Summary(
    keys=(("sex", q("sex")),),
    measures=(S.rows("total"), S.count_if("con_enfermedad", ILL), S.prevalence("pct_enfermedad", ILL)),
    output=(("sexo", D.sex_label_sql()),) + _keep("total", "con_enfermedad", "pct_enfermedad"),
)

CHEST_PAIN_SEVERITY = S.Summary(
    keys=(("tipo_dolor_pecho", q("cp")),),
    measures=(
        S.rows("pacientes"),
        S.mean_half_up("severidad_promedio", "num", 2),
        S.prevalence("pct_con_enfermedad", ILL),
    ),
    order=("severidad_promedio DESC", "tipo_dolor_pecho"),
)

AGE_BANDS = S.Summary(
    keys=(("grupo_edad", D.age_band_sql()),),
    measures=(
        S.rows("pacientes"),
        S.mean_half_up("colesterol_promedio", "chol", 1),
        S.count_if("con_enfermedad", ILL),
    ),
    order=("grupo_edad",),
)

HIGH_RISK_GROUPS = S.Summary(
    keys=(("sex", q("sex")), ("cp", q("cp"))),
    measures=(S.rows("total"), S.mean_half_up("chol_promedio", "chol", 1)),
    where=ILL,
    having="total > 5",
    order=("chol_promedio DESC", "sex", "cp"),
)


def _stats(prefix: str, col: str) -> tuple[S.Measure, ...]:
    return (
        S.minimum(f"{prefix}_min", col),
        S.maximum(f"{prefix}_max", col),
        S.mean_half_up(f"{prefix}_promedio", col, 1),
        S.stddev_half_up(f"{prefix}_desviacion", col, 1),
    )


DESCRIPTIVE_STATS = S.Summary(
    keys=(),
    measures=_stats("edad", "age") + _stats("chol", "chol") + _stats("presion", "trestbps") + _stats("frecuencia", "thalach"),
)

CHOLESTEROL_RISK = S.Summary(
    keys=(("categoria_colesterol", D.cholesterol_band_sql()),),
    measures=(
        S.rows("pacientes"),
        S.mean_half_up("severidad_promedio", "num", 2),
        S.prevalence("pct_con_enfermedad", ILL),
    ),
    order=(D.cholesterol_order_sql(q("categoria_colesterol")),),
)

PRESSURE_RISK = S.Summary(
    keys=(("categoria_presion", D.pressure_band_sql()),),
    measures=(
        S.rows("pacientes"),
        S.mean_half_up("severidad_promedio", "num", 2),
        S.prevalence("pct_con_enfermedad", ILL),
    ),
    order=(D.pressure_order_sql(q("categoria_presion")),),
)

COHORT_CROSS_TAB = S.Summary(
    keys=(
        ("grupo_edad", D.age_band_sql()),
        ("sexo", D.sex_label_sql()),
        ("categoria_colesterol", D.cholesterol_band_sql()),
    ),
    measures=(S.rows("pacientes"), S.count_if("con_enfermedad", ILL), S.prevalence("pct_con_enfermedad", ILL)),
)

# --- dashboard views -------------------------------------------------------

KPIS = S.Summary(
    keys=(),
    measures=(
        S.rows("total_pacientes"),
        S.prevalence("pct_con_enfermedad", ILL),
        S.mean_half_up("edad_promedio", "age", 1),
        S.mean_half_up("colesterol_promedio", "chol", 1),
    ),
)

VIEW_SEVERITY_DISTRIBUTION = S.Summary(
    keys=(("nivel_enfermedad", q("num")),),
    measures=(S.rows("pacientes"),),
)

VIEW_MEANS_BY_DIAGNOSIS = S.Summary(
    keys=(("diagnostico", D.diagnosis_sql()),),
    measures=MEANS_BY_DIAGNOSIS.measures[1:],
)

VIEW_RISK_BY_SEX = RISK_BY_SEX

VIEW_CHEST_PAIN_SEVERITY = S.Summary(
    keys=(("cp", q("cp")),),
    measures=(S.rows("pacientes"), S.mean_half_up("severidad_promedio", "num", 2)),
    output=(("tipo_dolor_pecho", D.chest_pain_label_sql()),) + _keep("pacientes", "severidad_promedio"),
)

VIEW_AGE_BANDS = S.Summary(
    keys=AGE_BANDS.keys,
    measures=AGE_BANDS.measures,
    order=(D.age_band_order_sql(q("grupo_edad")),),
)

VIEW_CHOLESTEROL_RISK = S.Summary(
    keys=CHOLESTEROL_RISK.keys,
    measures=(S.rows("pacientes"), S.prevalence("pct_con_enfermedad", ILL)),
    order=CHOLESTEROL_RISK.order,
)

VIEW_PRESSURE_RISK = S.Summary(
    keys=PRESSURE_RISK.keys,
    measures=(S.rows("pacientes"), S.prevalence("pct_con_enfermedad", ILL)),
    order=PRESSURE_RISK.order,
)

# Published view names and their definitions.
DASHBOARD_VIEWS = {
    "vw_indicadores": KPIS,
    "vw_distribucion_diagnostico": VIEW_SEVERITY_DISTRIBUTION,
    "vw_promedios_por_diagnostico": VIEW_MEANS_BY_DIAGNOSIS,
    "vw_riesgo_por_sexo": VIEW_RISK_BY_SEX,
    "vw_dolor_pecho_severidad": VIEW_CHEST_PAIN_SEVERITY,
    "vw_edad_grupo": VIEW_AGE_BANDS,
    "vw_riesgo_colesterol": VIEW_CHOLESTEROL_RISK,
    "vw_riesgo_presion": VIEW_PRESSURE_RISK,
}


def top_cholesterol(clean: DataFrame, k: int = 3) -> DataFrame:
    """Rows with cholesterol rank at most ``k`` within each diagnosis level (ties kept)."""
    ranked = top_k_per_group(clean, "num", F.col("chol").desc_nulls_last(), k, "ranking_colesterol")
    return ranked.select("age", "chol", "trestbps", "num", "ranking_colesterol")


def mean_heart_rate_by_pain_type(clean: DataFrame) -> DataFrame:
    """Unrounded mean ``thalach`` per non-null chest-pain code."""
    return (
        clean.where(F.col("cp").isNotNull())
        .groupBy("cp")
        .agg(F.avg("thalach").alias("mean_thalach"))
        .orderBy("cp")
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder.  They read the saved clean table (built once per
# folder by ``patient_table``), so each report scans only its columns.


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return patient_table(spark, folder)


def report_severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per diagnosis level, ascending."""
    return SEVERITY_DISTRIBUTION.apply(_clean(spark, folder))


def report_means_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy against ill patients on age, cholesterol, pressure and heart rate."""
    return MEANS_BY_DIAGNOSIS.apply(_clean(spark, folder))


def report_risk_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Disease prevalence per raw sex code, labelled by sex."""
    return RISK_BY_SEX.apply(_clean(spark, folder))


def report_chest_pain_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean severity and prevalence per chest-pain code, most severe first."""
    return CHEST_PAIN_SEVERITY.apply(_clean(spark, folder))


def report_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Patients, mean cholesterol and ill patients per age band, in label order."""
    return AGE_BANDS.apply(_clean(spark, folder))


def report_high_risk_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Among ill patients, (sex, cp) groups of more than five by mean cholesterol."""
    return HIGH_RISK_GROUPS.apply(_clean(spark, folder))


def report_top_cholesterol(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest cholesterol ranks within each diagnosis level, ties kept."""
    return top_cholesterol(_clean(spark, folder))


def report_descriptive_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row of extremes, means and deviations of four measurements."""
    return DESCRIPTIVE_STATS.apply(_clean(spark, folder))


def report_cholesterol_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Severity and prevalence per cholesterol band, in band order."""
    return CHOLESTEROL_RISK.apply(_clean(spark, folder))


def report_pressure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Severity and prevalence per blood-pressure band, in band order."""
    return PRESSURE_RISK.apply(_clean(spark, folder))


def cohort_cross_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence over every present combination of age band, sex and cholesterol band."""
    return COHORT_CROSS_TAB.apply(_clean(spark, folder))


def mean_heart_rate_by_pain_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean maximum heart rate per chest-pain code."""
    return mean_heart_rate_by_pain_type(_clean(spark, folder))


def view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: four headline figures in one row."""
    return KPIS.apply(_clean(spark, folder))


def view_severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: patients per diagnosis level, one row per level."""
    return VIEW_SEVERITY_DISTRIBUTION.apply(_clean(spark, folder))


def view_means_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: clinical means of healthy and ill patients."""
    return VIEW_MEANS_BY_DIAGNOSIS.apply(_clean(spark, folder))


def view_risk_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: prevalence per raw sex code, labelled by sex."""
    return VIEW_RISK_BY_SEX.apply(_clean(spark, folder))


def view_chest_pain_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: patients and mean severity per chest-pain code, with readable labels."""
    return VIEW_CHEST_PAIN_SEVERITY.apply(_clean(spark, folder))


def view_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: patients, mean cholesterol and ill patients per age band, in age order."""
    return VIEW_AGE_BANDS.apply(_clean(spark, folder))


def view_cholesterol_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: patients and prevalence per cholesterol band."""
    return VIEW_CHOLESTEROL_RISK.apply(_clean(spark, folder))


def view_pressure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: patients and prevalence per blood-pressure band."""
    return VIEW_PRESSURE_RISK.apply(_clean(spark, folder))


def publish_dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace the eight dashboard views over ``patients_clean``; report their sizes.

    The views are permanent catalog views whose text reads the saved table,
    so any SQL client of the catalog sees the same figures.
    """
    patient_table(spark, folder)
    db = catalog.database_for(spark, folder)
    source = f"`{db}`.`{CLEAN_TABLE}`"
    for name, spec in DASHBOARD_VIEWS.items():
        catalog.publish_view(spark, db, name, spec.sql(source))
    # One query over all eight views: each count reads the view as a client would.
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM `{db}`.`{name}`" for name in DASHBOARD_VIEWS
    )
    return spark.sql(counts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for tests.  Each statement starts from the
# raw ``exam_records`` table through the clean-table CTE.




def _pct(cases: str, total: str = "COUNT(*)") -> str:
    return f"CAST((2000 * ({cases}) + ({total})) // (2 * ({total})) AS DOUBLE) / 10"


def _mean(col: str, d: int) -> str:
    s = f"SUM(CAST(ROUND({col} * 100000000) AS HUGEINT))"
    n = f"COUNT({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * CAST((2 * abs({s}) * {10**d} + {n} * 100000000) "
        f"// ({n} * 200000000) AS DOUBLE) / {10**d} END"
    )


_CASES = "SUM(CASE WHEN num > 0 THEN 1 ELSE 0 END)"
_DIAG = "CASE WHEN num = 0 THEN 'Sin enfermedad' ELSE 'Con enfermedad' END"
_SEX = "CASE WHEN sex = 1 THEN 'Hombre' ELSE 'Mujer' END"
_AGE = "CASE WHEN age < 45 THEN '<45' WHEN age BETWEEN 45 AND 59 THEN '45-59' ELSE '60+' END"
_CHOL = "CASE WHEN chol < 200 THEN 'Normal' WHEN chol < 240 THEN 'Límite' ELSE 'Alto' END"
_PRES = "CASE WHEN trestbps < 120 THEN 'Normal' WHEN trestbps < 140 THEN 'Elevada' ELSE 'Hipertensión' END"
_CP = (
    "CASE WHEN cp = 1 THEN 'Angina típica' WHEN cp = 2 THEN 'Angina atípica' "
    "WHEN cp = 3 THEN 'Dolor no anginoso' ELSE 'Asintomático' END"
)

SEVERITY_DISTRIBUTION_SQL = CLEAN_TABLE_CTE + "SELECT num AS nivel_enfermedad, COUNT(*) AS pacientes FROM clean GROUP BY num"

MEANS_BY_DIAGNOSIS_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_DIAG} AS diagnostico, COUNT(*) AS pacientes, {_mean('age', 1)} AS edad_promedio,
       {_mean('chol', 1)} AS colesterol_promedio, {_mean('trestbps', 1)} AS presion_promedio,
       {_mean('thalach', 1)} AS frecuencia_max_promedio
FROM clean GROUP BY 1"""

RISK_BY_SEX_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_SEX} AS sexo, COUNT(*) AS total, CAST({_CASES} AS BIGINT) AS con_enfermedad, {_pct(_CASES)} AS pct_enfermedad
FROM clean GROUP BY sex"""

CHEST_PAIN_SEVERITY_SQL = CLEAN_TABLE_CTE + f"""
SELECT cp AS tipo_dolor_pecho, COUNT(*) AS pacientes, {_mean('num', 2)} AS severidad_promedio,
       {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY cp"""

AGE_BANDS_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_AGE} AS grupo_edad, COUNT(*) AS pacientes, {_mean('chol', 1)} AS colesterol_promedio,
       CAST({_CASES} AS BIGINT) AS con_enfermedad
FROM clean GROUP BY 1"""

HIGH_RISK_GROUPS_SQL = CLEAN_TABLE_CTE + f"""
SELECT sex, cp, COUNT(*) AS total, {_mean('chol', 1)} AS chol_promedio
FROM clean WHERE num > 0 GROUP BY sex, cp HAVING COUNT(*) > 5"""

TOP_CHOLESTEROL_SQL = CLEAN_TABLE_CTE + """
SELECT age, chol, trestbps, num, CAST(ranking_colesterol AS INTEGER) AS ranking_colesterol FROM (
  SELECT age, chol, trestbps, num, rank() OVER (PARTITION BY num ORDER BY chol DESC NULLS LAST) AS ranking_colesterol
  FROM clean) WHERE ranking_colesterol <= 3"""


def _stats_sql(prefix: str, col: str) -> str:
    return (
        f"MIN({col}) AS {prefix}_min, MAX({col}) AS {prefix}_max, {_mean(col, 1)} AS {prefix}_promedio, "
        f"CAST(ROUND(CAST(STDDEV_SAMP({col}) AS DECIMAL(38,12)), 1) AS DOUBLE) AS {prefix}_desviacion"
    )


DESCRIPTIVE_STATS_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_stats_sql('edad', 'age')}, {_stats_sql('chol', 'chol')}, {_stats_sql('presion', 'trestbps')},
       {_stats_sql('frecuencia', 'thalach')}
FROM clean"""

CHOLESTEROL_RISK_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_CHOL} AS categoria_colesterol, COUNT(*) AS pacientes, {_mean('num', 2)} AS severidad_promedio,
       {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1"""

PRESSURE_RISK_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_PRES} AS categoria_presion, COUNT(*) AS pacientes, {_mean('num', 2)} AS severidad_promedio,
       {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1"""

COHORT_CROSS_TAB_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_AGE} AS grupo_edad, {_SEX} AS sexo, {_CHOL} AS categoria_colesterol, COUNT(*) AS pacientes,
       CAST({_CASES} AS BIGINT) AS con_enfermedad, {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1, 2, 3"""

KPIS_SQL = CLEAN_TABLE_CTE + f"""
SELECT COUNT(*) AS total_pacientes, CASE WHEN COUNT(*) = 0 THEN NULL ELSE {_pct(_CASES)} END AS pct_con_enfermedad,
       {_mean('age', 1)} AS edad_promedio, {_mean('chol', 1)} AS colesterol_promedio
FROM clean"""

VIEW_MEANS_BY_DIAGNOSIS_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_DIAG} AS diagnostico, {_mean('age', 1)} AS edad_promedio, {_mean('chol', 1)} AS colesterol_promedio,
       {_mean('trestbps', 1)} AS presion_promedio, {_mean('thalach', 1)} AS frecuencia_max_promedio
FROM clean GROUP BY 1"""

VIEW_CHEST_PAIN_SEVERITY_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_CP} AS tipo_dolor_pecho, COUNT(*) AS pacientes, {_mean('num', 2)} AS severidad_promedio
FROM clean GROUP BY cp"""

VIEW_CHOLESTEROL_RISK_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_CHOL} AS categoria_colesterol, COUNT(*) AS pacientes, {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1"""

VIEW_PRESSURE_RISK_SQL = CLEAN_TABLE_CTE + f"""
SELECT {_PRES} AS categoria_presion, COUNT(*) AS pacientes, {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1"""

MEAN_HEART_RATE_BY_PAIN_TYPE_SQL = CLEAN_TABLE_CTE + """
SELECT cp, AVG(thalach) AS mean_thalach FROM clean WHERE cp IS NOT NULL GROUP BY cp"""

# Rows each published dashboard view returns.
PUBLISH_DASHBOARD_VIEWS_SQL = CLEAN_TABLE_CTE + f"""
SELECT 'vw_indicadores' AS view_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'vw_distribucion_diagnostico', (SELECT COUNT(*) FROM (SELECT num FROM clean GROUP BY num))
UNION ALL SELECT 'vw_promedios_por_diagnostico', (SELECT COUNT(*) FROM (SELECT {_DIAG} FROM clean GROUP BY 1))
UNION ALL SELECT 'vw_riesgo_por_sexo', (SELECT COUNT(*) FROM (SELECT sex FROM clean GROUP BY sex))
UNION ALL SELECT 'vw_dolor_pecho_severidad', (SELECT COUNT(*) FROM (SELECT cp FROM clean GROUP BY cp))
UNION ALL SELECT 'vw_edad_grupo', (SELECT COUNT(*) FROM (SELECT {_AGE} FROM clean GROUP BY 1))
UNION ALL SELECT 'vw_riesgo_colesterol', (SELECT COUNT(*) FROM (SELECT {_CHOL} FROM clean GROUP BY 1))
UNION ALL SELECT 'vw_riesgo_presion', (SELECT COUNT(*) FROM (SELECT {_PRES} FROM clean GROUP BY 1))
"""
