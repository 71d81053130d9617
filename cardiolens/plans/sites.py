"""Per-site reports and delivery audits.

Sites are few (tens) but very uneven: one site can hold a large share of all
rows.  Every report here aggregates per site with partial aggregation before
the shuffle, so a hot site is combined map-side; the site dimension table is
joined only after aggregation, when both sides are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dimensions as D
from ..functions.expressions import half_up_mean_sql, half_up_ratio_sql, prevalence_sql
from ..operators.versions import dealt_out
from ..schema import CLINICAL, FEATURES
from ..sources.tables import read_table
from .patients import current_records, patient_table, exam_records

LATE_AFTER_SECONDS = 30 * 24 * 3600
_MICROS = 1_000_000
#: One task counts so many delivered lines without much memory.
LINES_PER_TASK = 500_000


def delay_micros() -> F.Column:
    """``file_ts - exam_ts`` in microseconds (timestamps without time zone)."""
    return F.expr("timestampdiff(MICROSECOND, exam_ts, file_ts)")


def site_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Patients, prevalence and mean age per site, with the site's trimmed name and country."""
    clean = patient_table(spark, folder)
    per_site = clean.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("pacientes"),
        F.expr(f"CAST(SUM(CASE WHEN {D.ILL_PREDICATE} THEN 1 ELSE 0 END) AS BIGINT)").alias("con_enfermedad"),
        F.expr(prevalence_sql(D.ILL_PREDICATE)).alias("pct_con_enfermedad"),
        F.expr(half_up_mean_sql("age", 1)).alias("edad_promedio"),
    )
    sites = read_table(spark, folder, "collection_sites").select(
        "site_code", F.trim(F.col("site_name")).alias("site_name"), "country_code"
    )
    return per_site.join(sites, "site_code", "left").select(
        "site_code", "site_name", "country_code", "pacientes", "con_enfermedad", "pct_con_enfermedad", "edad_promedio"
    )


def monthly_prevalence_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Exams and prevalence per site and calendar month of the exam."""
    clean = patient_table(spark, folder)
    return clean.groupBy("site_code", F.trunc(F.to_date("exam_ts"), "month").alias("exam_month")).agg(
        F.count(F.lit(1)).alias("pacientes"),
        F.expr(f"CAST(SUM(CASE WHEN {D.ILL_PREDICATE} THEN 1 ELSE 0 END) AS BIGINT)").alias("con_enfermedad"),
        F.expr(prevalence_sql(D.ILL_PREDICATE)).alias("pct_con_enfermedad"),
    )


def late_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, delivered lines, lines delivered more than 30 days after the exam, and the longest delay."""
    lines = exam_records(spark, folder).select("site_code", "source_file", "source_line", "file_ts", "exam_ts")
    # Rows equal in (source_file, source_line) are copies of one delivered line.
    lines = lines.dropDuplicates(["source_file", "source_line"]).withColumn("delay", delay_micros())
    out = lines.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("delay") > F.lit(LATE_AFTER_SECONDS * _MICROS)).alias("late"),
        F.max("delay").alias("max_delay"),
    )
    return out.select(
        "site_code",
        "delivered",
        "late",
        F.expr(half_up_ratio_sql("late", "delivered", 1)).alias("late_pct"),
        F.expr(f"CAST(max_delay DIV {86400 * _MICROS} AS INT)").alias("max_delay_days"),
    )


def _lines_per_record(raw: DataFrame) -> DataFrame:
    """Delivered rows and distinct lines of each site's records."""
    per_line = raw.groupBy("site_code", "record_id", "source_file", "source_line").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("site_code", "record_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"))


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: raw rows, distinct lines, records, repeated rows and corrected records.

    Three aggregation levels: line, record and site. A large table is first
    dealt out by record, so that a task counts the lines of a bounded number
    of rows, however many there are in all. Only records with very many rows
    are combined before the shuffle instead, so none reaches one task whole.
    """
    raw = exam_records(spark, folder).select("site_code", "record_id", "source_file", "source_line")
    per_record = reduce(DataFrame.unionByName, map(_lines_per_record, dealt_out(raw, "record_id", LINES_PER_TASK)))
    out = per_record.groupBy("site_code").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.sum("lines").cast("long").alias("distinct_lines"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lines") > 1).alias("corrected_records"),
    )
    return out.select(
        "site_code",
        "raw_rows",
        "distinct_lines",
        "records",
        (F.col("raw_rows") - F.col("distinct_lines")).alias("repeated_rows"),
        "corrected_records",
    )


def approx_quartiles_by_site(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each clinical column per site (rank error about 1/accuracy)."""
    current = current_records(exam_records(spark, folder), "site_code", *FEATURES)
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEATURES)
    long = current.selectExpr("site_code", f"stack({len(FEATURES)}, {pairs}) AS (column_name, value)").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    out = long.groupBy("site_code", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    )
    return out.select(
        "site_code", "column_name", "n", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75")
    )


def approx_distinct_records(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct records per site."""
    return exam_records(spark, folder).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("record_id", rsd).alias("approx_records"),
    )


def delivery_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: delivery files, files whose line numbers have gaps, and the missing line count.

    A file's missing lines are the numbers between its first and last
    delivered line that never arrived.  Lines are counted once however often
    they were delivered.  Two aggregations: per file (partial aggregation of
    the line numbers), then per site over one row per file.
    """
    raw = exam_records(spark, folder).select("site_code", "source_file", "source_line")
    per_file = raw.groupBy("site_code", "source_file").agg(
        F.count_distinct("source_line").alias("lines"),
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
    )
    per_file = per_file.withColumn("missing", F.col("last_line") - F.col("first_line") + 1 - F.col("lines"))
    return per_file.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("missing") > 0).alias("files_with_gaps"),
        F.sum("missing").cast("long").alias("missing_lines"),
    )


def site_data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site ranking its data quality for follow-up.

    Delivery side (every raw row): rows, repeated rows, corrected records,
    late lines and their share.  Content side (current records): missing
    clinical values (NULL or NaN) and their share of all clinical cells, and
    coded values outside their documented codes.  Each side is one grouped
    pass with map-side combining; the per-site results are joined at the end.
    """
    from ..schema import DOCUMENTED_CODES

    delivery = duplicate_audit(spark, folder).join(late_delivery_audit(spark, folder), "site_code", "full")
    current = current_records(exam_records(spark, folder), "site_code", *CLINICAL)
    missing = sum(
        (F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), 1).otherwise(0) for c in CLINICAL), F.lit(0)
    )
    offending = sum(
        (
            F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) & ~F.col(c).cast("double").isin(codes), 1).otherwise(0)
            for c, codes in DOCUMENTED_CODES.items()
        ),
        F.lit(0),
    )
    content = current.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("current_records"),
        F.sum(missing).cast("long").alias("missing_values"),
        F.sum(offending).cast("long").alias("offending_codes"),
    )
    out = delivery.join(content, "site_code", "full")
    return out.select(
        "site_code",
        "raw_rows",
        "current_records",
        "repeated_rows",
        "corrected_records",
        F.col("late").alias("late_lines"),
        "late_pct",
        "missing_values",
        F.expr(half_up_ratio_sql("missing_values", f"current_records * {len(CLINICAL)}", 2)).alias("missing_pct"),
        "offending_codes",
    )


def corrected_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per corrected record and clinical column: the first delivered value and the current one.

    The first and the newest version of every record come from one grouped
    ``min``/``max`` over structs led by the version order (combined map-side,
    one shuffle on ``record_id``).  Records delivered in one version only are
    dropped, and of the others only columns whose value changed are listed
    (NULL and NaN compare equal to themselves).
    """
    from ..schema import VERSION_ORDER

    raw = exam_records(spark, folder)
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c).cast("double").alias(c) for c in CLINICAL], "site_code")
    ends = raw.groupBy("record_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = ends.where(
        F.struct(*[F.col(f"first.{c}") for c in VERSION_ORDER]) != F.struct(*[F.col(f"last.{c}") for c in VERSION_ORDER])
    )
    pairs = ", ".join(f"'{c}', first.`{c}`, last.`{c}`" for c in CLINICAL)
    long = changed.selectExpr("record_id", "last.site_code", f"stack({len(CLINICAL)}, {pairs}) AS (column_name, first_value, current_value)")
    return long.where(~F.col("first_value").eqNullSafe(F.col("current_value")))


DELIVERY_GAP_AUDIT_SQL = """
WITH per_file AS (
  SELECT site_code, source_file, max(source_line) - min(source_line) + 1 - COUNT(DISTINCT source_line) AS missing
  FROM exam_records GROUP BY site_code, source_file)
SELECT site_code, COUNT(*) AS files, SUM(CASE WHEN missing > 0 THEN 1 ELSE 0 END) AS files_with_gaps,
       SUM(missing) AS missing_lines
FROM per_file GROUP BY site_code
"""

LATE_DELIVERY_AUDIT_SQL = """
WITH lines AS (SELECT DISTINCT site_code, source_file, source_line, file_ts, exam_ts FROM exam_records),
d AS (SELECT site_code, epoch_us(file_ts) - epoch_us(exam_ts) AS delay FROM lines)
SELECT site_code, COUNT(*) AS delivered, SUM(CASE WHEN delay > 2592000000000 THEN 1 ELSE 0 END) AS late,
       CAST((2000 * SUM(CASE WHEN delay > 2592000000000 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS late_pct,
       CAST(trunc(MAX(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM d GROUP BY site_code
"""

DUPLICATE_AUDIT_SQL = """
WITH per_record AS (
  SELECT site_code, record_id, COUNT(*) AS rows, COUNT(DISTINCT (source_file, source_line)) AS lines
  FROM exam_records GROUP BY site_code, record_id)
SELECT site_code, SUM(rows) AS raw_rows, SUM(lines) AS distinct_lines, COUNT(*) AS records,
       SUM(rows) - SUM(lines) AS repeated_rows, SUM(CASE WHEN lines > 1 THEN 1 ELSE 0 END) AS corrected_records
FROM per_record GROUP BY site_code
"""


def _site_sql() -> tuple[str, str]:
    from .patients import CLEAN_TABLE_CTE
    from .reports import _CASES, _mean, _pct

    site_risk = CLEAN_TABLE_CTE + f"""
SELECT c.site_code, trim(s.site_name, ' ') AS site_name, s.country_code, c.pacientes, c.con_enfermedad,
       c.pct_con_enfermedad, c.edad_promedio
FROM (SELECT site_code, COUNT(*) AS pacientes, CAST({_CASES} AS BIGINT) AS con_enfermedad,
             {_pct(_CASES)} AS pct_con_enfermedad, {_mean('age', 1)} AS edad_promedio
      FROM clean GROUP BY site_code) c
LEFT JOIN collection_sites s ON s.site_code = c.site_code
"""
    monthly = CLEAN_TABLE_CTE + f"""
SELECT site_code, CAST(date_trunc('month', exam_ts) AS DATE) AS exam_month, COUNT(*) AS pacientes,
       CAST({_CASES} AS BIGINT) AS con_enfermedad, {_pct(_CASES)} AS pct_con_enfermedad
FROM clean GROUP BY 1, 2
"""
    return site_risk, monthly


SITE_RISK_SUMMARY_SQL, MONTHLY_PREVALENCE_BY_SITE_SQL = _site_sql()

SITE_DATA_QUALITY_SCORECARD_SQL = f"""
WITH dup AS ({DUPLICATE_AUDIT_SQL}), late AS ({LATE_DELIVERY_AUDIT_SQL}),
cur AS (
  SELECT * FROM exam_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1),
content AS (
  SELECT site_code, COUNT(*) AS current_records,
         SUM({" + ".join(f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 1 ELSE 0 END" for c in ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal", "num"])}) AS missing_values,
         SUM((CASE WHEN sex NOT IN (0, 1) THEN 1 ELSE 0 END) + (CASE WHEN cp NOT IN (1, 2, 3, 4) THEN 1 ELSE 0 END)
             + (CASE WHEN fbs NOT IN (0, 1) THEN 1 ELSE 0 END) + (CASE WHEN exang NOT IN (0, 1) THEN 1 ELSE 0 END)
             + (CASE WHEN num NOT IN (0, 1, 2, 3, 4) THEN 1 ELSE 0 END)) AS offending_codes
  FROM cur GROUP BY site_code)
SELECT COALESCE(dup.site_code, late.site_code, content.site_code) AS site_code, dup.raw_rows, content.current_records,
       dup.repeated_rows, dup.corrected_records, late.late AS late_lines, late.late_pct, content.missing_values,
       CAST((2 * content.missing_values * 10000 + content.current_records * 14) // (2 * content.current_records * 14) AS DOUBLE) / 100 AS missing_pct,
       content.offending_codes
FROM dup FULL JOIN late ON late.site_code = dup.site_code FULL JOIN content ON content.site_code = COALESCE(dup.site_code, late.site_code)
"""

CORRECTED_VALUE_AUDIT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY file_ts, source_file, source_line) AS first_rank,
            row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) AS last_rank
  FROM exam_records),
f AS (SELECT * FROM ranked WHERE first_rank = 1), l AS (SELECT * FROM ranked WHERE last_rank = 1),
pairs AS (
  SELECT l.record_id, l.site_code, u.column_name, u.first_value, u.current_value
  FROM f JOIN l ON f.record_id = l.record_id
       AND (f.file_ts, f.source_file, f.source_line) <> (l.file_ts, l.source_file, l.source_line)
  CROSS JOIN LATERAL (VALUES
    ('age', f.age, l.age), ('sex', f.sex, l.sex), ('cp', f.cp, l.cp), ('trestbps', f.trestbps, l.trestbps),
    ('chol', f.chol, l.chol), ('fbs', f.fbs, l.fbs), ('restecg', f.restecg, l.restecg), ('thalach', f.thalach, l.thalach),
    ('exang', f.exang, l.exang), ('oldpeak', f.oldpeak, l.oldpeak), ('slope', f.slope, l.slope), ('ca', f.ca, l.ca),
    ('thal', f.thal, l.thal), ('num', CAST(f.num AS DOUBLE), CAST(l.num AS DOUBLE))) AS u(column_name, first_value, current_value))
SELECT * FROM pairs WHERE first_value IS DISTINCT FROM current_value
"""
