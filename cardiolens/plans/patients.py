"""From delivered exam rows to the clean patient table that every report reads.

* :func:`current_records` keeps the newest delivered version of each record
  (latest ``file_ts``, then ``source_file``, then ``source_line``).
* :func:`clean_patients` turns NaN into NULL and fills each clinical column
  with its exact median over the current records (``num`` rounded down).
* :func:`clean_patient_table_job` is the full job: it also saves the catalog
  table ``patients_clean`` and exports original, clean and z-scored CSV
  folders, re-reading the clean export to check that it holds no nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import exact_medians, impute, nan_to_null
from ..operators.profile import null_counts
from ..operators.scaling import scale_standard
from ..operators.versions import latest_versions
from ..schema import CLEAN_COLUMNS, CLINICAL, KEY, LABEL, VERSION_ORDER
from ..session import run_dir
from ..sources import catalog
from ..sources.csv_io import read_csv_inferred, write_csv
from ..sources.tables import read_snapshot, read_table, upsert_latest

CLEAN_TABLE = "patients_clean"


def exam_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_records")


def current_records(exams: DataFrame, *columns: str) -> DataFrame:
    """One row per record_id: its newest delivered version, unchanged.

    With ``columns``, only record_id and these; no others are read and shuffled.
    """
    if not columns:
        return latest_versions(exams, KEY, VERSION_ORDER)
    rest = [c for c in columns if c not in VERSION_ORDER]
    return latest_versions(exams.select(KEY, *VERSION_ORDER, *rest), KEY, VERSION_ORDER).select(KEY, *columns)


def clinical_medians(current: DataFrame) -> dict[str, float | None]:
    """Exact medians of the 14 clinical columns, ``num``'s rounded down."""
    medians = exact_medians(current, CLINICAL)
    if medians[LABEL] is not None:
        medians[LABEL] = math.floor(medians[LABEL])
    return medians


def clean_patients(current: DataFrame, medians: dict[str, float | None] | None = None) -> DataFrame:
    """Current records with NaN as NULL and NULLs replaced by the column medians."""
    current = nan_to_null(current, CLINICAL)
    if medians is None:
        medians = clinical_medians(current)
    return impute(current.select(*CLEAN_COLUMNS), medians)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean patient table computed from ``exam_records`` in ``folder``."""
    return clean_patients(materialized_current(spark, folder))


def materialized_current(spark: SparkSession, folder: str, scratch: str | None = None) -> DataFrame:
    """Current records written once to the shared folder and read back.

    Jobs that read the current records several times (medians, then the
    imputed rows; or training, then scoring) use this copy instead of
    repeating the de-duplication shuffle over the raw table.
    """
    scratch = scratch or run_dir(spark, "current_records")
    current_records(exam_records(spark, folder)).write.mode("overwrite").parquet(scratch)
    return spark.read.parquet(scratch)


def current_exam_records_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert every delivered row into a keyed target and read back the current versions.

    The upsert itself keeps the newest version per ``record_id`` (one
    de-duplication shuffle over the delivered rows and any existing rows of
    the touched key buckets).
    """
    target = target or run_dir(spark, "current_exam_records")
    upsert_latest(spark, target, exam_records(spark, folder), KEY, VERSION_ORDER)
    return read_snapshot(spark, target)


def save_clean_table(spark: SparkSession, folder: str, clean: DataFrame, built_from: str) -> str:
    """Save the clean table as ``patients_clean`` in the folder's database; returns its name."""
    db = catalog.database_for(spark, folder)
    catalog.save_table(clean, db, CLEAN_TABLE, built_from)
    return f"`{db}`.`{CLEAN_TABLE}`"


def verify_export(spark: SparkSession, path: str) -> DataFrame:
    """Null counts per column of a CSV export, read back with inferred types."""
    return null_counts(read_csv_inferred(spark, path))


def clean_patient_table_job(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Build, export, verify and save the clean table; returns the saved table.

    The current records are resolved once and written to the run folder;
    the medians, the saved table and the three CSV exports all read that copy
    instead of repeating the de-duplication shuffle.
    """
    export_dir = export_dir or run_dir(spark, "patients_export")
    built_from = catalog.input_fingerprint(spark, exam_records(spark, folder))
    current = nan_to_null(materialized_current(spark, folder, f"{export_dir}/current"), CLINICAL)
    medians = clinical_medians(current)

    name = save_clean_table(spark, folder, clean_patients(current, medians), built_from)
    clean = spark.table(name)

    write_csv(current.select(*CLEAN_COLUMNS), f"{export_dir}/original")
    write_csv(clean, f"{export_dir}/clean")
    write_csv(scale_standard(clean, CLINICAL, keep=[KEY]), f"{export_dir}/normalized")

    # Only a column that had no value at all may still hold nulls after imputation.
    allowed = {c for c, v in medians.items() if v is None}
    bad = [r["column_name"] for r in verify_export(spark, f"{export_dir}/clean").collect() if r["null_count"] > 0]
    unexpected = [c for c in bad if c not in allowed]
    if unexpected:
        raise ValueError(f"clean export still has missing values in {unexpected}")
    return clean


def ensure_patient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save ``patients_clean`` only when the catalog lacks it, then serve it."""
    db = catalog.database_for(spark, folder)
    catalog.ensure_table(spark, db, CLEAN_TABLE, lambda: clean_table(spark, folder), exam_records(spark, folder))
    return spark.table(f"`{db}`.`{CLEAN_TABLE}`")


def patient_table(spark: SparkSession, folder: str) -> DataFrame:
    """The saved ``patients_clean``, rebuilt first if exam files were added or changed since."""
    db = catalog.database_for(spark, folder)
    catalog.refresh_table(spark, db, CLEAN_TABLE, exam_records(spark, folder), lambda: clean_patients(materialized_current(spark, folder)))
    return spark.table(f"`{db}`.`{CLEAN_TABLE}`")


def verify_clean_export(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Write the clean table as CSV, re-read the written files and count missing values."""
    export_dir = export_dir or run_dir(spark, "clean_export")
    write_csv(clean_table(spark, folder), f"{export_dir}/clean")
    return verify_export(spark, f"{export_dir}/clean")


def code_domain_audit(current: DataFrame, codes: dict[str, list[float]]) -> DataFrame:
    """Per coded column, every present value outside its documented codes with its row count."""
    # One scan: every row is unpivoted into (column, value) pairs, then only
    # offending values are kept and counted (partial aggregation before the shuffle).
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in codes)
    long = current.selectExpr(f"stack({len(codes)}, {pairs}) AS (column_name, value)")
    valid = F.lit(False)
    for c, allowed in codes.items():
        valid = valid | ((F.col("column_name") == c) & F.col("value").isin(allowed))
    offending = long.where(F.col("value").isNotNull() & ~F.isnan("value") & ~valid)
    return offending.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for tests: the same results computed by a
# different engine over the raw ``exam_records`` table.

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CURRENT_EXAM_RECORDS_SQL = """
SELECT * FROM exam_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1
"""

# Common table expressions ending in ``clean``: the clean patient table.
CLEAN_TABLE_CTE = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL}),
nn AS (SELECT record_id, site_code, exam_ts, {', '.join(_nan_null(c) for c in CLINICAL[:-1])}, num FROM cur),
med AS (SELECT {', '.join(f'median({c}) AS {c}' for c in CLINICAL[:-1])}, floor(median(num)) AS num FROM nn),
clean AS (
  SELECT nn.record_id, nn.site_code, nn.exam_ts,
         {', '.join(f'coalesce(nn.{c}, med.{c}) AS {c}' for c in CLINICAL[:-1])},
         CAST(coalesce(nn.num, med.num) AS INTEGER) AS num
  FROM nn CROSS JOIN med)
"""

CLEAN_PATIENT_TABLE_SQL = CLEAN_TABLE_CTE + "SELECT * FROM clean"

COLUMN_MEDIANS_SQL = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL})
SELECT * FROM (VALUES {', '.join(f"('{c}', (SELECT median(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) FROM cur))" if c != LABEL else f"('{c}', (SELECT CAST(median(num) AS DOUBLE) FROM cur))" for c in CLINICAL)}) AS t(column_name, median)
"""

CODE_DOMAIN_AUDIT_SQL = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL}),
long AS (
  SELECT 'sex' AS column_name, sex AS value FROM cur WHERE sex IS NOT NULL AND NOT isnan(sex) AND sex NOT IN (0, 1)
  UNION ALL SELECT 'cp', cp FROM cur WHERE cp IS NOT NULL AND NOT isnan(cp) AND cp NOT IN (1, 2, 3, 4)
  UNION ALL SELECT 'fbs', fbs FROM cur WHERE fbs IS NOT NULL AND NOT isnan(fbs) AND fbs NOT IN (0, 1)
  UNION ALL SELECT 'exang', exang FROM cur WHERE exang IS NOT NULL AND NOT isnan(exang) AND exang NOT IN (0, 1)
  UNION ALL SELECT 'num', CAST(num AS DOUBLE) FROM cur WHERE num IS NOT NULL AND num NOT BETWEEN 0 AND 4)
SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder.

def current_exam_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every exam record, upserted into a keyed target table."""
    return current_exam_records_job(spark, folder)


def clean_patient_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full cleaning job; returns the saved ``patients_clean`` table."""
    return clean_patient_table_job(spark, folder)


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each clinical column and the label over current records."""
    medians = exact_medians(materialized_current(spark, folder), CLINICAL)
    return spark.createDataFrame([(c, medians[c]) for c in CLINICAL], "column_name string, median double")


def code_domain_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Present values of coded columns outside their documented codes, with counts."""
    from ..schema import DOCUMENTED_CODES

    return code_domain_audit(current_records(exam_records(spark, folder), *DOCUMENTED_CODES), DOCUMENTED_CODES)
