"""Jobs over raw exam archives: ingest, quarantine, audits and the cleaning job.

``archive_members`` is read with an explicit schema (no inference).  The
ingest writes parsed rows and rejected lines as two catalog tables; the
cleaning job imputes medians over every valid line (copies of re-uploaded
archives included), exports CSV folders and saves the clean rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import exact_medians, impute
from ..operators.profile import null_counts
from ..operators.scaling import scale_standard
from ..schema import ARCHIVE_MEMBER_SCHEMA, CLINICAL, LABEL
from ..session import run_dir
from ..sources import catalog
from ..sources.archives import classify_lines, is_data_member, member_lines, parse_members, rejected_lines
from ..sources.csv_io import read_csv_inferred, write_csv
from ..sources.zip_archives import read_zip_archives
from . import reports as R

LINE_KEY = ["archive_path", "member_name", "line_no"]
PARSED_TABLE = "archive_exams"
QUARANTINE_TABLE = "archive_quarantine"
CLEAN_TABLE = "archive_exams_clean"


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members of all archives: from the listing ``archive_members`` if ``folder`` has one, else from its ZIP files."""
    listing = f"{folder.rstrip('/')}/archive_members.parquet"
    if catalog.path_exists(spark, listing):
        return spark.read.schema(ARCHIVE_MEMBER_SCHEMA).parquet(listing)
    return read_zip_archives(spark, folder)


def ingest_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Parse data members into typed rows; rejected lines go to a quarantine table."""
    members = archive_members(spark, folder)
    db = catalog.database_for(spark, folder)
    catalog.save_table(rejected_lines(members), db, QUARANTINE_TABLE)
    catalog.save_table(parse_members(members), db, PARSED_TABLE)
    return spark.table(f"`{db}`.`{PARSED_TABLE}`")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line that cannot be parsed, with the reason."""
    return rejected_lines(archive_members(spark, folder))


def archive_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: members, data members, valid, rejected and blank lines."""
    members = archive_members(spark, folder)
    per_archive = members.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(is_data_member(F.col("member_name"))).alias("data_members"),
    )
    lines = classify_lines(member_lines(members)).groupBy("archive_path").agg(
        F.count_if(F.col("status") == "valid").alias("valid_lines"),
        F.count_if(F.col("status").isin("field_count", "bad_value")).alias("bad_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
    )
    out = per_archive.join(lines, "archive_path", "left")
    return out.select(
        "archive_path",
        "members",
        "data_members",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("valid_lines", "bad_lines", "blank_lines")],
    )


def archive_copy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Data members re-uploaded unchanged under a later archive path, with the earliest path.

    Members are keyed by name and a SHA-256 digest plus length of their
    content, so shuffles carry digests, not contents.  The earliest path per
    key is a map-side-combined ``min``; joining it back is an equi-join that
    adaptive execution can split when one member is copied very often.
    """
    members = archive_members(spark, folder).where(is_data_member(F.col("member_name")))
    keys = ["member_name", "digest", "size"]
    keyed = members.select(
        "archive_path",
        "member_name",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.length("content").alias("size"),
    ).dropDuplicates(["archive_path", "member_name"])
    earliest = keyed.groupBy(*keys).agg(F.min("archive_path").alias("original_path"))
    return (
        keyed.join(earliest, keys)
        .where(F.col("archive_path") > F.col("original_path"))
        .select("archive_path", "member_name", "original_path")
    )


def clean_archive_rows(parsed: DataFrame) -> tuple[DataFrame, dict]:
    """Parsed rows with every NULL replaced by its column's exact median (``num`` rounded down)."""
    medians = exact_medians(parsed, CLINICAL)
    if medians[LABEL] is not None:
        medians[LABEL] = math.floor(medians[LABEL])
    return impute(parsed, medians), medians


def clean_archive_exams_job(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """The whole archive cleaning job; returns the saved clean rows.

    Reports null counts before and after imputation (kept as a table next to
    the exports), writes original, clean and z-scored CSV folders, re-reads the
    clean export to confirm it has no nulls, and saves the clean rows.
    """
    export_dir = export_dir or run_dir(spark, "archive_export")
    # Parse once; every later step reads the written rows.
    parse_members(archive_members(spark, folder)).write.mode("overwrite").parquet(f"{export_dir}/parsed")
    parsed = spark.read.parquet(f"{export_dir}/parsed")
    clean, medians = clean_archive_rows(parsed)

    db = catalog.database_for(spark, folder)
    catalog.save_table(clean, db, CLEAN_TABLE)
    clean = spark.table(f"`{db}`.`{CLEAN_TABLE}`")

    before = null_counts(parsed, CLINICAL).withColumnRenamed("null_count", "before")
    after = null_counts(clean, CLINICAL).withColumnRenamed("null_count", "after")
    before.join(after, "column_name").write.mode("overwrite").parquet(f"{export_dir}/null_audit")

    write_csv(parsed, f"{export_dir}/original")
    write_csv(clean, f"{export_dir}/clean")
    write_csv(scale_standard(clean, CLINICAL, keep=[]), f"{export_dir}/normalized")

    allowed = {c for c, v in medians.items() if v is None}
    reread = null_counts(read_csv_inferred(spark, f"{export_dir}/clean")).collect()
    unexpected = [r["column_name"] for r in reread if r["null_count"] > 0 and r["column_name"] not in allowed]
    if unexpected:
        raise ValueError(f"clean archive export still has missing values in {unexpected}")

    return spark.table(f"`{db}`.`{CLEAN_TABLE}`")


def clean_archive_exams(spark: SparkSession, folder: str) -> DataFrame:
    """The archive cleaning job: valid lines with NULLs replaced by exact column medians, exported and saved."""
    return clean_archive_exams_job(spark, folder)


def archive_to_risk_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """From raw archives to prevalence by sex: parse, impute, save, then report."""
    return R.RISK_BY_SEX.apply(clean_archive_exams_job(spark, folder))


# Reference SQL (DuckDB) for the archive parse, written with list functions
# instead of the regular expression used by the Spark job.
_ARCHIVE_LINES_SQL = r"""
WITH m AS (SELECT archive_path, member_name, content FROM archive_members WHERE lower(member_name) LIKE '%.data'),
l AS (
  SELECT archive_path, member_name,
         CAST(generate_subscripts(string_split(content, chr(10)), 1) AS INTEGER) AS line_no,
         unnest(string_split(content, chr(10))) AS raw
  FROM m),
c AS (
  SELECT archive_path, member_name, line_no, regexp_replace(raw, '\r$', '') AS line FROM l),
f AS (
  SELECT *, string_split(line, ',') AS fields FROM c WHERE trim(line, ' ') <> ''),
s AS (
  SELECT *,
    CASE WHEN len(fields) <> 14 THEN 'field_count'
         WHEN list_bool_and(list_transform(fields, lambda x: trim(x, ' ') = '?' OR regexp_full_match(trim(x, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')))
              AND (trim(fields[14], ' ') = '?' OR TRY_CAST(trim(fields[14], ' ') AS DOUBLE) = floor(TRY_CAST(trim(fields[14], ' ') AS DOUBLE)))
         THEN 'valid' ELSE 'bad_value' END AS status
  FROM f)
"""

INGEST_ARCHIVE_MEMBERS_SQL = _ARCHIVE_LINES_SQL + """
SELECT archive_path, member_name, line_no,
""" + ",\n".join(
    f"  CAST(NULLIF(trim(fields[{i + 1}], ' '), '?') AS DOUBLE) AS {c}" for i, c in enumerate(CLINICAL[:-1])
) + """,
  CAST(CAST(NULLIF(trim(fields[14], ' '), '?') AS DOUBLE) AS INTEGER) AS num
FROM s WHERE status = 'valid'
"""

QUARANTINE_BAD_LINES_SQL = _ARCHIVE_LINES_SQL + """
SELECT archive_path, member_name, line_no, line, status AS reason FROM s WHERE status <> 'valid'
"""

ARCHIVE_COPY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT archive_path, member_name, content FROM archive_members WHERE lower(member_name) LIKE '%.data')
SELECT c.archive_path, c.member_name, MIN(o.archive_path) AS original_path
FROM d c JOIN d o ON o.member_name = c.member_name AND o.content = c.content AND o.archive_path < c.archive_path
GROUP BY 1, 2
"""

ARCHIVE_INGEST_SUMMARY_SQL = r"""
WITH lines AS (
  SELECT archive_path,
         regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line
  FROM archive_members WHERE lower(member_name) LIKE '%.data'),
st AS (
  SELECT archive_path,
    CASE WHEN trim(line, ' ') = '' THEN 'blank'
         WHEN len(string_split(line, ',')) <> 14 THEN 'bad'
         WHEN list_bool_and(list_transform(string_split(line, ','), lambda x: trim(x, ' ') = '?' OR regexp_full_match(trim(x, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')))
              AND (trim(string_split(line, ',')[14], ' ') = '?'
                   OR TRY_CAST(trim(string_split(line, ',')[14], ' ') AS DOUBLE) = floor(TRY_CAST(trim(string_split(line, ',')[14], ' ') AS DOUBLE)))
         THEN 'valid' ELSE 'bad' END AS status
  FROM lines),
per_line AS (
  SELECT archive_path, SUM(CASE WHEN status = 'valid' THEN 1 ELSE 0 END) AS valid_lines,
         SUM(CASE WHEN status = 'bad' THEN 1 ELSE 0 END) AS bad_lines, SUM(CASE WHEN status = 'blank' THEN 1 ELSE 0 END) AS blank_lines
  FROM st GROUP BY 1),
per_archive AS (
  SELECT archive_path, COUNT(*) AS members, SUM(CASE WHEN lower(member_name) LIKE '%.data' THEN 1 ELSE 0 END) AS data_members
  FROM archive_members GROUP BY 1)
SELECT a.archive_path, a.members, a.data_members, COALESCE(l.valid_lines, 0) AS valid_lines,
       COALESCE(l.bad_lines, 0) AS bad_lines, COALESCE(l.blank_lines, 0) AS blank_lines
FROM per_archive a LEFT JOIN per_line l ON l.archive_path = a.archive_path
"""

# The valid archive rows with NULLs replaced by column medians (num rounded down).
CLEAN_ARCHIVE_EXAMS_SQL = (
    "WITH parsed AS (" + INGEST_ARCHIVE_MEMBERS_SQL + "), med AS (SELECT "
    + ", ".join(f"median({c}) AS {c}" for c in CLINICAL[:-1])
    + ", floor(median(num)) AS num FROM parsed) SELECT parsed.archive_path, parsed.member_name, parsed.line_no, "
    + ", ".join(f"coalesce(parsed.{c}, med.{c}) AS {c}" for c in CLINICAL[:-1])
    + ", CAST(coalesce(parsed.num, med.num) AS INTEGER) AS num FROM parsed CROSS JOIN med"
)

ARCHIVE_TO_RISK_BY_SEX_SQL = (
    "WITH clean AS (" + CLEAN_ARCHIVE_EXAMS_SQL + ") SELECT CASE WHEN sex = 1 THEN 'Hombre' ELSE 'Mujer' END AS sexo, "
    "COUNT(*) AS total, CAST(SUM(CASE WHEN num > 0 THEN 1 ELSE 0 END) AS BIGINT) AS con_enfermedad, "
    "CAST((2000 * SUM(CASE WHEN num > 0 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS pct_enfermedad "
    "FROM clean GROUP BY sex"
)
