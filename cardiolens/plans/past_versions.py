"""Exams in earlier versions: as a model run saw them, and after faulty deliveries are withdrawn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CLINICAL, KEY, VERSION_ORDER
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import read_table
from .patients import CURRENT_EXAM_RECORDS_SQL, current_records, exam_records

#: The period of the faulty export: from its start up to, but not including, its end.
FAULTY_EXPORT = (dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1))
CURRENT_TABLE = "current_exams"


def versions_as_scored(predictions: DataFrame, exams: DataFrame) -> DataFrame:
    """Each prediction with the exam's newest version among those delivered until it was scored.

    ``outdated`` says whether a newer version has come since. A prediction
    whose exam wasn't delivered by then keeps its row, without exam values.
    Repeated predictions of a run for one exam count once.
    """
    scored = predictions.groupBy("model_run", KEY).agg(F.min(F.struct("scored_at", "label", "prediction")).alias("_p")).select("model_run", KEY, "_p.*")
    # Copies of a delivered line go first, so that no exam meets its predictions more often than it has versions.
    versions = exams.select(KEY, *VERSION_ORDER, *CLINICAL).dropDuplicates([KEY, *VERSION_ORDER])
    version = F.struct(*VERSION_ORDER, *CLINICAL)
    prediction = ["model_run", KEY, "scored_at", "label", "prediction"]
    known = scored.join(versions, KEY, "left").groupBy(*prediction).agg(
        F.coalesce(F.max(F.col("file_ts") > F.col("scored_at")), F.lit(False)).alias("outdated"),
        F.max(F.when(F.col("file_ts") <= F.col("scored_at"), version)).alias("_v"),
    )
    return known.select(*prediction, "outdated", "_v.source_file", "_v.source_line", *(f"_v.{c}" for c in CLINICAL))


def exams_as_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored exam as it was known when the model run scored it."""
    return versions_as_scored(read_table(spark, folder, "model_predictions"), exam_records(spark, folder))


def withdraw(spark: SparkSession, exams: DataFrame, database: str, table: str, withdrawn: Column) -> DataFrame:
    """Take the rows of ``exams`` for which ``withdrawn`` holds back out of the saved table of current records.

    A record whose current version is withdrawn returns to its newest version
    among the other rows, or disappears if there is none. All others stay as
    they are. Returns one row per changed record. A second withdrawal finds
    nothing to change and leaves the table alone.
    """
    name, path = f"`{database}`.`{table}`", run_dir(spark, "withdrawn")
    stored = spark.table(name)
    hit = stored.where(withdrawn).select(KEY, F.col("source_file").alias("withdrawn_file"))
    hit.write.parquet(f"{path}/hit")
    hit = spark.read.parquet(f"{path}/hit")
    current_records(exams.where(~withdrawn).join(hit, KEY, "left_semi")).write.parquet(f"{path}/restored")
    restored = spark.read.schema(exams.schema).parquet(f"{path}/restored")
    if not hit.isEmpty():
        catalog.save_table(stored.where(~withdrawn).unionByName(restored), database, table)
    after = restored.select(KEY, F.col("source_file").alias("restored_file"), F.col("source_line").alias("restored_line"))
    action = F.when(F.col("restored_file").isNull(), "removed").otherwise("restored").alias("action")
    return hit.join(after, KEY, "left").select(KEY, "withdrawn_file", action, "restored_file", "restored_line")


def withdraw_deliveries(spark: SparkSession, folder: str, period: tuple[dt.datetime, dt.datetime] = FAULTY_EXPORT) -> DataFrame:
    """Save the current records as a table, take back all deliveries of ``period`` there, and list the changed records."""
    exams, db = exam_records(spark, folder), catalog.database_for(spark, folder)
    catalog.save_table(current_records(exams), db, CURRENT_TABLE)
    start, end = (F.lit(at.isoformat(" ")).cast("timestamp_ntz") for at in period)
    return withdraw(spark, exams, db, CURRENT_TABLE, (F.col("file_ts") >= start) & (F.col("file_ts") < end))


# The same in DuckDB.
EXAMS_AS_SCORED_SQL = f"""
WITH p AS (SELECT DISTINCT model_run, record_id, scored_at, label, prediction FROM model_predictions),
cur AS ({CURRENT_EXAM_RECORDS_SQL}),
ranked AS (
  SELECT p.model_run, p.record_id, e.* EXCLUDE (record_id),
         row_number() OVER (PARTITION BY p.model_run, p.record_id ORDER BY e.file_ts DESC, e.source_file DESC, e.source_line DESC) AS place
  FROM p JOIN exam_records e ON e.record_id = p.record_id AND e.file_ts <= p.scored_at)
SELECT p.*, coalesce(cur.file_ts > p.scored_at, false) AS outdated, r.source_file, r.source_line, {", ".join(f"r.{c}" for c in CLINICAL)}
FROM p LEFT JOIN ranked r ON r.model_run = p.model_run AND r.record_id = p.record_id AND r.place = 1
LEFT JOIN cur ON cur.record_id = p.record_id
"""

WITHDRAW_DELIVERIES_SQL = """
WITH marked AS (SELECT *, file_ts >= TIMESTAMP '2025-01-01' AND file_ts < TIMESTAMP '2025-07-01' AS withdrawn FROM exam_records),
before AS (
  SELECT * FROM marked
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1),
after AS (
  SELECT * FROM marked WHERE NOT withdrawn
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1)
SELECT b.record_id, b.source_file AS withdrawn_file, CASE WHEN a.record_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       a.source_file AS restored_file, a.source_line AS restored_line
FROM before b LEFT JOIN after a ON a.record_id = b.record_id WHERE b.withdrawn
"""
