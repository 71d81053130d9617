"""Evaluation of stored classifier runs (``model_predictions``).

Rows without a label are left out and exact repeats count once: a record is
scored once per run, and the table promises that rows equal in
``(model_run, record_id)`` are copies, so de-duplicating on that key is
enough (a hash aggregate that combines copies map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..schema import VERSION_ORDER
from ..sources.tables import read_table
from .patients import CURRENT_EXAM_RECORDS_SQL, current_records, exam_records

RUN = ["model_run"]


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled predictions, one row per (model_run, record_id)."""
    preds = read_table(spark, folder, "model_predictions")
    return preds.where(F.col("label").isNotNull()).dropDuplicates(["model_run", "record_id"])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows and accuracy (half to even, three decimals) per model run."""
    return M.accuracy(scored_rows(spark, folder), RUN, digits=3)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted class per model run, every cell present."""
    return M.confusion_matrix(M.cell_counts(scored_rows(spark, folder), RUN), RUN)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per run, with the summary rows."""
    return M.classification_report(M.cell_counts(scored_rows(spark, folder), RUN), RUN)


def _with_current(spark: SparkSession, folder: str, preds: DataFrame) -> DataFrame:
    current = current_records(exam_records(spark, folder), "num").select(
        "record_id", F.col("num").alias("current_num")
    )
    return preds.join(current, "record_id")


def accuracy_against_current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Re-score each run against the current (corrected) diagnosis of its exams."""
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["model_run", "record_id"])
    joined = _with_current(spark, folder, preds).where(F.col("current_num").isNotNull())
    return joined.groupBy("model_run").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("label").isNull() | (F.col("label") != F.col("current_num"))).alias("changed"),
        (F.count_if(F.col("prediction") == F.col("current_num")) / F.count(F.lit(1))).alias("accuracy"),
    )


def compare_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """For every two runs the exams that both scored, by which of them matches the current diagnosis.

    Each exam gathers its runs once, and exams with the same runs and results
    are counted together. Pairs of runs come from those few patterns, so the
    predictions are never joined to themselves.
    """
    exams = exam_records(spark, folder).select("record_id", *VERSION_ORDER, "num")
    truth = current_records(exams).where(F.col("num").isNotNull()).select("record_id", "num")
    scores = read_table(spark, folder, "model_predictions").select("model_run", "record_id", "prediction").dropDuplicates(["model_run", "record_id"])
    judged = scores.join(truth, "record_id").select("record_id", F.struct(F.col("model_run").alias("run"), (F.col("prediction") == F.col("num")).alias("right")).alias("score"))
    patterns = judged.groupBy("record_id").agg(F.array_sort(F.collect_list("score")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    pairs = patterns.select("n", F.explode("a").alias("a"), F.col("a").alias("others")).select("n", "a", F.explode("others").alias("b")).where("a.run < b.run")
    both = lambda a, b: F.coalesce(F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("n"))), F.lit(0)).cast("long")
    return pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.sum("n").alias("shared"),
        both(True, True).alias("both_right"),
        both(True, False).alias("only_a_right"),
        both(False, True).alias("only_b_right"),
        both(False, False).alias("both_wrong"),
    )


COMPARE_MODEL_RUNS_SQL = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL}),
scored AS (
  SELECT DISTINCT p.model_run, p.record_id, p.prediction = c.num AS hit
  FROM model_predictions p JOIN cur c USING (record_id) WHERE c.num IS NOT NULL)
SELECT a.model_run AS run_a, b.model_run AS run_b, COUNT(*) AS shared,
       COUNT(*) FILTER (a.hit AND b.hit) AS both_right, COUNT(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       COUNT(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, COUNT(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM scored a JOIN scored b ON a.record_id = b.record_id AND a.model_run < b.model_run GROUP BY ALL
"""


def accuracy_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each run per collecting site of the scored exams.

    The site of each current record is read from the saved clean table (one
    row per current record), so only two columns are scanned and no
    de-duplication of the raw exam rows is repeated.
    """
    from .patients import patient_table

    sites = patient_table(spark, folder).select("record_id", "site_code")
    joined = scored_rows(spark, folder).join(sites, "record_id")
    out = joined.groupBy("model_run", "site_code").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    return out.withColumn("accuracy", F.col("correct") / F.col("scored"))


def prediction_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per model run, exam month and class: how often the run predicted it and how often it is the current diagnosis.

    Predictions (one per run and record) are joined to the current version of
    their exam; each joined row contributes one predicted count to its
    predicted class and, when the current diagnosis is known, one actual count
    to that class.  A single grouped sum then gives both distributions.
    """
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["model_run", "record_id"])
    current = current_records(exam_records(spark, folder), "exam_ts", "num").select(
        "record_id", F.trunc(F.to_date("exam_ts"), "month").alias("exam_month"), F.col("num").alias("current_num")
    )
    joined = preds.join(current, "record_id")
    contributions = joined.select(
        "model_run",
        "exam_month",
        F.explode(
            F.array(
                F.struct(F.col("prediction").alias("class"), F.lit(1).alias("predicted"), F.lit(0).alias("actual")),
                F.struct(F.col("current_num").alias("class"), F.lit(0).alias("predicted"), F.lit(1).alias("actual")),
            )
        ).alias("c"),
    ).select("model_run", "exam_month", "c.*").where(F.col("class").isNotNull())
    return contributions.groupBy("model_run", "exam_month", "class").agg(
        F.sum("predicted").cast("long").alias("predicted"), F.sum("actual").cast("long").alias("actual")
    )


ACCURACY_SQL = """
WITH kept AS (SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL)
SELECT model_run, COUNT(*) AS scored,
       CAST(round_even(CAST(SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / COUNT(*), 3) AS DOUBLE) AS accuracy
FROM kept GROUP BY model_run
"""

CONFUSION_MATRIX_SQL = """
WITH kept AS (SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL),
classes AS (SELECT DISTINCT model_run, label AS c FROM kept UNION SELECT DISTINCT model_run, prediction FROM kept),
cells AS (SELECT model_run, label AS actual, prediction AS predicted, COUNT(*) AS n FROM kept GROUP BY ALL)
SELECT a.model_run, a.c AS actual, p.c AS predicted, COALESCE(cells.n, 0) AS n
FROM classes a JOIN classes p ON a.model_run = p.model_run
LEFT JOIN cells ON cells.model_run = a.model_run AND cells.actual = a.c AND cells.predicted = p.c
"""

_CURRENT_SQL = """
SELECT * FROM exam_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1
"""

ACCURACY_AGAINST_CURRENT_LABELS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM model_predictions), cur AS ({_CURRENT_SQL})
SELECT p.model_run, COUNT(*) AS scored,
       SUM(CASE WHEN p.label IS NULL OR p.label <> cur.num THEN 1 ELSE 0 END) AS changed,
       SUM(CASE WHEN p.prediction = cur.num THEN 1 ELSE 0 END) / COUNT(*) AS accuracy
FROM p JOIN cur ON cur.record_id = p.record_id WHERE cur.num IS NOT NULL GROUP BY p.model_run
"""

ACCURACY_BY_SITE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL), cur AS ({_CURRENT_SQL})
SELECT p.model_run, cur.site_code, COUNT(*) AS scored, SUM(CASE WHEN p.label = p.prediction THEN 1 ELSE 0 END) AS correct,
       SUM(CASE WHEN p.label = p.prediction THEN 1 ELSE 0 END) / COUNT(*) AS accuracy
FROM p JOIN cur ON cur.record_id = p.record_id GROUP BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = """
WITH kept AS (SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL),
classes AS (SELECT DISTINCT model_run, label AS c FROM kept UNION SELECT DISTINCT model_run, prediction FROM kept),
stats AS (
  SELECT cl.model_run, cl.c,
         SUM(CASE WHEN k.label = cl.c AND k.prediction = cl.c THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN k.prediction = cl.c THEN 1 ELSE 0 END) AS pred,
         SUM(CASE WHEN k.label = cl.c THEN 1 ELSE 0 END) AS sup
  FROM classes cl JOIN kept k ON k.model_run = cl.model_run GROUP BY 1, 2),
m AS (SELECT model_run, c, tp, sup, CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS p,
             CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r FROM stats),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
SELECT model_run, CAST(c AS VARCHAR) AS row_label, p AS precision, r AS recall, f1, sup AS support FROM f
UNION ALL SELECT model_run, 'accuracy', NULL, NULL, SUM(tp) / SUM(sup), SUM(sup) FROM f GROUP BY 1
UNION ALL SELECT model_run, 'macro avg', AVG(p), AVG(r), AVG(f1), SUM(sup) FROM f GROUP BY 1
UNION ALL SELECT model_run, 'weighted avg', SUM(p * sup) / SUM(sup), SUM(r * sup) / SUM(sup), SUM(f1 * sup) / SUM(sup), SUM(sup)
FROM f GROUP BY 1
"""

PREDICTION_DRIFT_BY_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM model_predictions), cur AS ({_CURRENT_SQL}),
j AS (SELECT p.model_run, CAST(date_trunc('month', cur.exam_ts) AS DATE) AS exam_month, p.prediction, cur.num
      FROM p JOIN cur ON cur.record_id = p.record_id),
c AS (SELECT model_run, exam_month, prediction AS class, 1 AS predicted, 0 AS actual FROM j
      UNION ALL SELECT model_run, exam_month, num, 0, 1 FROM j WHERE num IS NOT NULL)
SELECT model_run, exam_month, class, SUM(predicted) AS predicted, SUM(actual) AS actual FROM c GROUP BY 1, 2, 3
"""
