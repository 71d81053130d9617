"""The dashboard's headline figures as they stood at the end of each past month.

A version of an exam counts from the month of its delivery until the month
that brings the next one. So every change of an exam adds one to the count of
its new value and takes one from that of its old value. Summed up to a month,
these changes say how often each value stood in the clean table then, which
gives medians and means without building that table again for every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import half_up_ratio_sql, half_up_units_sql, units_sql
from ..operators.cleaning import nan_to_null
from ..schema import KEY, LABEL, VERSION_ORDER
from .patients import CURRENT_EXAM_RECORDS_SQL, exam_records
from .reports import _CASES, _mean, _pct

MEASURED = ["age", "chol", LABEL]


def value_changes(exams: DataFrame) -> DataFrame:
    """``(month, column_name, value, change)``: by how many exams each value gains or loses in a month.

    A missing value is NULL here, so the changes of one column sum up to the
    number of exams. The rows of an exam meet once, by its key.
    """
    rows = nan_to_null(exams, MEASURED).select(
        KEY, F.trunc(F.col("file_ts").cast("date"), "month").alias("month"),
        F.struct(*VERSION_ORDER, *(F.col(c).cast("double").alias(c) for c in MEASURED)).alias("version"),
    )
    latest = rows.repartition(KEY).groupBy(KEY, "month").agg(F.max("version").alias("now"))
    by_time = Window.partitionBy(KEY).orderBy("month")
    both = latest.withColumn("before", F.lag("now").over(by_time))
    gains = [F.struct(F.lit(c).alias("column_name"), F.col(f"now.{c}").alias("value"), F.lit(1).alias("change")) for c in MEASURED]
    losses = [F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("value"), F.lit(-1).alias("change")) for c in MEASURED]
    changes = F.when(F.col("before").isNull(), F.array(*gains)).otherwise(F.array(*gains, *losses))
    return both.select("month", F.explode(changes).alias("of")).groupBy("month", "of.column_name", "of.value").agg(F.sum("of.change").alias("change"))


def standing_counts(changes: DataFrame, months: DataFrame) -> DataFrame:
    """``(month, column_name, value, n)``: how often each value stood in the table at the end of each of ``months``."""
    every = months.agg(F.array_sort(F.collect_set("month")).alias("months"))
    later = changes.crossJoin(F.broadcast(every)).select(
        F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("at"), "column_name", "value", "change"
    )
    return later.groupBy(F.col("at").alias("month"), "column_name", "value").agg(F.sum("change").alias("n")).where("n > 0")


def month_statistics(counts: DataFrame) -> DataFrame:
    """Per month and column: exams, missing values, the sum of present values in exact units, positive values, and the median."""
    of_column = Window.partitionBy("month", "column_name")
    upto = of_column.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    # NULL sorts first and counts as nothing.
    placed = counts.withColumns({"upto": F.sum(present).over(upto), "present": F.sum(present).over(of_column)})
    middle = lambda place: F.min(F.when(F.col("value").isNotNull() & (F.col("upto") >= place), F.col("value")))
    return placed.groupBy("month", "column_name").agg(
        F.sum("n").alias("exams"),
        (F.sum("n") - F.max("present")).alias("missing"),
        F.expr(f"SUM({units_sql('value')} * n)").alias("units"),
        F.sum(F.when(F.col("value") > 0, F.col("n")).otherwise(0)).alias("positive"),
        ((middle(F.floor((F.col("present") + 1) / 2)) + middle(F.ceil((F.col("present") + 1) / 2))) / 2).alias("median"),
    )


def headline_figures(statistics: DataFrame) -> DataFrame:
    """The figures of each month, with missing values counted as the month's median."""
    one = lambda c: F.max(F.when(F.col("column_name") == c, F.struct("exams", "missing", "units", "positive", "median"))).alias(c)
    wide = statistics.groupBy("month").agg(*(one(c) for c in MEASURED))

    def mean(c: str) -> str:
        known = f"({c}.exams - IF({c}.median IS NULL, {c}.missing, 0))"
        filled = f"(COALESCE({c}.units, 0) + {c}.missing * COALESCE({units_sql('median').replace('`median`', f'{c}.median')}, 0))"
        return half_up_units_sql(filled, known, 1)

    ill = f"({LABEL}.positive + IF(FLOOR({LABEL}.median) > 0, {LABEL}.missing, 0))"
    return wide.selectExpr(
        "month AS delivery_month",
        f"{LABEL}.exams AS total_pacientes",
        f"{half_up_ratio_sql(ill, f'{LABEL}.exams', 1)} AS pct_con_enfermedad",
        f"{mean('age')} AS edad_promedio",
        f"{mean('chol')} AS colesterol_promedio",
    )


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures as known at the end of each month with deliveries, corrections included from their own month on."""
    exams = exam_records(spark, folder)
    months = exams.select(F.trunc(F.col("file_ts").cast("date"), "month").alias("month")).distinct()
    return headline_figures(month_statistics(standing_counts(value_changes(exams), months)))


# The same in DuckDB, with the clean table built anew for every month.
KPI_HISTORY_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', file_ts) AS DATE) AS delivery_month FROM exam_records),
cur AS (
  SELECT m.delivery_month, e.* FROM months m JOIN exam_records e ON e.file_ts < m.delivery_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.delivery_month, record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1),
known AS (SELECT delivery_month, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(chol) THEN NULL ELSE chol END AS chol, num FROM cur),
med AS (SELECT delivery_month, median(age) AS age, median(chol) AS chol, floor(median(num)) AS num FROM known GROUP BY 1),
clean AS (
  SELECT k.delivery_month, coalesce(k.age, med.age) AS age, coalesce(k.chol, med.chol) AS chol, coalesce(k.num, med.num) AS num
  FROM known k JOIN med USING (delivery_month))
SELECT delivery_month, COUNT(*) AS total_pacientes, {_pct(_CASES)} AS pct_con_enfermedad,
       {_mean('age', 1)} AS edad_promedio, {_mean('chol', 1)} AS colesterol_promedio
FROM clean GROUP BY delivery_month
"""
