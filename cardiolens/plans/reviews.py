"""Reviews of measured values and delivery times over all exams.

They point out single exams with extreme values, sites that measure unlike
all others, and how long exams take to arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quantiles import exact_quantiles
from ..operators.running import group_quantiles, running_totals
from ..operators.versions import latest_versions
from ..schema import FEATURES, KEY, VERSION_ORDER
from ..session import run_dir
from .patients import CURRENT_EXAM_RECORDS_SQL, current_records, exam_records
from .sites import delay_micros

#: Columns whose extreme values are reviewed.
REVIEWED = ["age", "chol", "trestbps", "thalach"]
#: How many interquartile ranges a value may lie outside the quartiles.
FENCE = 1.5
DELAY_SHARES = {"median_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def long_values(exams: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """``keep``, column_name and value for every present value; NULL and NaN are missing."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return exams.selectExpr(*keep, f"stack({len(columns)}, {pairs}) AS (column_name, value)").where("value IS NOT NULL AND NOT isnan(value)")


def outlier_review(spark: SparkSession, folder: str) -> DataFrame:
    """Current exams with a value far outside the quartiles of its column, one row per exam and column.

    Values count as delivered, zeros included. The fences lie 1.5 times the
    distance of the quartiles below the lower and above the upper one.
    """
    path = run_dir(spark, "reviewed_exams")
    current_records(exam_records(spark, folder), "site_code", *REVIEWED).write.parquet(path)
    current = spark.read.parquet(path)

    quartiles = exact_quantiles(current, REVIEWED, [0.25, 0.75])
    fences = [(c, low - FENCE * (high - low), high + FENCE * (high - low)) for c, (low, high) in quartiles.items() if low is not None]
    limits = spark.createDataFrame(fences, "column_name string, low_fence double, high_fence double")
    values = long_values(current, REVIEWED, KEY, "site_code").join(F.broadcast(limits), "column_name")
    return values.where("value < low_fence OR value > high_fence").select(KEY, "site_code", "column_name", "value", "low_fence", "high_fence")


def distribution_shift(values: DataFrame) -> DataFrame:
    """How far each site's values of a column are distributed from all other sites' values.

    ``values`` has site_code, column_name and value. The result has one row
    per site and column with values at this site and elsewhere: their number
    n, the greatest difference between the two shares of values up to some
    number (the two-sample Kolmogorov-Smirnov distance), and that number.

    Between two of its own values a site's share stands still while the
    others' share only grows. So the difference is greatest at one of the
    site's values or at the next smaller value that any site has.
    """
    path = run_dir(values.sparkSession, "value_counts")
    values.groupBy("column_name", "site_code", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = values.sparkSession.read.parquet(path)
    everywhere = running_totals(counts.groupBy("column_name", "value").agg(F.sum("n").alias("all")), ["column_name"], "value", ["all"])
    own = running_totals(counts, ["column_name", "site_code"], "value", ["n"]).drop("previous")
    sizes = own.groupBy("column_name", "site_code").agg(F.max("upto_n").alias("size"))
    totals = sizes.groupBy("column_name").agg(F.sum("size").alias("total"))
    both = own.join(everywhere, ["column_name", "value"]).join(sizes.join(totals, "column_name").where("total > size"), ["column_name", "site_code"])

    here, anywhere = F.col("upto_n"), F.col("upto_all")
    apart = lambda mine, every: F.abs(mine / F.col("size") - (every - mine) / (F.col("total") - F.col("size")))
    at = F.struct(apart(here, anywhere).alias("shift"), F.col("value"))
    below = F.struct(apart(here - F.col("n"), anywhere - F.col("all")).alias("shift"), F.coalesce("previous", "value").alias("value"))
    # Below the smallest value of all, both shares are 0 and ``at`` is greater.
    greatest = F.max(F.greatest(at, below)).alias("most")
    return both.groupBy("site_code", "column_name", F.col("size").alias("n")).agg(greatest).select(
        "site_code", "column_name", "n", F.col("most.shift").alias("shift"), F.col("most.value").alias("at_value")
    )


def site_measurement_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and clinical column, how unlike all other sites the current exams' values are distributed."""
    return distribution_shift(long_values(current_records(exam_records(spark, folder), "site_code", *FEATURES), FEATURES, "site_code"))


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of the time from exam to first delivery in seconds, per site and for all (site_code NULL).

    Only a record's first delivered line counts, not its corrections and
    copies. The delay is negative where the exam is dated after the delivery.
    """
    exams = exam_records(spark, folder).select(KEY, *VERSION_ORDER, "exam_ts", "site_code")
    delays = latest_versions(exams, KEY, VERSION_ORDER, pick=F.min).select("site_code", delay_micros().alias("delay"))
    # Each delay counts for its site and for the whole network.
    scopes = F.explode(F.array(F.struct(F.lit(False).alias("whole"), "site_code"), F.struct(F.lit(True).alias("whole"), F.lit("").alias("site_code"))))
    dealt = delays.select(scopes.alias("of"), "delay").select("of.whole", "of.site_code", "delay")
    found = group_quantiles(dealt, ["whole", "site_code"], "delay", DELAY_SHARES)
    return found.select(F.when(~F.col("whole"), F.col("site_code")).alias("site_code"), F.col("n").alias("records"), *((F.col(c) / 1_000_000).alias(c) for c in DELAY_SHARES))


# The same in DuckDB.
OUTLIER_REVIEW_SQL = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT record_id, site_code, '{c}' AS column_name, {c} AS value FROM cur WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in REVIEWED)}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75 FROM long GROUP BY 1),
fences AS (SELECT column_name, q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence FROM q)
SELECT record_id, site_code, column_name, value, low_fence, high_fence
FROM long JOIN fences USING (column_name) WHERE value < low_fence OR value > high_fence
"""

DELIVERY_DELAYS_SQL = """
WITH first AS (
  SELECT site_code, epoch_us(file_ts) - epoch_us(exam_ts) AS delay FROM exam_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts, source_file, source_line) = 1)
SELECT site_code, COUNT(*) AS records, quantile_cont(CAST(delay AS DOUBLE), 0.5) / 1000000 AS median_s,
       quantile_cont(CAST(delay AS DOUBLE), 0.9) / 1000000 AS p90_s, quantile_cont(CAST(delay AS DOUBLE), 0.99) / 1000000 AS p99_s
FROM first GROUP BY GROUPING SETS ((site_code), ())
"""

# Every site against the others at every value that occurs; at_value isn't unique, so it is left out.
SITE_MEASUREMENT_SHIFT_SQL = f"""
WITH cur AS ({CURRENT_EXAM_RECORDS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT site_code, '{c}' AS column_name, {c} AS value FROM cur WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)}),
sites AS (SELECT site_code, column_name, COUNT(*) AS n FROM long GROUP BY ALL),
per_value AS (
  SELECT s.site_code, s.column_name, s.n, l.value,
         SUM(CASE WHEN l.site_code = s.site_code THEN 1 ELSE 0 END) AS own, COUNT(*) AS every
  FROM sites s JOIN long l USING (column_name) GROUP BY ALL),
upto AS (
  SELECT site_code, column_name, n, SUM(own) OVER w AS own, SUM(every) OVER w AS every, SUM(every) OVER (PARTITION BY site_code, column_name) AS total
  FROM per_value WINDOW w AS (PARTITION BY site_code, column_name ORDER BY value))
SELECT site_code, column_name, n, MAX(abs(own / n - (every - own) / (total - n))) AS shift
FROM upto WHERE total > n GROUP BY site_code, column_name, n
"""
