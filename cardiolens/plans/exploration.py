"""Profiling and exploration of the exam tables.

Raw-table audits (schema, missing values) read ``exam_records`` as
delivered; the statistics, scaled tables, plot data and correlation read the
clean patient table.  Plot data stays one row per patient and distributed:
these are the tables behind scatter and line charts, not pictures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as P
from ..operators.fill import fill
from ..operators.scaling import minmax_expr, minmax_stats, scale_minmax, scale_standard, standard_stats, zscore_expr
from ..schema import CLINICAL, FEATURES, KEY, LABEL
from ..session import ensure_checkpoint_dir
from ..sources import catalog
from .patients import current_records, patient_table, exam_records


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return patient_table(spark, folder)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the clean patient table."""
    return P.table_shape(_clean(spark, folder))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and present-value count of each raw exam column."""
    return P.profile_schema(exam_records(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL or NaN) per raw exam column."""
    return P.null_counts(exam_records(spark, folder))


def columns_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw exam columns that have missing values, with their counts."""
    return P.columns_with_nulls(exam_records(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each clinical column."""
    return P.describe(_clean(spark, folder), CLINICAL)


def value_counts_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per non-null diagnosis level, ordered by level."""
    return P.value_counts(_clean(spark, folder), LABEL, "n")


def preview_records(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the clean table (a plain limit: no sort, no full scan)."""
    return _clean(spark, folder).limit(n)


def zscore_patients(spark: SparkSession, folder: str) -> DataFrame:
    """All 14 clean columns standardized with the population deviation."""
    return scale_standard(_clean(spark, folder), CLINICAL, keep=[KEY])


def minmax_patients(spark: SparkSession, folder: str) -> DataFrame:
    """All 14 clean columns rescaled to [0, 1]."""
    return scale_minmax(_clean(spark, folder), CLINICAL, keep=[KEY])


def scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, standardized and min-max cholesterol side by side, in one projection."""
    clean = _clean(spark, folder)
    mean, sd = standard_stats(clean, ["chol"])["chol"]
    lo, hi = minmax_stats(clean, ["chol"])["chol"]
    return clean.select(
        KEY,
        F.col("chol"),
        zscore_expr("chol", mean, sd).alias("chol_standard"),
        minmax_expr("chol", lo, hi).alias("chol_minmax"),
    )


def points_age_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data: age against maximum heart rate, coloured by diagnosis level."""
    return _clean(spark, folder).select(
        KEY, F.col("age").alias("x"), F.col("thalach").alias("y"), F.col("num").alias("class")
    )


def points_cholesterol_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data: cholesterol against resting pressure, sized by twice the age."""
    return _clean(spark, folder).select(
        KEY,
        F.col("chol").alias("x"),
        F.col("trestbps").alias("y"),
        (F.col("age") * 2).alias("size"),
        F.col("num").alias("class"),
    )


def points_age_cholesterol(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data: age against cholesterol, coloured by diagnosis level."""
    return _clean(spark, folder).select(
        KEY, F.col("age").alias("x"), F.col("chol").alias("y"), F.col("num").alias("class")
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 14 clean columns."""
    return P.correlation_matrix(_clean(spark, folder), CLINICAL)


def _current_for_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Current records, checkpointed: the fill reads its input three times."""
    ensure_checkpoint_dir(spark)
    return current_records(exam_records(spark, folder), *CLINICAL).checkpoint()


def fill_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with each gap filled from the previous present value by record_id."""
    return fill(_current_for_fill(spark, folder), KEY, CLINICAL, "forward")


def fill_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with each gap filled from the next present value by record_id."""
    return fill(_current_for_fill(spark, folder), KEY, CLINICAL, "backward")


def explore_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration job, as one long table ``(section, item, measure, value)``.

    Sections: shape, schema (present values of the raw table), missing values
    of the raw table, descriptive statistics, label counts, scatter extents,
    correlation with the label, principal-component variance and forest
    feature importances.  Every section is computed by the distributed
    operators above; only their small results are combined here.

    The scatter points, the correlation matrix and the projection of every
    record are saved as catalog tables. Section ``saved_table`` names them
    with their number of rows.
    """
    from .modelling import feature_importance_ranking, pca_fit, pca_projection

    clean = _clean(spark, folder)
    raw = exam_records(spark, folder)

    def long(df: DataFrame, section: str, item: str, measures: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
            ["section", "item"], measures, "measure", "value")

    shape = P.table_shape(clean).withColumn("item", F.lit("clean_table"))
    schema = P.profile_schema(raw)
    nulls = P.null_counts(raw)
    stats = P.describe(clean, CLINICAL)
    labels = P.value_counts(clean, LABEL, "n")
    extents = clean.agg(*[f(c).alias(f"{n}_{c}") for c in ("age", "thalach", "chol", "trestbps")
                          for n, f in (("min", F.min), ("max", F.max))]).withColumn("item", F.lit("points"))
    corr = P.correlation_matrix(clean, CLINICAL).where(F.col("column_b") == LABEL)
    components, ratios = pca_fit(clean, FEATURES, 2)
    pca = spark.createDataFrame([(f"pc{i + 1}", float(r)) for i, r in enumerate(ratios)], "item string, ratio double")
    importances = feature_importance_ranking(clean, num_trees=100)

    database = catalog.database_for(spark, folder)
    details = {
        "explored_age_heart_rate": points_age_heart_rate,
        "explored_cholesterol_pressure": points_cholesterol_pressure,
        "explored_age_cholesterol": points_age_cholesterol,
        "explored_correlation": correlation_matrix,
        "explored_projection": pca_projection,
    }
    saved = []
    for name, job in details.items():
        catalog.save_table(job(spark, folder), database, name)
        saved.append((f"{database}.{name}", spark.table(f"`{database}`.`{name}`").count()))
    tables = spark.createDataFrame(saved, "item string, rows long")

    parts = [
        long(tables, "saved_table", "item", ["rows"]),
        long(shape, "shape", "item", ["rows", "columns"]),
        long(schema, "schema", "column_name", ["position", "non_null"]),
        long(nulls, "missing", "column_name", ["null_count"]),
        long(stats, "statistics", "column_name", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(labels, "label_counts", LABEL, ["n"]),
        long(extents, "scatter_extents", "item", [c for c in extents.columns if c != "item"]),
        long(corr, "correlation_with_label", "column_a", ["corr"]),
        long(pca, "pca_explained_variance", "item", ["ratio"]),
        long(importances, "feature_importance", "feature", ["importance"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests.

def _reference_sql() -> dict[str, str]:
    from .patients import CLEAN_TABLE_CTE

    raw_cols = ["record_id", "site_code", "source_file", "source_line", "file_ts", "exam_ts"] + CLINICAL
    missing = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c})"
        + (f" + COUNT(CASE WHEN isnan({c}) THEN 1 END)" if c in FEATURES else "")
        + " AS null_count FROM exam_records"
        for c in raw_cols
    )
    cur = (
        "(SELECT * FROM exam_records QUALIFY row_number() OVER (PARTITION BY record_id "
        "ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1)"
    )

    def fill_sql(frame: str) -> str:
        cols = ", ".join(
            f"last_value(CASE WHEN isnan({c}) THEN NULL ELSE {c} END IGNORE NULLS) OVER w AS {c}" if c in FEATURES
            else f"last_value({c} IGNORE NULLS) OVER w AS {c}"
            for c in CLINICAL
        )
        return f"SELECT record_id, {cols} FROM {cur} WINDOW w AS ({frame})"

    def scaled(expr) -> str:
        return ", ".join(expr(c) for c in CLINICAL)

    zscore = CLEAN_TABLE_CTE + "SELECT record_id, " + scaled(
        lambda c: f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    ) + " FROM clean"
    minmax = CLEAN_TABLE_CTE + "SELECT record_id, " + scaled(
        lambda c: f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    ) + " FROM clean"
    comparison = CLEAN_TABLE_CTE + (
        "SELECT record_id, chol, CASE WHEN stddev_pop(chol) OVER () = 0 THEN 0.0 ELSE (chol - avg(chol) OVER ()) / stddev_pop(chol) OVER () END AS chol_standard, "
        "CASE WHEN max(chol) OVER () = min(chol) OVER () THEN 0.0 ELSE (chol - min(chol) OVER ()) / (max(chol) OVER () - min(chol) OVER ()) END AS chol_minmax FROM clean"
    )
    pairs = ", ".join(
        f"CASE WHEN '{a}' = '{b}' THEN (CASE WHEN var_pop({a}) > 0 THEN 1.0 END) "
        f"WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
        f"THEN corr({a}, {b}) END AS \"{a}|{b}\""
        for a in CLINICAL for b in CLINICAL
    )
    correlation = CLEAN_TABLE_CTE + (
        f"SELECT split_part(k, '|', 1) AS column_a, split_part(k, '|', 2) AS column_b, corr "
        f"FROM (UNPIVOT (SELECT {pairs} FROM clean) ON COLUMNS(*) INTO NAME k VALUE corr)"
    )
    raw_types = [("record_id", "bigint"), ("site_code", "string"), ("source_file", "string"), ("source_line", "int"),
                 ("file_ts", "timestamp_ntz"), ("exam_ts", "timestamp_ntz")] + [(c, "double") for c in FEATURES] + [("num", "int")]
    schema = " UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"COUNT({c})" + (f" - COUNT(CASE WHEN isnan({c}) THEN 1 END)" if t == "double" else "") + " AS non_null FROM exam_records"
        for i, (c, t) in enumerate(raw_types)
    )
    return {
        "zscore_patients": zscore,
        "minmax_patients": minmax,
        "scaling_comparison": comparison,
        "correlation_matrix": correlation,
        "profile_schema": schema,
        "fill_forward": fill_sql("ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"),
        "fill_backward": fill_sql("ORDER BY record_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"),
        "table_shape": CLEAN_TABLE_CTE + "SELECT COUNT(*) AS rows, CAST(17 AS INTEGER) AS columns FROM clean",
        "value_counts_severity": CLEAN_TABLE_CTE + "SELECT num, COUNT(*) AS n FROM clean WHERE num IS NOT NULL GROUP BY num",
        "null_counts": missing,
        "columns_with_nulls": f"SELECT * FROM ({missing}) WHERE null_count > 0",
        "points_age_heart_rate": CLEAN_TABLE_CTE + 'SELECT record_id, age AS x, thalach AS y, num AS "class" FROM clean',
        "points_age_cholesterol": CLEAN_TABLE_CTE + 'SELECT record_id, age AS x, chol AS y, num AS "class" FROM clean',
        "points_cholesterol_pressure": CLEAN_TABLE_CTE
        + 'SELECT record_id, chol AS x, trestbps AS y, 2 * age AS size, num AS "class" FROM clean',
        "describe_numeric": CLEAN_TABLE_CTE
        + " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
            f"MIN({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
            f"quantile_cont({c}, 0.75) AS q75, MAX({c}) AS max FROM clean"
            for c in CLINICAL
        ),
    }


REFERENCE_SQL = _reference_sql()
