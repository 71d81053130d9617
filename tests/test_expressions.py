"""Exact rounding helpers and cohort labels on small hand-made rows."""

from pyspark.sql import functions as F

from cardiolens.functions import dimensions as D
from cardiolens.functions.expressions import half_even_ratio_sql, half_up_mean_sql, half_up_ratio_sql
from cardiolens.operators import summary as S


def test_half_up_ratio_ties_and_empty(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (5, 40), (1, 16)], "a long, b long")
    got = [r[0] for r in df.select(F.expr(half_up_ratio_sql("a", "b", 1))).collect()]
    # 12.5 -> 12.5, 33.33 -> 33.3, 66.67 -> 66.7, empty -> NULL, 12.5, 6.25 -> 6.3 (tie rounds up)
    assert got == [12.5, 33.3, 66.7, None, 12.5, 6.3]


def test_half_even_ratio(spark):
    df = spark.createDataFrame([(13, 16), (3, 16), (1, 3), (2, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(F.expr(half_even_ratio_sql("a", "b", 3))).collect()]
    assert got == [0.812, 0.188, 0.333, 0.667, 0.0]


def test_half_up_mean_is_exact(spark):
    # 0.145 is not exact as a double; its exact decimal mean must still round up.
    df = spark.createDataFrame([(0.145,), (0.145,), (None,), (float("nan"),)], "x double")
    assert df.agg(F.expr(half_up_mean_sql("x", 2))).collect()[0][0] == 0.15
    neg = spark.createDataFrame([(-2.25,), (-2.25,)], "x double")
    assert neg.agg(F.expr(half_up_mean_sql("x", 1))).collect()[0][0] == -2.3
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(F.expr(half_up_mean_sql("x", 1))).collect()[0][0] is None


def test_labels_send_null_and_unknown_to_last_branch(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 1.0, 44.0, 199.0, 119.0), (None, 9.0, 0.0, 59.5, 240.0, 0.0), (3, None, None, None, None, None)],
        "num int, sex double, cp double, age double, chol double, trestbps double",
    )
    out = df.select(
        F.expr(D.diagnosis_sql()), F.expr(D.sex_label_sql()), F.expr(D.chest_pain_label_sql()),
        F.expr(D.age_band_sql()), F.expr(D.cholesterol_band_sql()), F.expr(D.pressure_band_sql()),
    ).collect()
    assert tuple(out[0]) == ("Sin enfermedad", "Hombre", "Angina típica", "<45", "Normal", "Normal")
    assert tuple(out[1]) == ("Con enfermedad", "Mujer", "Asintomático", "60+", "Alto", "Normal")
    assert tuple(out[2]) == ("Con enfermedad", "Mujer", "Asintomático", "60+", "Alto", "Hipertensión")


def test_summary_sql_and_dataframe_agree(spark):
    df = spark.createDataFrame(
        [(1.0, 1, 250.0), (1.0, 0, 180.0), (0.0, 2, 230.0), (9.0, 1, 300.0), (0.0, None, 210.0)],
        "sex double, num int, chol double",
    )
    df.createOrReplaceTempView("tiny_patients")
    spec = S.Summary(
        keys=(("sex", "`sex`"),),
        measures=(S.rows("total"), S.count_if("ill", D.ILL_PREDICATE), S.mean_half_up("chol_avg", "chol", 1)),
        output=(("sexo", D.sex_label_sql()), ("total", "`total`"), ("ill", "`ill`"), ("chol_avg", "`chol_avg`")),
    )
    a = sorted(tuple(r) for r in spec.apply(df).collect())
    b = sorted(tuple(r) for r in spark.sql(spec.sql("tiny_patients")).collect())
    assert a == b
    # three groups although two carry the label 'Mujer'
    assert sorted(a) == sorted([("Hombre", 2, 1, 215.0), ("Mujer", 2, 1, 220.0), ("Mujer", 1, 1, 300.0)])
