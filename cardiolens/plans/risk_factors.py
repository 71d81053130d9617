"""How much each clinical factor raises the odds of disease when all others are held equal."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.models import IN_MEMORY
from ..operators.scaling import standard_stats, zscore_expr
from ..schema import FEATURES, LABEL
from .patients import patient_table

#: Half the width of a 95 % interval, in standard errors.
WIDTH = 1.96
SCHEMA = "feature string, odds_ratio double, ci_low double, ci_high double"


def odds_ratios(patients: DataFrame, features: list[str], ill: str) -> DataFrame:
    """``(feature, odds_ratio, ci_low, ci_high)`` of each of ``features`` for the 0/1 column ``ill``.

    An unpenalized logistic regression on the standardized features, fitted
    by reweighted least squares: each step sums up one small matrix over all
    rows. Ratios are per standard deviation. A feature that is constant or
    has no value takes no part: its ratio is 1 and has no bounds. If nobody or
    everybody is ill, there is nothing to compare, and the ratios are NULL.
    """
    stats = standard_stats(patients, features)
    varied = [c for c in features if stats[c][1]]
    sick, rows = patients.agg(F.sum(ill), F.count(F.lit(1))).first()
    found: dict[str, tuple] = {}
    if varied and sick and sick < rows:
        scaled = patients.select(*(zscore_expr(c, *stats[c]).alias(c) for c in varied), F.col(ill).cast("double").alias("label"))
        train = VectorAssembler(inputCols=varied, outputCol="features").transform(scaled).select("features", "label").persist(IN_MEMORY)
        try:
            model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, tol=1e-10).fit(train)
            errors = model.summary.coefficientStandardErrors
        finally:
            train.unpersist()
        for c, b, s in zip(varied, model.coefficients, errors):
            found[c] = tuple(math.exp(x) for x in (b, b - WIDTH * s, b + WIDTH * s))
    missing = lambda c: (None, None, None) if c in varied else (1.0, None, None)
    return patients.sparkSession.createDataFrame([(c, *found.get(c, missing(c))) for c in features], SCHEMA)


def adjusted_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of the 13 clinical columns for disease, over the clean patient table."""
    patients = patient_table(spark, folder).withColumn("ill", F.coalesce((F.col(LABEL) > 0).cast("int"), F.lit(0)))
    return odds_ratios(patients, FEATURES, "ill")
