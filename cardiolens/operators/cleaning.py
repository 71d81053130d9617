"""Missing-value handling: NaN normalisation, exact medians and imputation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all) floating-point columns."""
    cols = [c for c in (cols or df.columns) if _is_fractional(df, c)]
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in cols})


def missing_expr(df: DataFrame, col: str):
    """True where the column is NULL or, for floating-point columns, NaN."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_fractional(df, col) else c.isNull()


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null, non-NaN values.

    The median is the middle value, or the mean of the two middle values for
    an even count; NULL for a column without values.  ``df`` is read a few
    times (see :mod:`.quantiles`), so it should be a stored table.
    """
    from .quantiles import exact_quantiles

    return {c: values[0] for c, values in exact_quantiles(df, cols, [0.5]).items()}


def impute(df: DataFrame, values: dict[str, float | int | None]) -> DataFrame:
    """Replace NULL (and NaN) in each column by the given value.

    Integer columns receive the value rounded down, so the column keeps its
    type.  A ``None`` value leaves the column unchanged.
    """
    out = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        col = F.col(c)
        if _is_fractional(df, c):
            col = F.nanvl(col, F.lit(None).cast(dtype))
        if v is not None:
            if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                v = int(math.floor(v))
            col = F.coalesce(col, F.lit(v).cast(dtype))
        out[c] = col
    return df.withColumns(out)


def impute_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's missing values with its own exact median."""
    return impute(df, exact_medians(df, cols))


def value_histogram(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., column_name, value, n)``: how often each present value occurs per column."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    present = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return present.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def medians_from_histogram(histogram: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians from ``(column_name, value, n)`` counts (summed over any other keys).

    The middle value, or the mean of the two middle values for an even count.
    Only the per-column table of distinct values is sorted, never the rows.
    """
    from pyspark.sql import Window

    counts = histogram.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("column_name"))
    )
    low = F.floor((F.col("total") + 1) / 2)
    high = F.ceil((F.col("total") + 1) / 2)
    picked = ranked.groupBy("column_name").agg(
        F.min(F.when(F.col("upto") >= low, F.col("value"))).alias("a"),
        F.min(F.when(F.col("upto") >= high, F.col("value"))).alias("b"),
    )
    found = {r["column_name"]: (r["a"] + r["b"]) / 2 for r in picked.collect()}
    return {c: found.get(c) for c in cols}
