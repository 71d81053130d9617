"""Row selection and ranking used by the cohort reports and dashboard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_predicate(bounds: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """AND of inclusive ``lo <= col <= hi`` tests; an unset side (None) is skipped.

    With no bound set the predicate is true, so every row passes.
    """
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (F.col(col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows inside every given range; the filter reaches the Parquet scan."""
    return df.where(range_predicate(bounds))


def top_k_per_group(df: DataFrame, group: str, order: Column, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within ``group`` is at most ``k`` (ties kept, gaps after ties).

    The rank filter lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so each task forwards only its own top rows per group and a
    group holding most of the table never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)
