"""Keeping the newest delivered version of each keyed record."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many rows are sorted by one task without trouble.
ROWS_PER_TASK = 1_000_000


def latest_versions(
    df: DataFrame, key: str, order: Sequence[str], rows_per_task: int = ROWS_PER_TASK, pick: Callable[[Column], Column] = F.max,
    together: tuple[str, int] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, copied whole.

    The row is never assembled from different versions: NULLs of the newest
    version stay. ``pick=F.min`` keeps the first version instead. A large ``df`` is read several times, so it should be a
    stored table.

    Spark sorts whole rows for this. It does so before the shuffle, too, to
    combine a key's versions early, which only pays for keys with very many.
    So in a large table only their rows are combined early. All others are
    first dealt out by key, to tasks with about ``rows_per_task`` rows each.
    With ``together``, a column that follows from the key and a number of
    tasks, they are dealt out by that column instead, and the result stays so.
    """
    keys = list(dict.fromkeys([together[0] if together else key, key]))
    return reduce(DataFrame.unionByName, (_picked(part, keys, order, pick) for part in dealt_out(df, key, rows_per_task, together)))


def dealt_out(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK, together: tuple[str, int] | None = None) -> list[DataFrame]:
    """``df`` in one or two parts, each of which can be grouped by ``key`` in tasks of bounded size; no key is in both.

    A small table stays as it is. A large one is dealt out by key, to tasks
    with about ``rows_per_task`` rows each, without the rows of very frequent
    keys. They are the second part, since grouping combines them before the
    shuffle. ``together`` is as in :func:`latest_versions`.
    """
    rows = df.count()
    if rows <= rows_per_task:
        return [df]
    by, tasks = together or (key, -(-rows // rows_per_task))
    frequent = _frequent_keys(df, key, rows_per_task)
    if not frequent:
        return [df.repartition(tasks, by)]
    is_frequent = F.when(F.col(key).isNull(), F.lit(None in frequent)).otherwise(F.col(key).isin([k for k in frequent if k is not None]))
    return [df.where(~is_frequent).repartition(tasks, by), df.where(is_frequent)]


def _picked(df: DataFrame, keys: list[str], order: Sequence[str], pick: Callable[[Column], Column]) -> DataFrame:
    """One grouped ``max`` or ``min`` over a struct whose leading fields are the ordering columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = pick(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest]).select(
        df.columns
    )


def _frequent_keys(df: DataFrame, key: str, rows: int) -> list:
    """Keys with more than ``rows`` rows, if that is over a hundredth of the table; NULL is one too."""
    candidates = df.where(F.col(key).isNotNull()).freqItems([key], 0.01).first()[0]
    counts = df.where(F.col(key).isNull() | F.col(key).isin(candidates)).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") > rows).collect()]
