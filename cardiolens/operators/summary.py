"""Grouped summaries built from named measures.

A :class:`Measure` is a list of aggregate SQL expressions plus a final SQL
expression over them, so exact rounding (which needs the sum and the count)
can be written once and reused by every report.  ``summarize`` runs one
``groupBy().agg()``: Spark computes partial aggregates before the shuffle on
the group keys, so even a key holding a third of all rows is combined
map-side and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X


@dataclass(frozen=True)
class Measure:
    name: str
    expr: str

    def column(self) -> Column:
        return F.expr(self.expr).alias(self.name)


def rows(name: str) -> Measure:
    return Measure(name, "COUNT(*)")


def count_if(name: str, predicate: str) -> Measure:
    return Measure(name, f"CAST({X.count_if_sql(predicate)} AS BIGINT)")


def prevalence(name: str, predicate: str, digits: int = 1) -> Measure:
    return Measure(name, X.prevalence_sql(predicate, digits))


def mean_half_up(name: str, col: str, digits: int) -> Measure:
    return Measure(name, X.half_up_mean_sql(col, digits))


def mean(name: str, col: str) -> Measure:
    return Measure(name, f"AVG({X.q(col)})")


def minimum(name: str, col: str) -> Measure:
    return Measure(name, f"MIN({X.q(col)})")


def maximum(name: str, col: str) -> Measure:
    return Measure(name, f"MAX({X.q(col)})")


def stddev_half_up(name: str, col: str, digits: int) -> Measure:
    return Measure(name, X.round_half_up_sql(f"STDDEV_SAMP({X.q(col)})", digits))


def summarize(
    df: DataFrame,
    keys: Sequence[tuple[str, str]] | Sequence[str],
    measures: Sequence[Measure],
    having: str | None = None,
) -> DataFrame:
    """Group by ``keys`` (names, or ``(name, sql)`` pairs) and compute the measures.

    ``having`` is an optional SQL predicate over the output columns.
    """
    key_cols = []
    for k in keys:
        if isinstance(k, tuple):
            key_cols.append(F.expr(k[1]).alias(k[0]))
        else:
            key_cols.append(F.col(k))
    grouped = df.groupBy(*key_cols) if key_cols else df.groupBy()
    out = grouped.agg(*[m.column() for m in measures])
    if having:
        out = out.where(having)
    return out


def label_groups(df: DataFrame, label: str, label_sql: str, rest: Sequence[str]) -> DataFrame:
    """Project a label computed from a grouping key, followed by ``rest``."""
    return df.select(F.expr(label_sql).alias(label), *rest)


@dataclass(frozen=True)
class Summary:
    """A grouped report: keys, measures, an optional HAVING and an output projection.

    The same definition runs as DataFrame code (:meth:`apply`) and renders as
    a SELECT statement (:meth:`sql`), which is what published catalog views
    need.  ``output`` lists ``(name, sql)`` pairs over the key and measure
    names; ``order`` is an optional ORDER BY list over the output.
    """

    keys: tuple[tuple[str, str], ...]
    measures: tuple[Measure, ...]
    output: tuple[tuple[str, str], ...] | None = None
    having: str | None = None
    where: str | None = None
    order: tuple[str, ...] = ()

    def _outputs(self) -> tuple[tuple[str, str], ...]:
        if self.output is not None:
            return self.output
        return tuple((k, X.q(k)) for k, _ in self.keys) + tuple((m.name, X.q(m.name)) for m in self.measures)

    def apply(self, df: DataFrame, ordered: bool = True) -> DataFrame:
        if self.where:
            df = df.where(self.where)
        out = summarize(df, self.keys, self.measures, self.having)
        out = out.select(*[F.expr(e).alias(n) for n, e in self._outputs()])
        if ordered and self.order:
            out = out.orderBy(*[F.expr(o) for o in self.order])
        return out

    def sql(self, source: str) -> str:
        inner_cols = [f"{e} AS {X.q(n)}" for n, e in self.keys] + [f"{m.expr} AS {X.q(m.name)}" for m in self.measures]
        inner = f"SELECT {', '.join(inner_cols)} FROM {source}"
        if self.where:
            inner += f" WHERE {self.where}"
        if self.keys:
            inner += " GROUP BY " + ", ".join(e for _, e in self.keys)
        outer = f"SELECT {', '.join(f'{e} AS {X.q(n)}' for n, e in self._outputs())} FROM ({inner}) AS g"
        if self.having:
            outer += f" WHERE {self.having}"
        if self.order:
            outer += " ORDER BY " + ", ".join(self.order)
        return outer
