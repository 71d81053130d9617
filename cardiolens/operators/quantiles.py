"""Exact quantiles of columns with any number of distinct values.

Approximate quantiles first say between which two values each wanted one must
lie. One pass counts the values below and inside each of these brackets.
Brackets with many values are narrowed in the same way; the few values left
are then counted and sorted. No task ever holds all distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import nan_to_null

#: Approximate quantiles are off by at most one in so many ranks.
ACCURACY = 2_000
#: A bracket with at most so many values is sorted.
SORTED_VALUES = 100_000


@dataclass
class _Bracket:
    """Values of ``column`` from low to high: ``inside`` ones after ``below`` smaller ones. The value at ``rank`` is among them."""

    column: str
    rank: int
    low: float
    high: float
    below: int
    inside: int

    def holds(self) -> Column:
        return F.col(self.column).between(self.low, self.high)


def _cuts(df: DataFrame, brackets: list[_Bracket]) -> list[tuple[float, float]]:
    """For each bracket two of its values that should enclose the wanted one closely."""
    cuts = []
    for i, b in enumerate(brackets):
        share = (b.rank - b.below) / b.inside
        near = [min(max(share + d / ACCURACY, 0.0), 1.0) for d in (-2, 2)]
        cuts.append(F.percentile_approx(F.when(b.holds(), F.col(b.column)), near, ACCURACY).alias(f"c{i}"))
    return [tuple(r) for r in df.agg(*cuts).first()]


def _narrowed(df: DataFrame, brackets: list[_Bracket]) -> list[_Bracket]:
    """Each bracket cut down to the part with its rank: before, at, between or after two cuts. One pass finds the cuts, one counts."""
    cuts = _cuts(df, brackets)
    wanted = []
    for b, (first, second) in zip(brackets, cuts, strict=True):
        x = F.col(b.column)
        for cut in (first, second):
            wanted += [F.count_if(x < cut), F.count_if(x <= cut), F.max(F.when(x < cut, x)), F.min(F.when(x > cut, x))]
    row = df.agg(*(c.alias(f"c{i}") for i, c in enumerate(wanted))).first()
    out = []
    for i, (b, (first, second)) in enumerate(zip(brackets, cuts, strict=True)):
        before, upto, last_before, next_after = row[8 * i : 8 * i + 4]
        before_second, upto_second, last_before_second, next_after_second = row[8 * i + 4 : 8 * i + 8]
        parts = [
            (b.low, last_before, b.below, before), (first, first, before, upto), (next_after, last_before_second, upto, before_second),
            (second, second, before_second, upto_second), (next_after_second, b.high, upto_second, b.below + b.inside),
        ]
        low, high, start, end = next(p for p in parts if p[2] <= b.rank < p[3])
        out.append(_Bracket(b.column, b.rank, low, high, start, end - start))
    return out


def _sorted_out(df: DataFrame, brackets: list[_Bracket]) -> dict[int, float]:
    """The wanted value of each bracket, by its place in ``brackets``, from the sorted counts inside it."""
    inside = F.array_compact(F.array(*(F.when(b.holds(), F.struct(F.lit(i).alias("bracket"), F.col(b.column).alias("value"))) for i, b in enumerate(brackets))))
    counts = df.select(F.explode(inside).alias("of")).groupBy("of.bracket", "of.value").count()
    upto = Window.partitionBy("bracket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.array(*(F.lit(b.rank - b.below) for b in brackets))[F.col("bracket")]
    found = counts.withColumn("upto", F.sum("count").over(upto)).where(F.col("upto") > wanted)
    return {r["bracket"]: r["value"] for r in found.groupBy("bracket").agg(F.min("value").alias("value")).collect()}


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float], most_sorted: int = SORTED_VALUES) -> dict[str, list[float | None]]:
    """Per column the quantiles ``shares`` of its present values, NULL and NaN aside.

    Quantile p lies at zero-based position p * (count - 1) of the sorted
    values, with linear interpolation. A column without values has None.
    ``df`` is read at least three times, so it should be a stored table.
    """
    df = nan_to_null(df.select(*(F.col(c).cast("double").alias(c) for c in cols)))
    ends = df.agg(*(x for c in cols for x in (F.count(c), F.min(c), F.max(c)))).first()
    sizes = {c: ends[3 * i] for i, c in enumerate(cols)}
    places = {c: [p * (n - 1) for p in shares] for c, n in sizes.items() if n}
    open_ = [
        _Bracket(c, rank, ends[3 * i + 1], ends[3 * i + 2], 0, sizes[c])
        for i, c in enumerate(cols)
        for rank in sorted({r for at in places.get(c, []) for r in (math.floor(at), math.ceil(at))})
    ]
    found: dict[tuple[str, int], float] = {}
    while open_:
        found |= {(b.column, b.rank): b.low for b in open_ if b.low == b.high}
        open_ = [b for b in open_ if b.low != b.high]
        large = [b for b in open_ if b.inside > most_sorted]
        if not large:
            break
        open_ = [b for b in open_ if b.inside <= most_sorted] + _narrowed(df, large)
    if open_:
        values = _sorted_out(df, open_)
        found |= {(b.column, b.rank): values[i] for i, b in enumerate(open_)}

    def at(c: str, place: float) -> float:
        low, high = found[c, math.floor(place)], found[c, math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    return {c: [at(c, place) for place in places[c]] if c in places else [None] * len(shares) for c in cols}
