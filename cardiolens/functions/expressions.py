"""Column expressions shared by the reports, views and audits.

Each helper returns a Spark SQL expression *string*, so the same text can be
used with ``F.expr`` in DataFrame code and inside ``CREATE VIEW`` statements.
Everything stays JVM-side and inside whole-stage codegen.

Rounding rules
--------------
Reported means and percentages are rounded half up (away from zero) on the
*exact* value.  Rounding a double quotient would flip results that sit next to
a half-way point, so the helpers compute them with integer arithmetic:

* a percentage ``100 * cases / total`` to ``d`` decimals is
  ``(2 * cases * 100 * 10^d + total) DIV (2 * total) / 10^d``;
* a mean is taken over values converted to whole units of ``1e-8``
  (``DECIMAL(20,0)``), summed exactly as decimals and divided the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of units per 1.0 used for exact sums of doubles.
_UNITS = 100_000_000


def q(name: str) -> str:
    """Quote a column name for SQL."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(col: str) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def units_sql(col: str) -> str:
    """The value as an exact whole number of 1e-8 units; NULL for NULL and NaN, an error beyond 1e20."""
    return f"CAST(ROUND(NANVL({q(col)}, CAST(NULL AS DOUBLE)) * 1e8) AS DECIMAL(28,0))"


def half_up_mean_sql(col: str, digits: int) -> str:
    """Aggregate: mean of the non-null values, rounded half up on the exact mean."""
    return half_up_units_sql(f"SUM({units_sql(col)})", f"COUNT({units_sql(col)})", digits)


def half_up_units_sql(u: str, n: str, digits: int) -> str:
    """``u / n`` rounded half up, for a sum ``u`` in units of 1e-8 and a count ``n``; NULL if there is nothing."""
    scale = 10**digits
    return (
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) ELSE "
        f"SIGN({u}) * CAST((2 * ABS({u}) * {scale} + {n} * {_UNITS}) DIV ({n} * {2 * _UNITS}) AS DOUBLE)"
        f" / {scale} END"
    )


def half_up_ratio_sql(numerator: str, denominator: str, digits: int, factor: int = 100) -> str:
    """``factor * numerator / denominator`` for whole-number inputs, rounded half up.

    Both arguments are SQL expressions yielding non-negative integers; a zero
    denominator gives NULL.
    """
    scale = 10**digits
    return (
        f"CASE WHEN ({denominator}) = 0 THEN CAST(NULL AS DOUBLE) ELSE "
        f"CAST((2 * ({numerator}) * {factor * scale} + ({denominator})) DIV (2 * ({denominator})) AS DOUBLE)"
        f" / {scale} END"
    )


def half_even_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """``numerator / denominator`` for whole-number inputs, rounded half to even."""
    scale = 10**digits
    a = f"(({numerator}) * {scale})"
    b = f"({denominator})"
    quotient = f"({a} DIV {b})"
    twice_rest = f"(2 * ({a} % {b}))"
    return (
        f"CASE WHEN {b} = 0 THEN CAST(NULL AS DOUBLE) ELSE CAST("
        f"{quotient} + CASE WHEN {twice_rest} > {b} THEN 1 "
        f"WHEN {twice_rest} = {b} THEN {quotient} % 2 ELSE 0 END AS DOUBLE) / {scale} END"
    )


def count_if_sql(predicate: str) -> str:
    """Aggregate: number of rows where the predicate is true (NULL counts as false)."""
    return f"SUM(CASE WHEN {predicate} THEN 1 ELSE 0 END)"


def prevalence_sql(predicate: str, digits: int = 1) -> str:
    """Aggregate: percentage of rows satisfying the predicate, rounded half up."""
    return half_up_ratio_sql(count_if_sql(predicate), "COUNT(*)", digits)


def round_half_up_sql(expr: str, digits: int) -> str:
    """Round a double half up at ``digits`` decimals of its decimal representation."""
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def binary_label_sql(predicate: str, when_true: str, otherwise: str) -> str:
    """Two-way label; NULL and unknown values take the ``otherwise`` branch."""
    return f"CASE WHEN {predicate} THEN {sql_string(when_true)} ELSE {sql_string(otherwise)} END"


def decode_sql(col: str, mapping: dict, default: str) -> str:
    """Map codes to text, with a default for anything else (NULL included)."""
    branches = " ".join(f"WHEN {q(col)} = {k!r} THEN {sql_string(v)}" for k, v in mapping.items())
    return f"CASE {branches} ELSE {sql_string(default)} END"


def threshold_band_sql(col: str, bands: list[tuple[float, str]], last: str) -> str:
    """Band by ascending exclusive upper bounds: the first ``col < bound`` wins."""
    branches = " ".join(f"WHEN {q(col)} < {bound!r} THEN {sql_string(label)}" for bound, label in bands)
    return f"CASE {branches} ELSE {sql_string(last)} END"


def category_rank_sql(expr: str, order: list[str]) -> str:
    """Position of a label in a declared order (unknown labels sort last)."""
    branches = " ".join(f"WHEN {sql_string(v)} THEN {i}" for i, v in enumerate(order))
    return f"CASE {expr} {branches} ELSE {len(order)} END"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
