"""Ordered fills (forward and backward) over a whole table, in parallel.

A fill over one global order cannot run as a single unpartitioned window at
scale, so it is done in two levels:

1. the rows are sorted into contiguous ranges of the order key, of about
   equal size, and every range is filled with a window of its own;
2. each range's last present value per column (``max_by``/``min_by``) forms a
   small table with one row per range, over which the value carried *into*
   each range is computed, and which fills what the first pass left open.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .cleaning import nan_to_null


def fill(
    df: DataFrame,
    order: str,
    cols: Sequence[str],
    direction: str = "forward",
    rows_per_range: int = 500_000,
) -> DataFrame:
    """Replace NULL (and NaN) in ``cols`` with the nearest present value in ``order``.

    ``direction="forward"`` carries the previous value, ``"backward"`` the
    next one.  Values before the first (after the last) present value stay
    NULL.  ``order`` must be a unique key.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    forward, path = direction == "forward", run_dir(df.sparkSession, "fill_ranges")
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    nan_to_null(df, cols).repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)

    # 1. fill inside each range
    frame = Window.partitionBy("_range").orderBy(F.col(order) if forward else F.col(order).desc())
    frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumns({c: F.last(F.col(c), ignorenulls=True).over(frame) for c in cols})

    # 2. last present value of each range, and the value carried into each range
    pick = F.max_by if forward else F.min_by
    tails = rows.groupBy("_range").agg(*[pick(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols])
    across = Window.orderBy(F.col("_range") if forward else F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_range", *[F.last(F.col(c), ignorenulls=True).over(across).alias(f"_carry_{c}") for c in cols])

    out = inside.join(carry, "_range", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols}).select(*df.columns)
