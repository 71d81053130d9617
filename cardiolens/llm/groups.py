"""Compare all rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_chunks(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """``rows`` with columns low, high and own, dealt out so that all rows of a group meet.

    Groups by ``keys`` are cut into chunks of about ``most`` rows. Each row is
    repeated for every chunk of its group. Grouped by keys, low and high, any
    two rows of a group meet once: rows of the same chunk where low = high,
    others where their ``own`` chunks differ.
    """
    chunks = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / most).alias("chunks"))
    owned = rows.join(chunks, keys).withColumn("own", F.pmod(F.xxhash64(row_id), "chunks"))
    met = owned.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    return met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("chunks", "other")
