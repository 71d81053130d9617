"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.session import run_dir


#: Rows that a task gathers before it writes them; small, since tables here hold long texts.
ROW_GROUP_BYTES = 32 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with files that outlive any executor, and lets
    several later steps read a result that is computed once. With
    ``batch_rows``, Python functions in ``df`` get batches of at most so many
    rows; whole texts in Spark's usual batches would fill much memory outside
    the heap.
    """
    conf, path = df.sparkSession.conf, run_dir(df.sparkSession, name)
    usual = conf.get(BATCH_ROWS)
    if batch_rows:
        conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        conf.set(BATCH_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int) -> DataFrame:
    """A saved table for one side of a join: broadcast if it has few rows, shuffled otherwise."""
    return F.broadcast(df) if df.count() <= most_rows else df
