"""CSV exports and their verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Keeps files small enough for the one task that reads each.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header; missing values are written as empty fields.

    The files are gzipped, since text takes several times the room of the table itself. Spark and pandas read them as they are.
    """
    df.write.mode("overwrite").options(header=True, compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


#: Text keeps its outer spaces, quotes and line feeds, and times their microseconds.
_EXACT = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: Stands for ``""`` while a file is read, since Spark takes an empty text for a missing one.
_EMPTY = "\ue000empty\ue000"


def write_csv_exact(df: DataFrame, path: str) -> None:
    """Add CSV files with a header from which ``read_csv_exact`` gets every value back; missing ones are empty fields."""
    df.write.mode("append").options(**_EXACT, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header as ``schema``: an empty field is missing, ``""`` is an empty text.

    Values may hold line feeds, so each file is read by one task.
    """
    rows = spark.read.schema(schema).options(**_EXACT, emptyValue=_EMPTY, enforceSchema=False, mode="FAILFAST").csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with a header, inferring column types (one extra scan)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_named(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "?") -> DataFrame:
    """Read headerless CSV with the given column names and types; ``null_value`` marks missing."""
    return spark.read.schema(schema).option("header", False).option("nullValue", null_value).csv(path)
