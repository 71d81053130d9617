"""Jobs that turn delivered CSV files into catalog tables.

Each job takes the file or folder to read and replaces the table that an
earlier load of the same path left, so a table always holds the latest
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.profile import null_counts, profile_schema, table_shape
from ..schema import CLINICAL, EXAM_RECORD_SCHEMA, FEATURES, LABEL
from ..sources import catalog
from ..sources.csv_io import read_csv_exact, read_csv_inferred, read_csv_named

HEADER_TABLE = "patients_raw"
LINES_TABLE = "exam_lines"
DELIVERY_TABLE = "delivered_exams"
SITES_TABLE = "site_exams"
#: Headerless exam files: the clinical values in delivery order, all numeric.
LINE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in CLINICAL])
#: Headerless files of several sites; the site comes from the name of the folder.
SITE_SCHEMA = T.StructType([*(T.StructField(c, T.DoubleType()) for c in FEATURES), T.StructField(LABEL, T.IntegerType()), T.StructField("site_code", T.StringType())])


def _load(spark: SparkSession, path: str, rows: DataFrame, table: str) -> DataFrame:
    database = catalog.database_for(spark, path)
    catalog.save_table(rows, database, table)
    return spark.table(f"`{database}`.`{table}`")


def load_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """Save CSV files with a header line as table ``patients_raw``, with inferred column types."""
    return _load(spark, path, read_csv_inferred(spark, path), HEADER_TABLE)


def load_exam_lines(spark: SparkSession, path: str) -> DataFrame:
    """Save headerless exam files as table ``exam_lines``: the 14 clinical columns, with ``?`` as missing."""
    return _load(spark, path, read_csv_named(spark, path, LINE_SCHEMA), LINES_TABLE)


def load_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Save a folder of delivery files, CSV with a header, as table ``delivered_exams``.

    Columns have the types of exam records whatever their text looks like.
    Text is taken as it stands; an empty field is missing. What was loaded is
    reported in table ``delivered_exams_profile``: type and present values of
    each column, and the number of rows. A file that doesn't have these
    columns stops the load and leaves the table as it was.
    """
    loaded = _load(spark, path, read_csv_exact(spark, path, EXAM_RECORD_SCHEMA), DELIVERY_TABLE)
    rows = table_shape(loaded).first()["rows"]
    _load(spark, path, profile_schema(loaded).withColumn("rows", F.lit(rows)), f"{DELIVERY_TABLE}_profile")
    return loaded


def merge_site_files(spark: SparkSession, path: str) -> DataFrame:
    """Save the headerless exam files of all sites as one table, ``site_exams``.

    ``path`` has one folder per site, named ``site_code=<code>`` and escaped as
    Spark does when it writes partitions; the code is read back as text, so
    ``007`` stays apart from ``7``. ``?`` marks missing values; how many each
    column has is saved in table ``site_exams_missing``.
    """
    rows = read_csv_named(spark, path, SITE_SCHEMA).select("site_code", *CLINICAL)
    merged = _load(spark, path, rows, SITES_TABLE)
    _load(spark, path, null_counts(merged), f"{SITES_TABLE}_missing")
    return merged
