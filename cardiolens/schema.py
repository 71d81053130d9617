"""Column names and schemas of the cardiac exam data.

Every exam carries 13 clinical measurements and the diagnosis label ``num``
(0 healthy, 1-4 severity).  The clinical values are doubles so that
fractional readings (``oldpeak``, half years of ``age``) survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 clinical features, in the order of the original delivery format.
FEATURES = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
]
LABEL = "num"
# Features followed by the label: the 14 columns that are cleaned and scaled.
CLINICAL = FEATURES + [LABEL]

KEY = "record_id"

# Columns of the clean patient table, in output order.
CLEAN_COLUMNS = [KEY, "site_code", "exam_ts"] + CLINICAL

# Delivery bookkeeping columns of the raw exam table.
DELIVERY_COLUMNS = [KEY, "site_code", "source_file", "source_line", "file_ts", "exam_ts"]
# Order that decides which delivered version of a record is the current one.
VERSION_ORDER = ["file_ts", "source_file", "source_line"]

EXAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.IntegerType()),
        T.StructField("file_ts", T.TimestampNTZType()),
        T.StructField("exam_ts", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())]
)

ARCHIVE_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("model_run", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

# Documented code sets of the coded columns.
DOCUMENTED_CODES = {
    "sex": [0.0, 1.0],
    "cp": [1.0, 2.0, 3.0, 4.0],
    "fbs": [0.0, 1.0],
    "exang": [0.0, 1.0],
    "num": [0.0, 1.0, 2.0, 3.0, 4.0],
}
