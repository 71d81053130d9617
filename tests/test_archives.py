"""Archive line parsing on made-up archive members (invented content, not real exams)."""

import zipfile

import pytest

from cardiolens.plans.archives import ingest_archive_members
from cardiolens.sources.zip_archives import read_zip_archives

GOOD = "63.0,1.0,1.0,145.0,233.0,1.0,2.0,150.0,0.0,2.3,3.0,0.0,6.0,0"


def _members(spark):
    content = "\r\n".join(
        [
            GOOD,
            "age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,num",  # header
            " 67 , 1 ,4,160,286,0,2,108,1,1.5,2,?,3,2 ",  # stray spaces, missing ca
            "   ",  # blank
            "41,0,2,130,204,0,2,172,0,1.4,1,0,3",  # 13 fields
            "41,0,2,130,204,0,2,172,0,1.4,1,0,3,0,9",  # 15 fields
            "56,1,2,120,236,0,0,178,0,0.8,1,0,3,n/a",  # bad token
            "56,1,2,120,236,0,0,178,0,0.8,1,0,3,1.5",  # label not whole
            "57,0,4,120,354,0,0,163,1,.6,1,0,3,2\r",  # a stray second carriage return before CRLF
            "57,0,4,120,354,0,0,163,1,.6,1,0,3,2.0",  # whole label written with decimals
        ]
    ) + "\n"
    rows = [
        ("a.zip", "exams_x.data", content),
        ("a.zip", "README.txt", "not,data\n"),
        ("b_copy.zip", "EXAMS_X.DATA", GOOD),  # no final newline, upper-case name
    ]
    return spark.createDataFrame(rows, "archive_path string, member_name string, content string").withColumn(
        "modified_ts", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp_ntz(
            __import__("pyspark.sql.functions", fromlist=["x"]).lit("2024-01-01 00:00:00")
        )
    )


def test_member_that_is_not_utf8_is_named(spark, tmp_path):
    # made-up archive with a deliberately undecodable member
    with zipfile.ZipFile(tmp_path / "bad.zip", "w") as z:
        z.writestr("exams_latin.data", b"\xe9\xff")
    with pytest.raises(Exception, match="exams_latin.data in .*bad.zip is not UTF-8"):
        read_zip_archives(spark, str(tmp_path)).collect()
