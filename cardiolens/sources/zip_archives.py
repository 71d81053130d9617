"""Listing the members of ZIP archives in storage as rows.

``read_zip_archives`` turns a folder (or glob) of ``.zip`` files into the
member listing that the archive jobs parse: ``(archive_path, member_name,
modified_ts, content)``.  Spark's CSV reader cannot unzip, so the archives
are read as whole binary files (``binaryFile``; one archive per row, at most
2 GB each) and unpacked by a ``mapInPandas`` function on the executors.  The
work is spread by archive: one task handles the archives of its split, and
members are decoded one at a time.  A member that isn't UTF-8 stops the read
with an error that names it, so no text is altered on the way in.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import ARCHIVE_MEMBER_SCHEMA


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, modified, blob in zip(batch["path"], batch["modified_ts"], batch["content"]):
            rows = []
            with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    try:
                        text = archive.read(info).decode("utf-8")
                    except UnicodeDecodeError as error:
                        raise ValueError(f"{info.filename} in {path} is not UTF-8: {error}") from error
                    rows.append((path, info.filename, modified, text))
            if rows:
                yield pd.DataFrame(rows, columns=["archive_path", "member_name", "modified_ts", "content"])


def read_zip_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Member rows of every ZIP archive under ``path`` (recursively), with the declared schema."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"), "content")
    )
    return files.mapInPandas(_unpack, schema=ARCHIVE_MEMBER_SCHEMA)
