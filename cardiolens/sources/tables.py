"""Reading the delivered tables and keeping keyed, upserted tables.

Inputs are Parquet tables stored as ``<folder>/<name>.parquet``.  Reads go
through ``spark.read.parquet`` so filters and column selections reach the
scan.

Upsert targets
--------------
Spark's built-in file sources cannot update rows in place, so a keyed target
is split into a fixed number of buckets and kept as numbered versions:
``<target>/v=<n>/bucket=<b>`` holds the full state of bucket ``b`` after
upsert ``n``.  Runs of neighbouring keys share a bucket, so an upsert of keys
that lie close together rewrites few of them.  Small derived tables (counts,
histograms) are written with :func:`write_snapshot` and :func:`write_buckets`.

Writing version ``n`` is idempotent: it is computed from versions *below*
``n`` and overwrites ``v=<n>``, and a folder counts only once its ``_SUCCESS``
marker exists.  A streaming ``foreachBatch`` sink that uses its batch id as
the version therefore gives exactly-once results even when a batch is
replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a keyed target, whatever range its keys span, and the bits of a key that don't matter for its bucket.
BUCKETS, RUN_BITS = 256, 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, target: str) -> dict[int, list[int]]:
    """``{version: [buckets]}`` of a target's committed versions."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            inside = [b.getPath().getName() for b in fs.listStatus(status.getPath())]
            out[int(name[2:])] = [int(b[len("bucket="):]) for b in inside if b.startswith("bucket=")]
    return out


def snapshot_versions(spark: SparkSession, target: str) -> list[int]:
    """Committed version numbers of a target."""
    return sorted(_committed(spark, target))


def _bucket_folders(spark: SparkSession, target: str, before: int | None = None) -> dict[int, str]:
    """The newest folder of every bucket, of versions below ``before`` if given."""
    folders = {}
    for version, buckets in sorted(_committed(spark, target).items()):
        if before is None or version < before:
            folders |= {b: f"{target}/v={version}/bucket={b}" for b in buckets}
    return folders


def read_snapshot(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The table as of its newest committed version (or the newest below ``before``)."""
    folders = _bucket_folders(spark, target, before)
    return spark.read.parquet(*folders.values()) if folders else None


def version_buckets(spark: SparkSession, target: str, version: int) -> list[int]:
    """Buckets that one committed version wrote."""
    return sorted(_committed(spark, target).get(version, []))


def read_buckets(spark: SparkSession, target: str, version: int, buckets: list[int]) -> DataFrame | None:
    """The state of the given buckets as of ``version``, with a ``bucket`` column taken from each row's file path."""
    folders = _bucket_folders(spark, target, before=version + 1)
    paths = [folders[b] for b in buckets if b in folders]
    if not paths:
        return None
    return spark.read.parquet(*paths).withColumn("bucket", F.regexp_extract(F.input_file_name(), r"bucket=([0-9]+)", 1).cast("int"))


def write_buckets(df: DataFrame, path: str, version: int | None = None) -> None:
    """Write rows carrying a ``bucket`` column, one folder per bucket.

    With ``version`` the rows become full version ``version`` of those
    buckets under ``path``; without it ``path`` is the version folder itself.
    """
    folder = f"{path}/v={version}" if version is not None else path
    df.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)


def write_snapshot(df: DataFrame, target: str, version: int) -> None:
    """Write a whole, unbucketed snapshot (for small derived tables such as counts)."""
    df.withColumn("bucket", F.lit(0)).write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/v={version}")


def upsert_latest(
    spark: SparkSession, target: str, rows: DataFrame, key: str, order: Sequence[str], version: int | None = None
) -> int:
    """Merge ``rows`` into the keyed target, keeping per key the greatest ``order``.

    Buckets that hold one of the keys are written whole, merged with their
    previous state.  Returns the version written.  With ``version`` given (a
    stream's batch id plus one), the merge starts from the versions below it,
    which makes a replayed batch produce the same version again.
    """
    from ..operators.versions import ROWS_PER_TASK, latest_versions

    if version is None:
        version = max(snapshot_versions(spark, target), default=0) + 1
    keyed = rows.withColumn("bucket", F.coalesce(F.pmod(F.shiftright(F.col(key), RUN_BITS), F.lit(BUCKETS)), F.lit(0)).cast("int"))
    if version > 1:
        touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
        old = read_buckets(spark, target, version - 1, touched)
        keyed = keyed if old is None else old.select(*keyed.columns).unionByName(keyed)
    folder = f"{target}/v={version}"
    if keyed.count() <= ROWS_PER_TASK:
        write_buckets(latest_versions(keyed, key, order).select(*rows.columns, "bucket"), folder)
        return version
    # Many rows are dealt out by bucket at once, so that they are shuffled only once, to a task for every other bucket.
    merged = latest_versions(keyed, key, order, ROWS_PER_TASK, together=("bucket", BUCKETS // 2))
    merged.select(*rows.columns, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    return version
