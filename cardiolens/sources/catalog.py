"""Catalog tables and views.

Each source folder gets its own database, so tables built from different
inputs never mix.  The database location is a fresh folder under the shared
folder for every Spark application: an in-memory catalog forgets its tables
when the application ends, and a leftover folder would otherwise make the
next ``saveAsTable`` fail.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir, shared_dir


def database_for(spark: SparkSession, source: str, prefix: str = "cardiolens") -> str:
    """Create (if needed) and return the database that holds tables built from ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    name = f"{prefix}_{digest}"
    app = spark.conf.get("spark.app.id", "app")
    location = f"{shared_dir(spark)}/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def list_tables(spark: SparkSession, database: str, pattern: str = "*") -> list[str]:
    """Table and view names in ``database`` matching a ``SHOW TABLES LIKE`` pattern."""
    rows = spark.sql(f"SHOW TABLES IN `{database}` LIKE '{pattern}'").collect()
    return [r["tableName"] for r in rows]


#: Table property that tells which input files a saved table was built from.
INPUT_PROPERTY = "cardiolens.input"


def save_table(df: DataFrame, database: str, table: str, built_from: str | None = None) -> None:
    """Create or replace a Parquet table.

    Every version goes to a folder of its own, and the table is then pointed
    to it. So results that were read from an earlier version stay readable,
    and a failed write leaves the table as it was. Earlier versions stay in
    storage. ``built_from`` is the input's fingerprint, for ``refresh_table``.
    """
    spark, name = df.sparkSession, f"`{database}`.`{table}`"
    path = run_dir(spark, f"tables/{table}")
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    if built_from:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{INPUT_PROPERTY}' = '{built_from}')")


def ensure_table(spark: SparkSession, database: str, table: str, build, source: DataFrame | None = None) -> bool:
    """Save ``build()``, made from ``source``, as the table only when it is missing; True when it was written."""
    if table_exists(spark, database, table):
        return False
    built_from = None if source is None else input_fingerprint(spark, source)
    save_table(build(), database, table, built_from)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def input_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """A digest of the files behind ``df``: their paths, sizes and modification times."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        digest.update(f"{name} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def refresh_table(spark: SparkSession, database: str, table: str, source: DataFrame, build) -> None:
    """Save ``build()`` as the table unless the saved one was built from the same files as ``source``."""
    name, now = f"`{database}`.`{table}`", input_fingerprint(spark, source)
    if table_exists(spark, database, table):
        known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if known.get(INPUT_PROPERTY) == now:
            return
    save_table(build(), database, table, now)


def publish_view(spark: SparkSession, database: str, view: str, select_sql: str) -> None:
    """Create or replace a permanent view defined by a SELECT statement."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {select_sql}")
