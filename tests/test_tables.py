"""Versioned, bucketed upsert targets."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from cardiolens.operators import versions
from cardiolens.sources.tables import BUCKETS, read_snapshot, snapshot_versions, upsert_latest

SCHEMA = "id long, ts string, v double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.to_timestamp_ntz("ts"))


def _state(spark, target, before=None):
    return sorted((r.id, r.v) for r in read_snapshot(spark, target, before).collect())


def _buckets(target, version):
    return sorted(d for d in os.listdir(os.path.join(target, f"v={version}")) if d.startswith("bucket="))


def test_upsert_rewrites_touched_buckets_and_replays(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    first = [(1, "2024-01-01 00:00:00", 1.0), (2, "2024-01-01 00:00:00", 2.0), (70_000, "2024-01-01 00:00:00", 7.0)]
    assert upsert_latest(spark, target, _rows(spark, first), "id", ["ts"]) == 1
    # a correction of id 2 (newer) and a stale version of id 1 (older): bucket 0 only
    second = [(2, "2024-02-01 00:00:00", 20.0), (1, "2023-12-01 00:00:00", -1.0)]
    for _ in range(2):  # replaying version 2 gives the same table
        upsert_latest(spark, target, _rows(spark, second), "id", ["ts"], version=2)
        assert _state(spark, target) == [(1, 1.0), (2, 20.0), (70_000, 7.0)]
        assert _buckets(target, 2) == ["bucket=0"]
    assert _state(spark, target, before=2) == [(1, 1.0), (2, 2.0), (70_000, 7.0)]
    assert snapshot_versions(spark, target) == [1, 2]


def test_number_of_buckets_does_not_grow_with_the_keys(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    rows = spark.range(-500, 1500).select((F.col("id") * 10_000_019).alias("id"), F.lit("2024-01-01").alias("ts"), F.lit(1.0).alias("v"))
    upsert_latest(spark, target, rows.coalesce(1), "id", ["ts"])
    assert len(_buckets(target, 1)) <= BUCKETS
    assert read_snapshot(spark, target).count() == 2000


def test_a_large_upsert_is_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 100)
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    rows = spark.range(300).selectExpr("id << 16 AS id", "1 AS ts")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        upsert_latest(spark, target, rows, "id", ["ts"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = read_snapshot(spark, target)
    assert stored.count() == 300
    assert len({re.search(r"part-(\d+)", f)[1] for f in stored.inputFiles()}) > 50


def test_a_large_upsert_shuffles_rows_once(spark):
    # Made up: key 7 has most rows, all others two.
    rows = spark.range(4000).selectExpr("CASE WHEN id % 4 < 2 THEN 7 ELSE 100 + id % 1000 END AS id", "id AS ts").withColumn("bucket", F.col("id") % 5)
    merged = versions.latest_versions(rows, "id", ["ts"], rows_per_task=500, together=("bucket", 3))
    few = versions.latest_versions(rows, "id", ["ts"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, few.collect()))
    rare = versions.latest_versions(rows.where("id > 99"), "id", ["ts"], rows_per_task=500, together=("bucket", 3))
    assert rare._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    tasks = rare.select("bucket", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == 5  # each bucket in one task
