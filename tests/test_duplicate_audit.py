"""The audit of repeated deliveries gives the same counts when a large table is dealt out to many tasks."""

from pyspark.sql import functions as F

from cardiolens.plans import sites


def test_duplicate_audit_deals_out_large_tables_by_record(spark, monkeypatch, tmp_path):
    # 900 lines of 300 records, a record with very many copies of two lines, and lines without a record id.
    lines = spark.range(900).select((F.col("id") % 300).alias("record_id"), F.col("id").alias("n"))
    hot = spark.range(800).select(F.lit(1000).alias("record_id"), (F.col("id") % 2).alias("n"))
    lost = spark.range(300).select(F.lit(None).cast("long").alias("record_id"), F.col("id").alias("n"))
    site = F.concat(F.lit("S"), F.coalesce("record_id", F.lit(0)) % 2).alias("site_code")
    rows = lines.unionByName(hot).unionByName(lost).select("record_id", site, F.concat(F.lit("f"), "record_id").alias("source_file"), F.col("n").cast("int").alias("source_line"))
    rows.write.parquet(f"{tmp_path}/exam_records.parquet")
    whole = sites.duplicate_audit(spark, str(tmp_path))
    expected = sorted(map(tuple, whole.collect()))
    assert expected == [("S0", 1550, 752, 152, 798, 152), ("S1", 450, 450, 150, 0, 150)]

    monkeypatch.setattr(sites, "LINES_PER_TASK", 250)
    dealt = sites.duplicate_audit(spark, str(tmp_path))
    assert sorted(map(tuple, dealt.collect())) == expected
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
