"""Run one cardiolens job over a folder of exam tables.

    python -m cardiolens.cli reports.report_risk_by_sex /data/exams --show 20
    python -m cardiolens.cli sites.late_delivery_audit /data/exams --output /data/out/late

The job is named as ``<plans module>.<function>``; every job takes the Spark
session and the folder holding the ``<name>.parquet`` tables.  The session
comes from the environment (``spark-submit`` configuration or defaults), and
``spark.checkpoint.dir`` must name shared storage for jobs that write.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardiolens", description="Run a cardiolens job.")
    parser.add_argument("job", help="plans module and function, e.g. reports.report_risk_by_sex")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cardiolens.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"cardiolens {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
