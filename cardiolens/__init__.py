"""cardiolens: cohort and risk analytics for cardiac exam data on Apache Spark.

Subpackages:

* ``sources``   - table, archive, CSV and catalog input/output;
* ``functions`` - SQL column expressions (exact rounding, cohort labels);
* ``operators`` - general DataFrame operators (versions, imputation, fills,
  scaling, profiling, summaries, splits, metrics, models);
* ``plans``     - the concrete jobs and reports over the exam tables;
* ``streaming`` - incremental, restartable versions of the ingest jobs.
"""
