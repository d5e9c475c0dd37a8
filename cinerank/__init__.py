"""cinerank: ratings analytics and collaborative-filtering recommendations on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so
Catalyst plans each job end to end: filters reach the Parquet scan, aggregates
combine map-side, and joins pick their strategy from table sizes.

Layout:

* ``sources``   - readers and writers: project tables, text deliveries, CSV, sinks.
* ``functions`` - reusable column expressions (split buckets, dot products, line grammar).
* ``operators`` - DataFrame-to-DataFrame building blocks (statistics, splits,
  scoring, recommendation, ALS, evaluation, data quality).
* ``plans``     - end-to-end jobs that read the tables from a data folder and
  return a result DataFrame; each has a ``(spark, data_dir)`` signature.
* ``streaming`` - Structured Streaming versions of ingest, counting, upsert and scoring.
"""

__version__ = "0.1.0"
