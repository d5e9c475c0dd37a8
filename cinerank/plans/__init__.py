"""End-to-end jobs over a data folder of Parquet tables.

Every job has the signature ``(spark, data_dir, ...)`` and returns a DataFrame.
Jobs that publish tables or files also take an output folder; when none is
given they write under the session's shared checkpoint location.  Where a
job's result can be stated in SQL, the module carries that statement as a
constant named after what it computes; the tests run it in DuckDB over the same
tables and compare.
"""
