"""Predefined batch jobs.

Every job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write
output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules hold DuckDB reference queries that the tests compare the job results against.
"""
