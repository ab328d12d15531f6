"""Batch jobs.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output
also accept `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`. A `.sql` file
next to a job holds the equivalent DuckDB query, which the tests use to verify the job's result.
"""
