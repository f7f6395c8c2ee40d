"""Predefined jobs over an order database and its lake replica.

Each job takes a SparkSession and a directory of Parquet tables (see `plans.orders`) and returns a
DataFrame. Any files it writes go to a new directory under `spark.checkpoint.dir`. If a job's result
can be expressed in SQL, the adjacent `<JOB>_SQL` constant holds the equivalent DuckDB query, which
the tests use as the reference.
"""
