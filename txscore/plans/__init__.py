"""Prebuilt jobs that run on a directory of input tables.

Each job takes a SparkSession and that directory, and returns its result as a DataFrame. Jobs that write data
also take `output`, which defaults to a new directory under `spark.checkpoint.dir`. The `*_sql` modules contain
equivalent DuckDB SQL, which the tests use as reference implementations.
"""
