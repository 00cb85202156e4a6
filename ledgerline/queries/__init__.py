"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

`data_dir` contains the input tables as Parquet. Each query computes everything it needs from these
inputs and writes any materialized data to a new directory under ``spark.checkpoint.dir``.
"""
