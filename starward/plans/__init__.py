"""Batch jobs.

Each job is a function over DataFrames or stored tables, paired with a `(spark, data_dir)` entry
point that runs it on a directory of input tables and returns the result. For jobs that write data,
the entry point provides a new directory under `spark.checkpoint.dir`.
"""
