"""Batch jobs.

``run_*`` functions are jobs with explicit input and output paths. Functions that take
``(spark, data_dir)`` run one query against a directory of the standard tables and write any
output files to a new scratch directory. Each ``*_sql`` module holds DuckDB reference queries for
the corresponding Spark module, and the tests compare their results.
"""
