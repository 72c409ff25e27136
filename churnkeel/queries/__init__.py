"""Predefined reports and jobs over a directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a new
directory under the session's shared scratch directory. Where SQL can express a result exactly, the
query's ``*_sql`` module provides a DuckDB reference implementation, and the tests compare the two.
"""
