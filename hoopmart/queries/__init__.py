"""Predefined reports and job runs over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Inputs are never modified: jobs
write to a new directory in the session's shared scratch space. Each module has a matching
``*_sql.py`` with an independent DuckDB SQL reference implementation used by the tests.
"""
