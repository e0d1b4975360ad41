"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new scratch
directory. Where a result can be expressed in plain SQL, a constant ending in ``_SQL`` next to the query
holds the equivalent DuckDB SQL for the default rules; the tests check the query against it.
"""
