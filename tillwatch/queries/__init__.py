"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
lake under the shared scratch directory, so the input is never modified.
Modules ending in ``_sql`` contain equivalent DuckDB SQL queries; the tests compare their results.
"""
