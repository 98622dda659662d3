"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Where the result can be expressed
in SQL, the corresponding ``*_sql`` module provides an independent DuckDB reference query that the
tests compare against.
"""
