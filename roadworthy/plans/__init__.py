"""Runnable jobs. Each takes a Spark session and a directory of ``<table>.parquet`` entries.

Jobs that only read the stored tables also accept a store directory. No job modifies its input
directory: load jobs work on a copy of the stored tables, and output is written to the path the
caller specifies, or by default to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL.
The tests compare the two.
"""
