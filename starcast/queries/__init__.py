"""Predefined queries over a directory of Parquet tables. Each query is a function of ``(spark, data_dir)``.

Queries that write tables also accept an ``output`` directory, which defaults to a new one under the shared directory.
The ``*_SQL`` constant next to a query is its DuckDB SQL reference implementation; the tests compare the two results.
"""
