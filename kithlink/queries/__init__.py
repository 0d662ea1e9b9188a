"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept
an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain DuckDB SQL reference implementations of the corresponding queries. The
tests compare their results.
"""
