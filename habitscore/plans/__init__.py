"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries use the parameters in ``defaults`` and write only to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
