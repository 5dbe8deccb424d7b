"""Predefined queries over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that persist tables or models write to a new directory under `spark.checkpoint.dir`; call the underlying
job directly to choose the location. Queries that can be expressed in SQL have a `<QUERY>_SQL` constant containing
the equivalent DuckDB statement, which the tests use as the reference.
"""
