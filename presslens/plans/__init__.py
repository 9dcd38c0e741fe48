"""Predefined analyses over a directory of Parquet tables.

Each public function takes ``(spark, data_dir)``, reads its input tables by name and returns a
DataFrame. Functions that also write results take an ``output`` directory, which defaults to a new
path under the session's shared directory.

Where a result can be expressed in SQL, a DuckDB reference query follows the function as
``<NAME>_SQL``. These queries favor readability over scalability, and the tests check that both
implementations return the same result.
"""
