"""Predefined jobs on the hiring tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the underlying function in ``plans`` or ``streaming``.

The ``*_sql`` modules contain the DuckDB reference queries that the jobs are tested against.
"""
