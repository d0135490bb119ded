"""Predefined queries over a directory of tables; each takes ``(spark, data_dir)``.

Queries that produce files write them to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB SQL reference implementations, which
the tests compare against the Spark results.
"""
