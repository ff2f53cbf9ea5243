"""Named queries: each takes ``(spark, data_dir)``, reads its tables and returns a DataFrame.

Queries that write output also take ``output_dir``. If it is set, they resume from a previous run's
state in that directory; otherwise they use a new directory under ``spark.checkpoint.dir``.

Queries expressible in SQL have a simple DuckDB reference implementation in the adjacent
``<QUERY>_SQL`` constant. That SQL is only run by the tests, which compare the two results.
"""
