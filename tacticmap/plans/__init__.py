"""Named queries over a directory of stored tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that passes the stored tables to the
operators and jobs. An accompanying ``*_SQL`` constant is the DuckDB reference implementation,
written for clarity rather than scale. The tests compare the two results.
"""
