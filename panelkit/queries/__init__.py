"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it.

Where a query can be expressed in SQL, a ``_SQL`` constant next to it provides a simple reference
implementation in DuckDB's dialect. The tests compare each query with its reference SQL.
"""
