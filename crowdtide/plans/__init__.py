"""Job entry points. Each takes a SparkSession, a data directory and keyword options, and returns its main result.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with DuckDB reference queries that the tests compare job results against.
"""
