"""Reports, analytics, consolidation, ingestion and catalog jobs.

Each job comes in two forms: a function over DataFrames, and a ``<name>_job(spark, root)`` form
that reads the tables of a table root (``<root>/<table>.parquet``) and calls the first.  Where a
result can be stated exactly in SQL, the module also carries that SQL (DuckDB dialect, over views
named like the tables) that states the same result, for tests.
"""
