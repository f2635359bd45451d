"""Daily consumer price indexes from online retail prices, as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – reading and writing tables and files (Parquet, CSV in GBK or UTF-8, JDBC).
* ``functions`` – column expressions (date and price parsing, rounding, catalogue-line fields).
* ``operators`` – DataFrame to DataFrame building blocks (daily prices, basket, panels,
  category indexes, data-quality checks, catalogue parsing, saved-series tools).
* ``plans``     – the published jobs: fixed-base, day-over-day, chained and two-date indexes,
  the daily run and the end-to-end file-to-index flow.
* ``streaming`` – incremental and Structured Streaming variants of cleaning and indexing.

Every function is lazy: it returns a DataFrame plan and leaves execution to Spark.
"""

DEFAULT_START = "2025-05-17"
DEFAULT_END = "2028-05-15"
