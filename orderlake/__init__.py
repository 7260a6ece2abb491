"""orderlake: daily e-commerce order analytics on Spark.

The package reads a product catalogue, warehouse stock, daily order files and a
flat order feed, cleans them into a date-partitioned order table, and builds
revenue, product, stock, return, customer and file-quality reports on top of it.

Layout:

- ``functions``  column expressions (date parsing, money, status flags, percents)
- ``sources``    readers and writers (Parquet tables, header CSV, JDBC, stored tables)
- ``operators``  DataFrame -> DataFrame transformations and reports
- ``plans``      jobs that write stored tables (day loads, backfill, nightly run)
- ``streaming``  Structured Streaming versions of the file-landing jobs
- ``jobs``       one function per named job, taking ``(spark, source_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
