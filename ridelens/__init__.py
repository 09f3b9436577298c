"""Bike-share trip analytics on Spark.

The package loads delivered monthly trip files through raw, staging and mart
layers into a date-partitioned Parquet fact table, and answers dashboard
questions over it (headline figures, time series, rider and bike mix,
weekday/weekend use, busiest stations, written insights) as lazy Spark
DataFrames.

Layout:

- ``sources``: readers for the stored tables and the delivered CSV files.
- ``functions``: column expressions (flags, calendar, parsing, formatting).
- ``operators``: filters, aggregates, series and rankings over trips.
- ``plans``: composed jobs (dashboard reports, per-request serving, the
  load pipeline, the reusable rollup, data-quality reports).
- ``streaming``: Structured Streaming variants of the load and the rollup.
"""

__version__ = "0.1.0"
