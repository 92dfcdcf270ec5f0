"""liftoff: batch and streaming analytics over launch, rocket, site and satellite records.

Every job is a composition of Spark DataFrame operations: cleaning and typing raw
records, enriching launches with rocket capacity and cascade-imputed costs, reports,
gap-filled time series, profiles, quality checks, corrections merges and
Structured Streaming counters.

Layout:
    functions/  column expressions (text, dates, numbers)
    sources/    readers and writers (Parquet, CSV, catalog tables, JDBC)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named queries over a data folder, and whole jobs
    streaming/  Structured Streaming jobs and sinks
"""

__version__ = "0.1.0"
