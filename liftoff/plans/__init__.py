"""Named queries over a data folder, and whole batch jobs.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the tables of
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; jobs that
store tables or files do so before returning what they stored.
"""
