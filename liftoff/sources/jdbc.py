"""Relational databases over JDBC: write a table, read it back in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's names for the ways to treat a table that exists.
_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace", properties: dict | None = None) -> None:
    """Write df into a database table (replace, append or fail when present)."""
    df.write.jdbc(url, table, mode=_SAVE_MODES[mode], properties=properties or {})


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table split into ``num_partitions`` parallel range queries on a numeric column.

    The bounds come from one MIN/MAX query run inside the database. Rows outside
    the bounds still land in the first or last range, so every row is read once.
    """
    props = properties or {}
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None and bounds[0] is not None else (0, 0)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def jdbc_roundtrip(
    df: DataFrame,
    url: str,
    table: str,
    partition_column: str = "launch_id",
    num_partitions: int = 8,
    mode: str = "replace",
    properties: dict | None = None,
) -> DataFrame:
    """Store df in a database table, then read the table back in parallel ranges."""
    write_jdbc(df, url, table, mode, properties)
    return read_jdbc_ranges(df.sparkSession, url, table, partition_column, num_partitions, properties)
