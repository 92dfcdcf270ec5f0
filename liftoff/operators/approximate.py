"""Approximate aggregates for very large tables: sketches with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.operators.outliers import cost_outliers
from liftoff.operators.quantiles import approx_quantiles


def approx_rockets_per_year(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rockets per calendar year (HyperLogLog++ with relative error rsd)."""
    return (
        launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(F.approx_count_distinct("rocket", rsd).alias("distinct_rockets"))
    )


def approx_cost_quartiles(launches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per rocket: cost count and approximate quartiles (each one of the rocket's costs)."""
    rows = launches.where(F.col("rocket").isNotNull())
    return approx_quantiles(rows, ["rocket"], "launch_cost_m_usd", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)


def approx_cost_outliers(enhanced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Cost outliers with fences from approximate quartiles (rank error about n / accuracy)."""
    return cost_outliers(enhanced, approx_accuracy=accuracy)
