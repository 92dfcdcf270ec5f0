"""Distinct launches over any period from small monthly summaries.

A launch delivered again in another month counts once over both, so monthly counts cannot
be added. Each operator and month therefore keeps a sketch of its launch ids. Sketches can
be merged: those of several months give the distinct launches of the whole period, and new
records are added to a month without reading its old ones. Adding a record twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.dates import month_start

# 2**14 registers: a standard error below 1%, and 16 KB at most for one month.
SKETCH_BITS = 14


def monthly_summaries(launches: DataFrame) -> DataFrame:
    """``operator, month, launches`` (a sketch of launch ids) and ``recorded_to`` per month of arrival."""
    return launches.groupBy("operator", month_start(F.col("recorded_at")).alias("month")).agg(
        F.hll_sketch_agg("launch_id", SKETCH_BITS).alias("launches"), F.max("recorded_at").alias("recorded_to")
    )


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of the records behind both tables."""
    return stored.unionByName(new).groupBy("operator", "month").agg(
        F.hll_union_agg("launches").alias("launches"), F.max("recorded_to").alias("recorded_to")
    )


def launch_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct launches per operator over each month and those before it, ``months`` in all.

    Every month from the operator's first to its last has a row; launches without an
    operator form a group of their own.
    """
    span = summaries.groupBy("operator").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("operator", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    covered = summaries.select("operator", "month", "launches", later).select("operator", F.add_months("month", F.col("later")).alias("month"), "launches")
    merged = covered.groupBy("operator", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("launches")).alias("n"))
    same = every["operator"].eqNullSafe(merged["operator"]) & (every["month"] == merged["month"])
    return every.join(merged, same, "left").select(every["operator"], every["month"], F.coalesce("n", F.lit(0)).cast("long").alias(f"launches_{months}m"))
