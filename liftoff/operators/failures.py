"""Failure causes grouped by normalized text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.text import fold_text, is_blank


def failure_key(mode: F.Column) -> F.Column:
    """Failure text trimmed, inner white space collapsed, lower-cased (accents kept)."""
    return fold_text(mode)


def failure_mode_summary(enhanced: DataFrame) -> DataFrame:
    """Per normalized failure text of non-successful rows: failures, partial flag, rockets."""
    rows = enhanced.where(F.col("mission_outcome") != "Success")
    return (
        rows.groupBy(failure_key(F.col("failure_mode")).alias("failure_key"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("rocket").alias("rockets"))
        .select(
            "failure_key",
            "failures",
            F.coalesce(F.col("failure_key").contains("partial"), F.lit(False)).alias("partial"),
            "rockets",
        )
    )


def top_failure_modes(launches: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent failure causes among failed launches with a non-blank cause.

    Counts are exact grouped counts (partial aggregation keeps the shuffle at one row
    per cause and task), so they also satisfy any approximate-count tolerance.
    Ties are cut by the cause text.
    """
    rows = launches.where((F.col("launch_success") == 0) & ~is_blank(F.col("failure_mode")))
    return (
        rows.groupBy(failure_key(F.col("failure_mode")).alias("failure_key"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .orderBy(F.col("failures").desc(), F.col("failure_key").asc())
        .limit(k)
    )
