"""Reports over enhanced launches: counts, rates, scorecards, bands and rollups.

All are grouped aggregates (partial aggregation before the shuffle), so a rocket
holding a large share of rows costs no more than any other group. Success rates are
the mean of non-null ``launch_success`` times 100; means skip nulls; reported means
and percentages are rounded to 2 decimals half away from zero. Where order is part of
a report, ties are broken by the group key ascending with null first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.numeric import pct_mean, round2

COST = "launch_cost_m_usd"
MASS = "payload_mass_kg"


def dataset_overview(enhanced: DataFrame) -> DataFrame:
    """Row count and exact count of distinct non-null rocket names."""
    return enhanced.agg(
        F.count(F.lit(1)).alias("total_launches"),
        F.count_distinct("rocket").alias("unique_rockets"),
    )


def share_by(df: DataFrame, key: str, count_name: str, share_name: str = "percentage") -> DataFrame:
    """Rows per key value (null is a group) and their share of all rows in percent."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    # The total is a window over the already-aggregated rows (one per key value).
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(
        key, count_name, round2(F.col(count_name) * F.lit(100.0) / total).alias(share_name)
    )


def success_rate(enhanced: DataFrame) -> DataFrame:
    """Launch count and share per success flag value."""
    return share_by(enhanced, "launch_success", "launches")


def cost_analysis(enhanced: DataFrame) -> DataFrame:
    """Mean cost per kg per rocket (mean of per-launch ratios), cheapest first."""
    return (
        enhanced.groupBy("rocket")
        .agg(round2(F.avg("cost_per_kg_usd")).alias("avg_cost_per_kg"))
        .orderBy(F.col("avg_cost_per_kg").asc_nulls_first(), F.col("rocket").asc_nulls_first())
    )


def top_rockets(enhanced: DataFrame, k: int = 10) -> DataFrame:
    """The k most-flown rockets by launch rows."""
    return (
        enhanced.groupBy("rocket")
        .agg(F.count(F.lit(1)).alias("launches"))
        .orderBy(F.col("launches").desc(), F.col("rocket").asc_nulls_first())
        .limit(k)
    )


def rocket_performance(enhanced: DataFrame) -> DataFrame:
    """Per-rocket launches, success rate, mean payload and mean cost, most reliable first."""
    return (
        enhanced.groupBy("rocket")
        .agg(
            F.count(F.lit(1)).alias("launches"),
            round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
            round2(F.avg(MASS)).alias("avg_payload"),
            round2(F.avg(COST)).alias("avg_cost"),
        )
        .orderBy(F.col("success_rate").desc_nulls_last(), F.col("rocket").asc_nulls_first())
    )


def business_kpis(enhanced: DataFrame) -> DataFrame:
    """One row of headline figures."""
    return enhanced.agg(
        F.count(F.lit(1)).alias("total_launches"),
        round2(F.avg(COST)).alias("avg_cost_musd"),
        round2(F.avg(MASS)).alias("avg_payload_kg"),
        round2(pct_mean(F.col("launch_success"))).alias("success_rate_pct"),
    )


def rocket_reliability(enhanced: DataFrame, min_launches: int = 5) -> DataFrame:
    """Success rate of rockets with at least ``min_launches`` rows, most reliable first."""
    return (
        enhanced.groupBy("rocket")
        .agg(
            F.count(F.lit(1)).alias("launches"),
            round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
        )
        .where(F.col("launches") >= min_launches)
        .orderBy(F.col("success_rate").desc_nulls_last(), F.col("rocket").asc_nulls_first())
    )


def payload_band(mass: F.Column) -> F.Column:
    """Small below 1000 kg, Medium below 5000 kg, else Heavy (null mass is Heavy)."""
    return (
        F.when(mass < 1000, F.lit("Small")).when(mass < 5000, F.lit("Medium")).otherwise(F.lit("Heavy"))
    )


def cost_band(cost: F.Column) -> F.Column:
    """Low Cost below 50, Medium Cost below 100, else High Cost (null cost is High Cost)."""
    return (
        F.when(cost < 50, F.lit("Low Cost"))
        .when(cost < 100, F.lit("Medium Cost"))
        .otherwise(F.lit("High Cost"))
    )


def _band_report(enhanced: DataFrame, band: F.Column, name: str) -> DataFrame:
    return (
        enhanced.groupBy(band.alias(name))
        .agg(
            F.count(F.lit(1)).alias("launches"),
            round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
        )
    )


def payload_success_analysis(enhanced: DataFrame) -> DataFrame:
    """Launches and success rate per payload-mass band."""
    return _band_report(enhanced, payload_band(F.col(MASS)), "payload_category")


def cost_success_analysis(enhanced: DataFrame) -> DataFrame:
    """Launches and success rate per cost band."""
    return _band_report(enhanced, cost_band(F.col(COST)), "cost_bucket")


def payload_capacity(enhanced: DataFrame) -> DataFrame:
    """Per rocket: launches, listed capacity, mean payload flown and mean utilization."""
    return enhanced.groupBy("rocket").agg(
        F.count(F.lit(1)).alias("launches"),
        F.max("payload_to_leo_kg").alias("payload_to_leo_kg"),
        round2(F.avg(MASS)).alias("avg_payload"),
        round2(F.avg("payload_utilization_pct")).alias("avg_utilization_pct"),
    )


def operator_efficiency(enhanced: DataFrame) -> DataFrame:
    """Launch providers by mean payload utilization (descending), with mean cost per kg."""
    return (
        enhanced.groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("launches"),
            round2(F.avg("payload_utilization_pct")).alias("avg_utilization_pct"),
            round2(F.avg("cost_per_kg_usd")).alias("avg_cost_per_kg"),
        )
        .orderBy(F.col("avg_utilization_pct").desc_nulls_last(), F.col("operator").asc_nulls_first())
    )


def operator_yearly_kpis(enhanced: DataFrame) -> DataFrame:
    """Per operator and calendar year: launches, success rate, mean cost, mean utilization."""
    return (
        enhanced.where(F.col("date").isNotNull())
        .groupBy("operator", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("launches"),
            round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
            round2(F.avg(COST)).alias("avg_cost_musd"),
            round2(F.avg("payload_utilization_pct")).alias("avg_utilization_pct"),
        )
    )


def outcome_rollup(enhanced: DataFrame) -> DataFrame:
    """Counts, success rate and mean cost rolled up era > operator > rocket, plus a total.

    ``level`` is the number of grouping columns; rolled-up columns are null while a
    null inside a grouped column stays a genuine null group (told apart by grouping_id).
    """
    g = enhanced.rollup("rocket_era", "operator", "rocket").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("launches"),
        round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
        round2(F.avg(COST)).alias("avg_cost_musd"),
    )
    # grouping_id bits: rocket_era=4, operator=2, rocket=1 (set when rolled up)
    level = (
        F.lit(3)
        - F.col("_gid").bitwiseAND(4).cast("boolean").cast("int")
        - F.col("_gid").bitwiseAND(2).cast("boolean").cast("int")
        - F.col("_gid").bitwiseAND(1).cast("boolean").cast("int")
    )
    return g.select(
        level.cast("int").alias("level"),
        "rocket_era",
        "operator",
        "rocket",
        "launches",
        "success_rate",
        "avg_cost_musd",
    )


OUTCOMES = ("Success", "Partial Failure", "Failure")


def outcome_by_year_pivot(enhanced: DataFrame) -> DataFrame:
    """Mission outcomes per calendar year, one count column per outcome (0 when none)."""
    p = (
        enhanced.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .pivot("mission_outcome", list(OUTCOMES))
        .agg(F.count(F.lit(1)))
    )
    return p.select(
        "year", *[F.coalesce(F.col(f"`{o}`"), F.lit(0)).cast("long").alias(o.replace(" ", "_")) for o in OUTCOMES]
    )


def capacity_exceedance(enhanced: DataFrame) -> DataFrame:
    """Launch rows whose payload exceeded the listed low-orbit capacity (utilization > 100%)."""
    return enhanced.where(F.col("payload_utilization_pct") > 100).select(
        "launch_id", "rocket", "date", MASS, "payload_to_leo_kg", "payload_utilization_pct"
    )


def cost_payload_correlation_by_era(launches: DataFrame) -> DataFrame:
    """Pearson correlation of reported cost and payload mass within each rocket era."""
    from liftoff.functions.numeric import pearson

    both = F.col(COST).isNotNull() & F.col(MASS).isNotNull()
    return launches.groupBy("rocket_era").agg(
        F.count_if(both).alias("pairs"),
        pearson(F.col(COST), F.col(MASS)).alias("correlation"),
    )
