"""Who launches how much, from where, and how fast providers correct their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.dates import micros
from liftoff.operators.quantiles import exact_quantiles

_DAY_MICROS = 86_400_000_000


def operator_market_share(launches: DataFrame) -> DataFrame:
    """Each operator's share of a calendar year's launch rows, and its change since the year before.

    The change is null if nobody launched in the year before.
    """
    counts = launches.where(F.col("date").isNotNull()).groupBy("operator", F.year("date").alias("year")).agg(F.count("*").alias("launches"))
    totals = counts.groupBy("year").agg(F.sum("launches").alias("total"))
    shares = counts.join(totals, "year").withColumn("share_pct", F.col("launches") / F.col("total") * 100)
    before = shares.select(F.col("operator").alias("same"), (F.col("year") + 1).alias("next"), F.col("share_pct").alias("earlier"))
    known = totals.select((F.col("year") + 1).alias("year"), F.lit(True).alias("known"))
    change = F.when(F.col("known"), F.col("share_pct") - F.coalesce("earlier", F.lit(0.0)))
    return (
        shares.join(known, "year", "left")
        .join(before, F.col("operator").eqNullSafe(F.col("same")) & (F.col("year") == F.col("next")), "left")
        .select("operator", "year", "launches", "share_pct", change.alias("change_points"))
    )


def correction_lag(launches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per source note: corrections, those without a launch, and days from a launch's arrival to its correction."""
    arrivals = launches.groupBy("launch_id").agg(F.min("recorded_at").alias("arrived"))
    once = corrections.select("correction_id", "launch_id", "corrected_at", "source_note").dropDuplicates(["correction_id"])
    lag = (micros(F.col("corrected_at")) - micros(F.col("arrived"))) / F.lit(_DAY_MICROS)
    lags = once.join(arrivals, "launch_id", "left").select("source_note", lag.alias("lag"))
    sums = lags.groupBy("source_note").agg(
        F.count("*").alias("corrections"),
        F.count_if(F.col("lag").isNull()).alias("unmatched"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.avg("lag").alias("mean_lag_days"),
    )
    spread = exact_quantiles(lags, ["source_note"], "lag", {"median_lag_days": 0.5, "p90_lag_days": 0.9}).withColumnRenamed("source_note", "note")
    return sums.join(spread, F.col("source_note").eqNullSafe(F.col("note")), "left").drop("note", "n")


def site_cadence(launches: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct launches per site and calendar year, against the site's listed launch pads."""
    counts = (
        launches.where(F.col("date").isNotNull() & F.col("site_name").isNotNull())
        .groupBy("site_name", F.year("date").alias("year"))
        .agg(F.count_distinct("launch_id").alias("launches"))
    )
    pads = F.when(F.col("launch_pads") > 0, F.col("launch_pads"))
    return counts.join(sites.select("site_name", "launch_pads"), "site_name", "left").withColumn("launches_per_pad", F.col("launches") / pads)
