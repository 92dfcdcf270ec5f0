"""Launches matched against the reference tables: rockets, sites and satellites.

Launch rows are always aggregated per join key first (map-side combine), and only
those per-key summaries meet the small reference tables, so a hot rocket or site
adds one row to a join, not a third of the launch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.dates import parse_iso_date
from liftoff.functions.numeric import nan_to_null, pct_mean, round2
from liftoff.functions.text import strip_space
from liftoff.operators.quantiles import exact_quantiles


def orphan_launch_rockets(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Rocket values (null included) with no exact rockets match, with a likely intended name.

    suggested_match is the smallest rockets name whose trimmed, lower-cased form
    equals the orphan's; null when none or when the orphan value is null.
    """
    counts = launches.groupBy("rocket").agg(F.count(F.lit(1)).alias("launches"))
    names = rockets.select(F.col("rocket").alias("_name")).distinct()
    orphans = counts.join(names, counts["rocket"] == names["_name"], "left_anti")
    folded = rockets.groupBy(F.lower(strip_space(F.col("rocket"))).alias("_fold")).agg(F.min("rocket").alias("suggested_match"))
    out = orphans.join(folded, F.lower(strip_space(orphans["rocket"])) == folded["_fold"], "left")
    return out.select("rocket", "launches", "suggested_match")


def satellite_launch_match(satellites: DataFrame, launches: DataFrame) -> DataFrame:
    """Per satellite: distinct launches of its vehicle on its launch day, and the smallest id."""
    per_day = (
        launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
        .groupBy(F.col("rocket").alias("_veh"), F.to_date("date").alias("_day"))
        .agg(F.count_distinct("launch_id").alias("matches"), F.min("launch_id").alias("launch_id"))
    )
    sats = satellites.select("satellite_id", "launch_vehicle", parse_iso_date(F.col("date_of_launch")).alias("_sday"))
    joined = sats.join(
        per_day,
        (sats["launch_vehicle"] == per_day["_veh"]) & (sats["_sday"] == per_day["_day"]),
        "left",
    )
    return joined.select(
        "satellite_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "launch_id"
    )


def site_launch_summary(launches: DataFrame, sites: DataFrame) -> DataFrame:
    """Per launch_sites row: location, launches, success rate and first/last observed year."""
    per_site = launches.groupBy(F.col("site_name").alias("_site")).agg(
        F.count(F.lit(1)).alias("launches"),
        round2(pct_mean(F.col("launch_success"))).alias("success_rate"),
        F.min(F.year("date")).alias("first_year"),
        F.max(F.year("date")).alias("last_year"),
    )
    s = sites.select("site_name", "country", nan_to_null(F.col("latitude")).alias("latitude"),
                     nan_to_null(F.col("longitude")).alias("longitude"))
    joined = s.join(per_site, s["site_name"] == per_site["_site"], "left")
    return joined.select(
        "site_name",
        "country",
        "latitude",
        "longitude",
        F.coalesce("launches", F.lit(0)).cast("long").alias("launches"),
        "success_rate",
        "first_year",
        "last_year",
    )


def site_coordinate_check(sites: DataFrame) -> DataFrame:
    """One row per site and coordinate problem (missing or out of range)."""
    lat = F.col("latitude")
    lon = F.col("longitude")
    problems = F.array_compact(
        F.array(
            F.when(lat.isNull() | F.isnan(lat), F.lit("latitude_missing")),
            F.when(~F.isnan(lat) & ((lat < -90) | (lat > 90)), F.lit("latitude_out_of_range")),
            F.when(lon.isNull() | F.isnan(lon), F.lit("longitude_missing")),
            F.when(~F.isnan(lon) & ((lon < -180) | (lon > 180)), F.lit("longitude_out_of_range")),
        )
    )
    return sites.select("site_name", F.explode(problems).alias("problem"))


def _per_rocket(launches: DataFrame) -> DataFrame:
    return launches.groupBy(F.col("rocket").alias("_rk")).agg(
        F.count(F.lit(1)).alias("_launches"),
        F.avg(F.col("launch_success").cast("double")).alias("_mean_ok"),
        F.min(F.year("date")).alias("_first"),
        F.max(F.year("date")).alias("_last"),
    )


def rocket_flight_span(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Per rockets row: listed first flight and total against the launches recorded for it."""
    per = _per_rocket(launches)
    j = rockets.join(per, rockets["rocket"] == per["_rk"], "left")
    return j.select(
        "rocket",
        "first_flight",
        "launches_total",
        F.coalesce("_launches", F.lit(0)).cast("long").alias("observed_launches"),
        F.col("_first").alias("first_observed_year"),
        F.col("_last").alias("last_observed_year"),
        (F.col("_first") < F.col("first_flight")).alias("early_record"),
    )


def observed_vs_listed_reliability(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Listed historical success rate against the rate observed in launches, per flown rocket."""
    per = _per_rocket(launches)
    j = rockets.join(per, rockets["rocket"] == per["_rk"], "inner")
    listed = nan_to_null(F.col("historical_success_rate")) * F.lit(100.0)
    observed = F.col("_mean_ok") * F.lit(100.0)
    return j.select(
        "rocket",
        listed.alias("listed_rate"),
        F.col("_launches").alias("launches"),
        observed.alias("observed_rate"),
        (observed - listed).alias("difference"),
    )


def rocket_cost_comparison(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Per priced rockets row: list price against the exact median reported launch cost."""
    reported = launches.where(F.col("rocket").isNotNull() & F.col("launch_cost_m_usd").isNotNull())
    meds = exact_quantiles(reported, ["rocket"], "launch_cost_m_usd", {"median_cost": 0.5}).select(
        F.col("rocket").alias("_rk"), F.col("n").alias("_reported"), "median_cost"
    )
    priced = rockets.where(F.col("launch_cost_m_usd_2024") > 0)
    j = priced.join(meds, priced["rocket"] == meds["_rk"], "left")
    return j.select(
        "rocket",
        F.col("launch_cost_m_usd_2024").alias("list_price"),
        F.coalesce("_reported", F.lit(0)).cast("long").alias("reported"),
        "median_cost",
        (F.col("median_cost") / F.col("launch_cost_m_usd_2024")).alias("ratio"),
    )
