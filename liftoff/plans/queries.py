"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<data_dir>/<table>.parquet``. Queries that
store tables or files write them under the session's catalog and output folder
(see plans.jobs.output_root) before returning what they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.operators import (
    approximate,
    dedup,
    enrich,
    failures,
    fleet,
    market,
    matching,
    reports,
    sequences,
    validation,
)
from liftoff.operators.asof import vehicle_records
from liftoff.operators.corrections import merge_corrections, record_history
from liftoff.operators.difference import table_difference
from liftoff.operators.ingest import clean_launches
from liftoff.operators.model import launch_success_scores
from liftoff.operators.names import organisation_matches
from liftoff.operators.ranges import orbit_crowding as crowding
from liftoff.operators.reach import launch_reach
from liftoff.operators.reliability import adjusted_reliability
from liftoff.operators.shifts import reliability_shifts
from liftoff.operators.survival import first_failure_survival as survival
from liftoff.plans import inputs, jobs
from liftoff.session import fingerprint, materialize, scratch_path
from liftoff.sources.catalog import qualified, store_table
from liftoff.sources.csv import read_csv, write_csv
from liftoff.sources.tables import LAUNCH_CORRECTIONS, LAUNCHES, table_path
from liftoff.streaming.matching import close_matches, correction_matches, start_correction_match


def _write_mode(spark: SparkSession) -> str:
    """How jobs store their tables: the setting ``liftoff.write.mode``, else ``replace``."""
    return spark.conf.get("liftoff.write.mode", "replace")


# --- ingest, enrichment and quality ---------------------------------------------

def launch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launch records, stored as the ``launches`` table."""
    return store_table(inputs.launches(spark, data_dir), "launches", "replace")


def enhanced_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches with capacity, cascade-imputed costs, cost per kg, utilization and outcome."""
    return inputs.enhanced(spark, data_dir)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs missing before the imputation cascade, filled by it, and left unresolved."""
    return enrich.imputation_audit(inputs.enhanced_with_audit(spark, data_dir))


def launch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each launch, stored as ``launches_dedup``."""
    return store_table(dedup.latest_versions(inputs.launches(spark, data_dir)), "launches_dedup", "replace")


def launch_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launches stored as ``launches_corrected``, then corrections merged into it in place."""
    store_table(inputs.launches(spark, data_dir), "launches_corrected", "replace")
    return jobs.merge_corrections_in_place(spark, "launches_corrected", inputs.corrections(spark, data_dir))


def launch_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each launch record and its period, stored as ``launch_history``."""
    history = record_history(inputs.launches(spark, data_dir), inputs.corrections(spark, data_dir))
    return store_table(history, "launch_history", "replace")


def launch_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch facts with the rocket, operator and site that their keys name; facts and dimensions stored."""
    return jobs.star_schema(spark, inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir), inputs.launch_sites(spark, data_dir))


def launch_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launches loaded by month of arrival; the folder's own target table takes up where the last run ended."""
    name = f"launches_incremental_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    return jobs.incremental_load(spark, inputs.launches(spark, data_dir), name)


def launch_tables_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store launches, rockets and enhanced launches (replace mode); rows per table."""
    return jobs.store_launch_tables(spark, inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir), _write_mode(spark))


def launch_sites_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch sites stored unchanged when valid; empty otherwise."""
    sites = inputs.launch_sites(spark, data_dir)
    stored = jobs.load_launch_sites(sites)
    return stored if stored is not None else sites.limit(0)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enhanced launches written as CSV with a header (folder overwritten), read back typed."""
    df = inputs.enhanced(spark, data_dir)
    path = f"{jobs.new_run_dir(spark, 'csv_export')}/enhanced_launches"
    write_csv(df, path, mode="overwrite")
    return read_csv(spark, path, schema=df.schema)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reports written as files and five profiles, over the stored enhanced table."""
    return jobs.report_bundle(spark, inputs.enhanced(spark, data_dir))


def launch_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run over the data folder; returns its manifest."""
    return jobs.etl_run(
        spark,
        inputs.raw_launches(spark, data_dir),
        inputs.rockets(spark, data_dir),
        inputs.launch_sites(spark, data_dir),
        inputs.raw_satellites(spark, data_dir),
        mode=_write_mode(spark),
    )


# --- reports over enhanced launches ------------------------------------------------

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(inputs.enhanced(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.success_rate(inputs.enhanced(spark, data_dir))


def cost_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_analysis(inputs.enhanced(spark, data_dir))


def top_rockets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rockets(inputs.enhanced(spark, data_dir))


def rocket_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rocket_performance(inputs.enhanced(spark, data_dir))


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_kpis(inputs.enhanced(spark, data_dir))


def rocket_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rocket_reliability(inputs.enhanced(spark, data_dir))


def payload_success_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payload_success_analysis(inputs.enhanced(spark, data_dir))


def cost_success_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_success_analysis(inputs.enhanced(spark, data_dir))


def approx_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_cost_outliers(inputs.enhanced(spark, data_dir))


def payload_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payload_capacity(inputs.enhanced(spark, data_dir))


def operator_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operator_efficiency(inputs.enhanced(spark, data_dir))


def operator_yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operator_yearly_kpis(inputs.enhanced(spark, data_dir))


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_rollup(inputs.enhanced(spark, data_dir))


def outcome_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_by_year_pivot(inputs.enhanced(spark, data_dir))


def capacity_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_exceedance(inputs.enhanced(spark, data_dir))


def era_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly launch count, mean and exact median imputed cost per rocket era."""
    from liftoff.functions.numeric import round2
    from liftoff.operators.quantiles import exact_quantiles

    dated = inputs.enhanced(spark, data_dir).where(F.col("date").isNotNull()).select(
        "rocket_era", F.year("date").alias("year"), "launch_cost_m_usd"
    )
    counts = dated.groupBy("rocket_era", "year").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count("launch_cost_m_usd").alias("costed"),
        round2(F.avg("launch_cost_m_usd")).alias("avg_cost_musd"),
    )
    meds = exact_quantiles(dated, ["rocket_era", "year"], "launch_cost_m_usd", {"median_cost_musd": 0.5}).drop("n")
    on = counts["rocket_era"].eqNullSafe(meds["rocket_era"]) & (counts["year"] == meds["year"])
    return counts.join(meds, on, "left").select(
        counts["rocket_era"], counts["year"], "launches", "costed", "avg_cost_musd", "median_cost_musd"
    )


def failure_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_mode_summary(inputs.enhanced(spark, data_dir))


def top_rockets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.top_rockets_per_year(inputs.enhanced(spark, data_dir))


# --- time series ---------------------------------------------------------------------


# --- profiles --------------------------------------------------------------------------


# --- queries over typed launches ---------------------------------------------------------

def launch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.launch_gaps(inputs.launches(spark, data_dir))


def success_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.success_streaks(inputs.launches(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.late_arrivals(inputs.launches(spark, data_dir))


def cost_payload_correlation_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_payload_correlation_by_era(inputs.launches(spark, data_dir))


def approx_rockets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_rockets_per_year(inputs.launches(spark, data_dir))


def approx_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_cost_quartiles(inputs.launches(spark, data_dir))


def approx_failure_mode_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.top_failure_modes(inputs.launches(spark, data_dir))


def launch_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_success_scores(inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir))


def orphan_launch_rockets(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.orphan_launch_rockets(inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir))


def rocket_flight_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.rocket_flight_span(inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir))


def observed_vs_listed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.observed_vs_listed_reliability(inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir))


def rocket_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.rocket_cost_comparison(inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir))


def site_launch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.site_launch_summary(inputs.launches(spark, data_dir), inputs.launch_sites(spark, data_dir))


def site_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.site_coordinate_check(inputs.launch_sites(spark, data_dir))


def satellite_launch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.satellite_launch_match(inputs.raw_satellites(spark, data_dir), inputs.launches(spark, data_dir))


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.operator_market_share(inputs.launches(spark, data_dir))


def correction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.correction_lag(inputs.launches(spark, data_dir), inputs.corrections(spark, data_dir))


def site_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.site_cadence(inputs.launches(spark, data_dir), inputs.launch_sites(spark, data_dir))


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.reference_integrity(
        inputs.launches(spark, data_dir), inputs.rockets(spark, data_dir), inputs.launch_sites(spark, data_dir),
        inputs.raw_satellites(spark, data_dir), inputs.corrections(spark, data_dir),
    )


def reliability_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.reliability_growth(inputs.launches(spark, data_dir))


def satellite_rocket_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.satellite_rocket_choice(inputs.raw_satellites(spark, data_dir), inputs.rockets(spark, data_dir), inputs.launches(spark, data_dir))


def satellites_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.satellites_in_service(inputs.satellites(spark, data_dir))


def launch_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly launch rows of 2023 and 2024, forecast from the records before."""
    return fleet.launch_volume_forecast(inputs.launches(spark, data_dir), dt.date(2023, 1, 1))


# --- satellites ----------------------------------------------------------------------------


def satellite_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed satellite catalogue, stored as the ``satellites`` table."""
    return store_table(inputs.satellites(spark, data_dir), "satellites", "replace")


def satellite_vehicle_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each satellite, its vehicle's flight record as it stood before launch day."""
    return vehicle_records(inputs.satellites(spark, data_dir), inputs.launches(spark, data_dir))


def orbit_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each satellite, how many others cross its range of altitudes."""
    return crowding(inputs.raw_satellites(spark, data_dir))


# --- checks across tables and versions -------------------------------------------------

def organisation_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation names within two edits of each other, to review before they are merged."""
    satellites = inputs.raw_satellites(spark, data_dir)
    return organisation_matches([
        inputs.launches(spark, data_dir).select("operator"),
        inputs.rockets(spark, data_dir).select("operator"),
        inputs.launch_sites(spark, data_dir).select("operator"),
        satellites.select("operator_owner"),
        satellites.select("contractor"),
        inputs.bookings(spark, data_dir).select("customer"),
    ])


def launch_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches added, removed or changed between the records of the end of 2023 and the corrected ones of today."""
    launches = materialize(inputs.launches(spark, data_dir), "launches")  # both versions are read several times
    old = launches.where(F.col("recorded_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    return table_difference(old, merge_corrections(launches, inputs.corrections(spark, data_dir)), "launch_id")


def first_failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rockets without a failure after so many flights."""
    return survival(inputs.launches(spark, data_dir))


def rocket_reliability_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate of each rocket, drawn towards its era's where it has flown little, with an interval."""
    return adjusted_reliability(inputs.launches(spark, data_dir))


def operator_launch_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different launches each operator reported in any twelve months, from stored monthly summaries.

    The summaries are kept for as long as the input's files stay as they are.
    """
    table = "launch_summaries_" + fingerprint(spark, [table_path(data_dir, LAUNCHES)])
    return launch_reach(jobs.update_launch_summaries(spark, inputs.launches(spark, data_dir), table))


def operator_reliability_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between which an operator's success rate shifted lastingly."""
    return reliability_shifts(inputs.launches(spark, data_dir))


# --- streaming (each run reads everything available now, then returns the final state) --

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """(checkpoint location, unique suffix) for one run of a streaming query."""
    path = scratch_path(spark, name)
    return f"{path}/checkpoint", path.rsplit("-", 1)[-1]


# --- building blocks exposed as queries ------------------------------------------------

def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns of each input: whether present (exact name) and how many rows fill them."""
    from liftoff.operators.validation import column_report

    return column_report(
        [
            ("launches", inputs.raw_launches(spark, data_dir), validation.LAUNCH_REQUIRED),
            ("rockets", inputs.rockets(spark, data_dir), validation.ROCKET_REQUIRED),
            ("launch_sites", inputs.launch_sites(spark, data_dir), validation.SITE_REQUIRED),
            ("satellites", inputs.raw_satellites(spark, data_dir), ("class_of_orbit", "launch_mass_kg")),
        ]
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch row's raw date text, the parsed timestamp and whether it was blank or bad."""
    from liftoff.functions.dates import parse_iso_timestamp
    from liftoff.functions.text import is_blank

    raw = inputs.raw_launches(spark, data_dir)
    parsed = parse_iso_timestamp(F.col("date"))
    status = F.when(is_blank(F.col("date")), "blank").when(parsed.isNull(), "unparseable").otherwise("parsed")
    return raw.select("launch_id", F.col("date").alias("date_text"), parsed.alias("date"), status.alias("status"))


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launches with a usable date, as the calendar series use them."""
    return inputs.launches(spark, data_dir).where(F.col("date").isNotNull())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored enhanced-launches table, read back from the catalog."""
    from liftoff.sources.catalog import table_scan as scan

    store_table(inputs.enhanced(spark, data_dir), "enhanced_launches", "replace")
    return scan(spark, "enhanced_launches")


# SQL over the stored tables: launches per era and outcome, for eras with at least
# :min_launches rows. Table names are bound as identifiers, values as parameters.
OUTCOMES_BY_ERA_SQL = """
SELECT rocket_era, mission_outcome, count(*) AS launches,
       round(avg(launch_cost_m_usd), 2) AS avg_cost_musd
FROM IDENTIFIER(:table)
GROUP BY rocket_era, mission_outcome
HAVING count(*) >= :min_launches
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL run over the stored enhanced table, with bound parameters."""
    from liftoff.sources.catalog import qualified
    from liftoff.sources.catalog import sql_query as run_sql

    store_table(inputs.enhanced(spark, data_dir), "enhanced_launches", "replace")
    table = qualified(spark, "enhanced_launches").replace("`", "")
    return run_sql(spark, OUTCOMES_BY_ERA_SQL, {"table": table, "min_launches": 1})


# What sql_report runs unless the caller supplies another text.
OUTCOMES_BY_COUNTRY_SQL = """
SELECT s.country, e.mission_outcome, COUNT(*) AS launches
FROM enhanced_launches e JOIN launch_sites s ON e.site_name = s.site_name
GROUP BY s.country, e.mission_outcome
"""
