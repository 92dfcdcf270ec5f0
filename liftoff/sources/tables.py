"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Reads are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftoff.sources.csv import read_csv

LAUNCHES = "launches"
ROCKETS = "rockets"
LAUNCH_SITES = "launch_sites"
SATELLITES = "satellites"
LAUNCH_CORRECTIONS = "launch_corrections"
LAUNCH_BOOKINGS = "launch_bookings"

# Types of the catalogue's columns, for input that carries none.
_NAMES_BY_TYPE = {
    "bigint": "launch_id booking_id satellite_id correction_id first_flight payload_to_leo_kg payload_to_gto_kg first_stage_engines "
    "launches_total active_from active_to total_launches altitude_m launch_pads",
    "int": "launch_success reusable is_active_2024",
    "double": "payload_mass_kg booked_mass_kg launch_cost_m_usd historical_success_rate launch_cost_m_usd_2024 cost_per_kg_usd height_m "
    "mass_tonnes latitude longitude success_rate latitude_advantage longitude_of_geo_degrees perigee_km apogee_km eccentricity "
    "inclination_degrees period_minutes launch_mass_kg dry_mass_kg power_watts expected_lifetime_yrs norad_number",
    "timestamp_ntz": "recorded_at corrected_at booked_at",
    "string": "date rocket operator rocket_era site_name mission_name failure_mode country era rocket_type propellant status_2024 "
    "name_and_alternate_names current_official_name country_of_un_registry country_of_operator operator_owner users purpose "
    "detailed_purpose class_of_orbit type_of_orbit date_of_launch contractor country_of_contractor launch_site launch_vehicle "
    "cospar_number comments action source_note customer status",
}
COLUMN_TYPES = {name: kind for kind, names in _NAMES_BY_TYPE.items() for name in names.split()}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, lazily.

    With the setting ``liftoff.input.format`` at ``csv``, the folder holds ``<table>.csv``
    files or folders with a header and missing-value tokens instead of Parquet.
    """
    if spark.conf.get("liftoff.input.format", "parquet") == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", null_tokens=True, types=COLUMN_TYPES)
    return spark.read.parquet(table_path(data_dir, name))
