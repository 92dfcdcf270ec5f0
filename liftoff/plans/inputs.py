"""The typed inputs every query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftoff.operators.enrich import enhance_launches, enrich_with_audit
from liftoff.operators.ingest import clean_launches, clean_satellites
from liftoff.session import fingerprint, scratch_scope, spread
from liftoff.sources.catalog import qualified, store_table
from liftoff.sources.tables import (
    LAUNCH_BOOKINGS,
    LAUNCH_CORRECTIONS,
    LAUNCH_SITES,
    LAUNCHES,
    ROCKETS,
    SATELLITES,
    read_table,
    table_path,
)


def raw_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch records as delivered, spread over the task slots when the scan is narrow."""
    return spread(read_table(spark, data_dir, LAUNCHES))


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch records after ingest: tokens and NaN null, dates parsed."""
    return clean_launches(raw_launches(spark, data_dir))


def rockets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROCKETS)


def launch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAUNCH_SITES)


def raw_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SATELLITES)


def satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_satellites(raw_satellites(spark, data_dir))


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAUNCH_CORRECTIONS)


def enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enhanced launches (capacity, imputed cost, cost per kg, utilization, outcome).

    Like the batch run, reports read a stored enhanced table: it is built once per
    session database and input fingerprint (paths, sizes and modification times of
    the launch and rocket files) and reused by every later query over the same
    inputs; changed inputs get a new table.
    """
    key = fingerprint(spark, [table_path(data_dir, LAUNCHES), table_path(data_dir, ROCKETS)])
    name = qualified(spark, f"enhanced_launches_{key}")
    if not spark.catalog.tableExists(name):
        with scratch_scope(spark):  # the per-key cost tables are dropped once the table is stored
            store_table(enhance_launches(launches(spark, data_dir), rockets(spark, data_dir)), name, "replace")
    return spark.table(name)


def enhanced_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_audit(launches(spark, data_dir), rockets(spark, data_dir))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAUNCH_BOOKINGS)
