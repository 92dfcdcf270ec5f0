"""Whole batch jobs: the ETL run, the report bundle, table stores and incremental loads.

Jobs store each result once (a catalog table or files) and read it back, so the
expensive enrichment runs once per job and every report starts from the stored
table. They return manifests: one row per output with its row count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.functions.dates import month_start
from liftoff.operators import outliers, profiling, reports, satellites, timeseries
from liftoff.operators.corrections import merge_corrections
from liftoff.operators.enrich import enhance_launches
from liftoff.operators.ingest import clean_launches, clean_satellites
from liftoff.operators.quality import quality_report
from liftoff.operators.reach import merge_summaries, monthly_summaries
from liftoff.operators.validation import (
    LAUNCH_REQUIRED,
    ROCKET_REQUIRED,
    SITE_REQUIRED,
    require_columns,
    validate_columns,
)
from liftoff.operators.warehouse import dimension, launch_facts
from liftoff.session import materialize, scratch_scope
from liftoff.sources.catalog import qualified, session_database, store_table
from liftoff.sources.csv import read_csv, write_csv
from liftoff.sources.tables import COLUMN_TYPES, LAUNCH_SITES, LAUNCHES, ROCKETS, SATELLITES

# The ten standard reports over enhanced launches, by output name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dataset_overview": reports.dataset_overview,
    "success_rate": reports.success_rate,
    "cost_analysis": reports.cost_analysis,
    "top_rockets": reports.top_rockets,
    "rocket_performance": reports.rocket_performance,
    "business_kpis": reports.business_kpis,
    "rocket_reliability": reports.rocket_reliability,
    "payload_success_analysis": reports.payload_success_analysis,
    "cost_success_analysis": reports.cost_success_analysis,
    "cost_outlier": outliers.cost_outliers,
}

PROFILES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profile_shape": profiling.profile_shape,
    "profile_info": profiling.profile_info,
    "profile_describe": profiling.profile_describe,
    "profile_missing": profiling.profile_missing,
    "profile_correlation": profiling.profile_correlation,
}

TRENDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_launches": timeseries.monthly_launches,
    "yearly_launches": timeseries.yearly_launches,
    "rolling_success_rate": timeseries.rolling_success_rate,
}


def output_root(spark: SparkSession) -> str:
    """Folder for job files: ``liftoff.output.dir`` if set, else beside the warehouse tables."""
    root = spark.conf.get("liftoff.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/liftoff_files"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (nothing in it yet)."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def manifest(spark: SparkSession, entries: list[tuple[str, int]]) -> DataFrame:
    """(output, rows) frame from the per-output row counts of a job."""
    return spark.createDataFrame(entries, "output string, rows bigint")


# Reports that grow with the launches; all others have a bounded number of rows.
GROWING_REPORTS = {"cost_outlier"}


def write_report(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write one report as CSV with a header, as a single file unless it grows; return its row count.

    The count is read back from what was written, so it also proves the write.
    """
    write_csv(df, path, mode="overwrite", single_file=single_file)
    return read_csv(df.sparkSession, path, schema=df.schema).count()


def run_reports(enhanced_table: DataFrame, out_dir: str, with_profiles: bool = True) -> list[tuple[str, int]]:
    """Write the ten reports as CSV files under out_dir, then compute the profiles.

    A failing report raises before anything else is written for it.
    """
    entries = []
    for name, build in REPORTS.items():
        entries.append((name, write_report(build(enhanced_table), f"{out_dir}/{name}", name not in GROWING_REPORTS)))
    if with_profiles:
        for name, build in PROFILES.items():
            entries.append((name, build(enhanced_table).count()))
    return entries


def report_bundle(spark: SparkSession, enhanced: DataFrame, table: str = "enhanced_launches", out_dir: str | None = None) -> DataFrame:
    """Store enhanced launches as ``table``, run the reports and profiles over the stored table."""
    stored = store_table(enhanced, table, "replace")
    out_dir = out_dir or new_run_dir(spark, "report_bundle")
    return manifest(spark, run_reports(stored, out_dir))


def store_launch_tables(
    spark: SparkSession, launches: DataFrame, rockets: DataFrame, mode: str = "replace", prefix: str = ""
) -> DataFrame:
    """Store launches, rockets and enhanced launches in ``mode``; rows held afterwards per table."""
    out = []
    stored_launches = store_table(launches, f"{prefix}launches", mode)
    out.append((f"{prefix}launches", stored_launches.count()))
    stored_rockets = store_table(rockets, f"{prefix}rockets", mode)
    out.append((f"{prefix}rockets", stored_rockets.count()))
    enhanced = store_table(enhance_launches(launches, rockets), f"{prefix}enhanced_launches", mode)
    out.append((f"{prefix}enhanced_launches", enhanced.count()))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def etl_run(
    spark: SparkSession,
    raw_launches: DataFrame,
    rockets: DataFrame,
    sites: DataFrame | None,
    raw_satellites: DataFrame | None,
    out_dir: str | None = None,
    prefix: str = "",
    mode: str = "replace",
) -> DataFrame:
    """The whole batch run; returns the (output, rows) manifest.

    ``mode`` says how all tables are stored: ``replace``,
    ``append`` (this run's rows after those of earlier runs) or ``fail``. The imputed
    costs, the quality report and the trend series always come from this run's launches
    alone, the ten reports and the export from all stored ones.

    Order: validate the required inputs (empty or missing columns stop the run before
    anything is written), write the quality report, store launches and rockets,
    enrich and store enhanced launches, store sites and the orbit summary when valid,
    write the ten reports and the three trend series from the stored table, and
    export the enhanced launches as gzipped CSV. In replace mode a rerun gives the same
    manifest.
    """
    require_columns(raw_launches, LAUNCH_REQUIRED, "launches")
    require_columns(rockets, ROCKET_REQUIRED, "rockets")
    if raw_launches.isEmpty():
        raise ValueError("launches is empty")
    if rockets.isEmpty():
        raise ValueError("rockets is empty")
    out_dir = out_dir or new_run_dir(spark, "etl")
    entries: list[tuple[str, int]] = []

    with scratch_scope(spark):  # all results are stored elsewhere when it ends
        launches = clean_launches(raw_launches)
        entries.append(("data_quality_report", write_report(quality_report(launches), f"{out_dir}/data_quality_report")))
        stored_launches = store_table(launches, f"{prefix}launches", mode)
        entries.append(("launches", stored_launches.count()))
        stored_rockets = store_table(rockets, f"{prefix}rockets", mode)
        entries.append(("rockets", stored_rockets.count()))
        if mode == "append":
            arrived = materialize(enhance_launches(launches, rockets), "enhanced-delivery")
            enhanced = store_table(arrived, f"{prefix}enhanced_launches", mode)
        else:
            arrived = enhanced = store_table(enhance_launches(stored_launches, stored_rockets), f"{prefix}enhanced_launches", mode)
        entries.append(("enhanced_launches", enhanced.count()))

        if sites is not None and validate_columns(sites, SITE_REQUIRED) and not sites.isEmpty():
            entries.append(("launch_sites", store_table(sites, f"{prefix}launch_sites", mode).count()))
        if raw_satellites is not None and not raw_satellites.isEmpty():
            summary = satellites.orbit_mass_summary(clean_satellites(raw_satellites))
            if summary is not None:
                entries.append(("orbit_mass_summary", store_table(summary, f"{prefix}orbit_mass_summary", mode).count()))

        entries.extend(run_reports(enhanced, f"{out_dir}/reports", with_profiles=False))
        for name, build in TRENDS.items():
            entries.append((name, write_report(build(arrived), f"{out_dir}/{name}")))
        export_dir = f"{out_dir}/enhanced_launches_export"
        write_csv(enhanced, export_dir, mode="overwrite", compression="gzip")
        entries.append(("enhanced_launches_export", read_csv(spark, export_dir, schema=enhanced.schema).count()))
    return manifest(spark, entries)


def csv_delivery(spark: SparkSession, folder: str, mode: str = "append", prefix: str = "") -> DataFrame:
    """The whole batch run over one delivery of CSV files (``<folder>/<table>.csv``); returns its manifest."""
    tables = [read_csv(spark, f"{folder}/{name}.csv", null_tokens=True, types=COLUMN_TYPES) for name in (LAUNCHES, ROCKETS, LAUNCH_SITES, SATELLITES)]
    return etl_run(spark, *tables, prefix=prefix, mode=mode)


def star_schema(spark: SparkSession, launches: DataFrame, rockets: DataFrame, sites: DataFrame) -> DataFrame:
    """Store ``launch_facts`` and its rocket, operator and site dimensions; returns the facts with their names.

    A fact whose key is missing from its dimension stops the run.
    """
    facts = store_table(launch_facts(launches), "launch_facts", "replace")
    out = facts
    for name, column, listed in (("rocket", "rocket", rockets), ("operator", "operator", rockets), ("site", "site_name", sites)):
        members = store_table(dimension(listed.select(column), launches.select(column)), f"{name}_dimension", "replace")
        members = members.select(F.col("key").alias(f"{name}_key"), F.col("name").alias(column))
        if not facts.join(members, f"{name}_key", "left_anti").isEmpty():
            raise ValueError(f"launch facts with a {name}_key that its dimension lacks")
        out = out.join(members, f"{name}_key")
    return out.select(
        "launch_id", "date", "recorded_at", "rocket_key", "rocket", "operator_key", "operator", "site_key", "site_name",
        "payload_mass_kg", "launch_cost_m_usd", "launch_success",
    )


def load_launch_sites(sites: DataFrame, table: str = "launch_sites") -> DataFrame | None:
    """Store the sites unchanged when non-empty and holding the required columns, else None."""
    if not validate_columns(sites, SITE_REQUIRED) or sites.isEmpty():
        return None
    return store_table(sites, table, "replace")


def merge_corrections_in_place(spark: SparkSession, table: str, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into a stored launches table and return the updated table.

    Applying the same corrections again leaves the table unchanged.
    """
    return store_table(merge_corrections(spark.table(qualified(spark, table)), corrections), table, "replace")


def incremental_load(spark: SparkSession, launches: DataFrame, target: str, months_per_commit: int = 12) -> DataFrame:
    """Load launch rows into ``target`` in batches by calendar month of recorded_at.

    The target is partitioned by ``load_batch`` (first day of the month) and is its own
    record of progress: a month is loaded when its rows in the source are not those in the
    target, by their number and a checksum that ignores their order. So late, withdrawn and
    revised rows of a loaded month are never missed, and a restart after any stop goes on
    with what is not yet there. A month that the source does not have at all stays as it is.
    Each commit replaces whole months, ``months_per_commit`` at a time, so none is ever
    loaded twice.
    """
    target = qualified(spark, target)
    staged = launches.withColumn("load_batch", month_start(F.col("recorded_at")))

    # Hashes skip nulls, so which columns are null is hashed as well.
    row_hash = F.xxhash64(*staged.columns, *(F.col(c).isNull() for c in staged.columns)).cast("decimal(20,0)")

    def rows_by_month(df: DataFrame) -> dict:
        """Number and checksum of each month's rows; bounded by the calendar, not by the data."""
        months = df.groupBy("load_batch").agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum"))
        return {r["load_batch"]: (r["rows"], r["checksum"]) for r in months.collect()}

    held = rows_by_month(spark.table(target)) if spark.catalog.tableExists(target) else {}
    months = sorted(month for month, rows in rows_by_month(staged).items() if held.get(month) != rows)
    if not months:
        return spark.table(target)
    with scratch_scope(spark):
        # Dealt out by month once, so that no commit reads the months of the others. Range
        # partitioning on (batch, launch_id) writes about one file per month and still
        # splits a large month over several tasks.
        due = staged.where(F.col("load_batch").isin(months)).repartitionByRange("load_batch", "launch_id")
        due = materialize(due, "months", partition_by=["load_batch"])
        for i in range(0, len(months), months_per_commit):
            part = due.where(F.col("load_batch").isin(months[i : i + months_per_commit]))
            if spark.catalog.tableExists(target):
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
                try:
                    part.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
                finally:
                    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
            else:
                store_table(part, target, "replace", partition_by=["load_batch"])
    return spark.table(target)


def sql_report(spark: SparkSession, text: str, name: str) -> DataFrame:
    """Run SQL over the jobs' stored tables and write its result as the CSV report ``name``.

    The rows are worked out in full before an earlier report of that name is replaced, so
    a text that fails leaves it as it was.
    """
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(session_database(spark))
    try:
        result = materialize(spark.sql(text), "report")
    finally:
        spark.catalog.setCurrentDatabase(current)
    write_csv(result, f"{output_root(spark)}/sql_reports/{name}", mode="overwrite")
    return result


def update_launch_summaries(spark: SparkSession, launches: DataFrame, table: str) -> DataFrame:
    """Add the records that arrived since the last run to the stored monthly summaries, and return them.

    Only records at or after the latest arrival already summarised are read. A run repeated
    after a stop changes nothing, as the table is replaced in one step.
    """
    name = qualified(spark, table)
    if not spark.catalog.tableExists(name):
        return store_table(monthly_summaries(launches), table, "replace")
    stored = spark.table(name)
    last = stored.agg(F.max("recorded_to")).first()[0]
    new = launches if last is None else launches.where(F.col("recorded_at") >= F.lit(str(last)).cast("timestamp_ntz"))
    return store_table(merge_summaries(stored, monthly_summaries(new)), table, "replace")
