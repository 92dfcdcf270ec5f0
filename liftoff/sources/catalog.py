"""Named tables in the session catalog (Parquet files under the warehouse folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from liftoff.session import delete_folder

# How a write treats an existing table.
WRITE_MODES = ("replace", "append", "fail")


# Where this process stored the present version of each table it replaced.
_versions: dict[str, str] = {}


class TableExistsError(RuntimeError):
    """A table written in fail mode already exists."""


def store_table(df: DataFrame, name: str, mode: str = "replace", partition_by: list[str] | None = None) -> DataFrame:
    """Store df as a catalog table and return the stored table.

    Bare names go to the jobs' database (see session_database). Mode
    ``replace`` leaves exactly these rows, ``append`` adds them after the rows
    already stored, ``fail`` raises TableExistsError and leaves an existing table
    untouched. Column names and types are kept.

    A replacement is written in full to a folder of its own before the table is pointed
    at it. So a failed or stopped write leaves the old rows readable, leftovers of it are
    in nobody's way, and df may read the table that it replaces.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    spark = df.sparkSession
    name = qualified(spark, name)
    if mode == "fail" and spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")
    if mode == "append" and spark.catalog.tableExists(name):
        df.write.mode("append").format("parquet").saveAsTable(name)
    else:
        _replace(df, name, partition_by or [])
    return spark.table(name)


def _replace(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Write df to a new folder, point the table at it, then delete the version before if this process wrote it."""
    spark = df.sparkSession
    database, table = name.replace("`", "").split(".")[-2:]
    path = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(path)
    if not partition_by and spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(f"{database}.{table}")
    before = _versions.get(name)
    _versions[name] = path
    if before:
        delete_folder(spark, before)


def table_scan(spark: SparkSession, name: str = "enhanced_launches") -> DataFrame:
    """The whole stored table."""
    return spark.table(qualified(spark, name))


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the stored tables, with named parameters (``:name``) bound from args.

    Errors propagate: a failed query never turns into an empty result.
    """
    return spark.sql(text, args=args or {})


def session_database(spark: SparkSession) -> str:
    """The database jobs store their tables in.

    ``liftoff.database`` names it when set (e.g. a database of a shared metastore);
    otherwise each session gets a new database of its own, so its tables never
    collide with folders left by other sessions.
    """
    name = spark.conf.get("liftoff.database", None)
    if not name:
        name = f"liftoff_{uuid.uuid4().hex[:12]}"
        spark.conf.set("liftoff.database", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def qualified(spark: SparkSession, table: str) -> str:
    """``database.table`` in the jobs' database (names already qualified pass through)."""
    return table if "." in table else f"`{session_database(spark)}`.`{table}`"
