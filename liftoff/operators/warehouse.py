"""Star schema of the launch catalogue: dimensions of names and facts that refer to them by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.functions.text import strip_space

NULL_KEY = 0


def member_key(name: Column) -> Column:
    """Key of the dimension member that a name belongs to; spelling variants share one.

    It is a hash of the trimmed, lower-cased name, so it needs no register of keys given
    before and stays the same on every later run. Null has NULL_KEY.
    """
    return F.when(name.isNull(), F.lit(NULL_KEY).cast("bigint")).otherwise(F.xxhash64(F.lower(strip_space(name))))


def dimension(listed: DataFrame, seen: DataFrame) -> DataFrame:
    """``key, name`` of every member among two one-column tables of names, and of null.

    The name shown is the smallest trimmed spelling that is listed, else the smallest
    one seen; null for the null member. Two members that share a key stop the run.
    """
    spellings = None
    for unlisted, names in enumerate((listed, seen)):
        raw = F.col(f"`{names.columns[0]}`")
        part = names.select(member_key(raw).alias("key"), F.lit(unlisted).alias("unlisted"), strip_space(raw).alias("name")).distinct()
        spellings = part if spellings is None else spellings.unionByName(part)
    null_member = listed.sparkSession.createDataFrame([(NULL_KEY, 0, None)], spellings.schema)
    member = F.struct(F.col("name").isNull(), F.lower("name"))
    members = spellings.unionByName(null_member).groupBy("key").agg(
        F.min(F.struct("unlisted", "name"))["name"].alias("name"), (F.min(member) == F.max(member)).alias("one_member")
    )
    clash = F.raise_error(F.concat(F.lit("two names share one key: "), F.col("key").cast("string"))).cast("bigint")
    return members.select(F.when(F.col("one_member"), F.col("key")).otherwise(clash).alias("key"), "name")


def launch_facts(launches: DataFrame) -> DataFrame:
    """One fact per launch row, with keys in place of the names."""
    return launches.select(
        "launch_id",
        "date",
        "recorded_at",
        member_key(F.col("rocket")).alias("rocket_key"),
        member_key(F.col("operator")).alias("operator_key"),
        member_key(F.col("site_name")).alias("site_key"),
        "payload_mass_kg",
        "launch_cost_m_usd",
        "launch_success",
    )
