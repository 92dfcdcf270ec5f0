"""Keeping one version of each launch record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_version(df: DataFrame, key: str, order: str, latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the latest (or earliest) ``order`` value.

    Implemented as a grouped max/min over a struct led by ``order``, so copies of a
    record collapse in the map-side partial aggregate and a hot key never gathers
    its rows in one task. Ties on ``order`` resolve deterministically by the other
    columns. Column order is kept.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(f"`{c}`") for c in others])
    pick = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(key).agg(pick.alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.`{c}`").alias(c) for c in df.columns])


def latest_versions(launches: DataFrame) -> DataFrame:
    """The latest delivered version (by recorded_at) of each launch_id."""
    return pick_version(launches, "launch_id", "recorded_at", latest=True)


def first_versions(launches: DataFrame) -> DataFrame:
    """The first delivered version (by recorded_at) of each launch_id."""
    return pick_version(launches, "launch_id", "recorded_at", latest=False)
