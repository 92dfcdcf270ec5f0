"""Required-column checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

LAUNCH_REQUIRED = ("date", "rocket", "payload_mass_kg", "launch_cost_m_usd", "launch_success", "failure_mode")
ROCKET_REQUIRED = ("rocket", "payload_to_leo_kg")
SITE_REQUIRED = ("site_name", "country", "latitude", "longitude")


class MissingColumnsError(ValueError):
    """A dataset lacks columns a job needs."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from the frame, compared exactly (case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def validate_columns(df: DataFrame, required: Iterable[str]) -> bool:
    """True when every required column is present (exact names)."""
    return not missing_columns(df, required)


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> DataFrame:
    """Return df unchanged, or raise MissingColumnsError naming the missing columns."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{dataset} lacks required columns: {', '.join(missing)}")
    return df


def column_report(datasets) -> DataFrame:
    """(dataset, column, present, non_null) for each (name, frame, required columns).

    ``present`` compares names exactly; ``non_null`` counts the rows filling a present
    column (one aggregate per dataset), and is null for an absent one.
    """
    from pyspark.sql import functions as F

    out = None
    for name, df, required in datasets:
        have = [c for c in required if c in df.columns]
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(have)])
        entries = [
            F.struct(
                F.lit(name).alias("dataset"),
                F.lit(c).alias("column"),
                F.lit(c in have).alias("present"),
                (F.col(f"n{have.index(c)}") if c in have else F.lit(None)).cast("long").alias("non_null"),
            )
            for c in required
        ]
        part = counts.select(F.inline(F.array(*entries)))
        out = part if out is None else out.unionByName(part)
    return out
