"""Launch enrichment: rocket capacity, cascade-imputed costs and derived metrics.

Cost imputation is a cascade: missing costs are filled with the exact median cost of
the same rocket, then of the same operator, then of the same rocket era. Each stage
reads the costs left by the previous one, so later medians include values filled
earlier. A row whose key is null skips that stage (its known cost is never erased),
and a group without any known cost leaves the row missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.operators.quantiles import exact_quantiles
from liftoff.operators.validation import LAUNCH_REQUIRED, ROCKET_REQUIRED, require_columns
from liftoff.session import materialize

COST = "launch_cost_m_usd"
MASS = "payload_mass_kg"
CAPACITY = "payload_to_leo_kg"
IMPUTE_KEYS = ("rocket", "operator", "rocket_era")
SUCCESS_LABEL = "None - Successful Launch"
DERIVED = (CAPACITY, "cost_per_kg_usd", "payload_utilization_pct", "mission_outcome")


def join_capacity(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Left-join each launch to every rockets row with exactly equal ``rocket`` text.

    Unmatched launches keep a null capacity; a name listed twice doubles its launches.
    The planner broadcasts the rockets side when its known size is under the
    broadcast threshold (a file or local table); otherwise the join shuffles.
    """
    if CAPACITY in launches.columns:
        raise ValueError(f"launches already has a {CAPACITY} column")
    dim = rockets.select(F.col("rocket").alias("_rk"), F.col(CAPACITY))
    joined = launches.join(dim, launches["rocket"] == dim["_rk"], "left")
    return joined.select(*[launches[c] for c in launches.columns], dim[CAPACITY])


def fill_by_group_median(df: DataFrame, key: str, value: str = COST, weight: str | None = None) -> DataFrame:
    """Fill missing ``value`` with the exact median of known values sharing ``key``.

    The medians are computed with a skew-safe rank selection (``weight`` counts
    copies when the frame is pre-aggregated); rows with a null key do not match any
    median and keep their value. The per-key median table is written to the
    checkpoint folder, so later plans start from a stored leaf, and the planner
    broadcasts it only when its stored size is below the broadcast threshold.
    """
    meds = exact_quantiles(df.where(F.col(key).isNotNull()), [key], value, {"_med": 0.5}, weight).select(
        F.col(key).alias("_gk"), F.col("_med")
    )
    meds = materialize(meds, f"median-{key}")
    joined = df.join(meds, df[key] == meds["_gk"], "left")
    return joined.select(
        *[F.coalesce(df[c], meds["_med"]).alias(c) if c == value else df[c] for c in df.columns]
    )


def impute_cascade(df: DataFrame, keys: Sequence[str] = IMPUTE_KEYS, value: str = COST) -> DataFrame:
    """Fill missing ``value`` by group medians over each key present, in order.

    The launch rows are first collapsed into one row per (keys..., value) with its
    row count and stored; the cascade runs on that compact table with the counts as
    weights, which gives the same medians as running it over every row. The result
    is one fill value per key combination of the rows missing a value, joined back
    to the rows once (broadcast when small). The full table is scanned twice
    however many stages run.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return df
    compact = materialize(
        df.groupBy(*present, F.col(value).alias("_orig")).agg(F.count(F.lit(1)).alias("_w")), "cost-groups"
    )
    cur = compact.withColumn(value, F.col("_orig"))
    for key in present:
        cur = fill_by_group_median(cur, key, value, weight="_w")
    fills = materialize(
        cur.where(F.col("_orig").isNull() & F.col(value).isNotNull()).select(
            F.struct(*present).alias("_k"), F.col(value).alias("_fill")
        ),
        "cost-fills",
    )
    joined = df.join(fills, F.struct(*[df[k] for k in present]) == fills["_k"], "left")
    return joined.select(
        *[F.coalesce(df[c], fills["_fill"]).alias(c) if c == value else df[c] for c in df.columns]
    )


def add_metrics(df: DataFrame) -> DataFrame:
    """Derived columns: cost per kg, payload utilization and mission outcome."""
    mass = F.col(MASS)
    cap = F.col(CAPACITY)
    mode = F.col("failure_mode")
    return (
        df.withColumn(
            "cost_per_kg_usd", F.when(mass > 0, F.col(COST) * F.lit(1_000_000.0) / mass)
        )
        .withColumn("payload_utilization_pct", F.when(cap > 0, mass / cap * F.lit(100.0)))
        .withColumn(
            "mission_outcome",
            F.when(F.col("launch_success") == 1, F.lit("Success"))
            .when(F.coalesce(F.lower(mode).contains("partial"), F.lit(False)), F.lit("Partial Failure"))
            .otherwise(F.lit("Failure")),
        )
    )


def enrich_with_audit(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Enhanced launches plus a ``_cost_was_missing`` flag used by the imputation audit."""
    require_columns(launches, LAUNCH_REQUIRED, "launches")
    require_columns(rockets, ROCKET_REQUIRED, "rockets")
    df = join_capacity(launches, rockets)
    df = df.withColumn("failure_mode", F.coalesce(F.col("failure_mode"), F.lit(SUCCESS_LABEL)))
    df = df.withColumn("_cost_was_missing", F.col(COST).isNull())
    df = impute_cascade(df)
    return add_metrics(df)


def enhance_launches(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Launch rows enriched with capacity, imputed costs, cost per kg, utilization and outcome.

    ``launches`` must already be typed (see operators.ingest.clean_launches). Output
    columns: the launch columns in order (cost and failure mode overwritten), then
    payload_to_leo_kg, cost_per_kg_usd, payload_utilization_pct, mission_outcome.
    """
    return enrich_with_audit(launches, rockets).drop("_cost_was_missing")


def imputation_audit(audited: DataFrame) -> DataFrame:
    """Costs missing before the cascade, filled by it, and still missing after it."""
    return audited.agg(
        F.count_if(F.col("_cost_was_missing")).alias("missing_before"),
        F.count_if(F.col(COST).isNull()).alias("unresolved"),
    ).select(
        "missing_before",
        (F.col("missing_before") - F.col("unresolved")).alias("imputed"),
        "unresolved",
    )
