"""Applying provider corrections to launch records.

A correction is an ``update`` (null fields mean unchanged) or a ``delete`` of a
launch_id; the action is compared after trimming white space and ignoring case, and
other actions are ignored. Corrections reduce to one state row per launch_id: a
delete flag and, per field, the latest non-null update by (corrected_at,
correction_id). The reduction is a grouped max over structs, which is associative,
so it can run in one batch or incrementally (streaming) with the same result, and
re-sent copies of a correction change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.numeric import nan_to_null
from liftoff.functions.text import fold_text
from liftoff.operators.keys import split_by_keys

FIELDS = ("launch_cost_m_usd", "payload_mass_kg", "launch_success", "failure_mode")


def correction_state(corrections: DataFrame) -> DataFrame:
    """One row per corrected launch_id: _deleted and, per field, struct(at, id, value)."""
    action = fold_text(F.col("action"))
    update = action == "update"
    aggs = [F.max(action == "delete").alias("_deleted")]
    for f in FIELDS:
        aggs.append(
            F.max(
                F.when(update & F.col(f).isNotNull(), F.struct("corrected_at", "correction_id", F.col(f).alias("v")))
            ).alias(f"_u_{f}")
        )
    return corrections.where(action.isin("update", "delete")).groupBy("launch_id").agg(*aggs)


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two correction-state frames (e.g. stored state and a new batch)."""
    both = a.unionByName(b)
    return both.groupBy("launch_id").agg(
        F.max("_deleted").alias("_deleted"), *[F.max(f"_u_{f}").alias(f"_u_{f}") for f in FIELDS]
    )


def apply_corrections(launches: DataFrame, state: DataFrame) -> DataFrame:
    """Launch rows after the corrections: deleted launch_ids removed, fields updated.

    Every row of a launch_id is corrected alike; rows without corrections and
    corrections for unknown launch_ids pass through / add nothing. Columns keep
    their names, order and types. Only rows that may have a correction are shuffled.
    """
    launches, untouched = split_by_keys(launches, "launch_id", state)
    s = state.withColumnRenamed("launch_id", "_cid")
    joined = launches.join(s, launches["launch_id"] == s["_cid"], "left")
    kept = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    cols = []
    for c in launches.columns:
        if c in FIELDS:
            cols.append(F.coalesce(F.col(f"_u_{c}.v"), launches[c]).cast(launches.schema[c].dataType).alias(c))
        else:
            cols.append(launches[c])
    return kept.select(*cols).unionByName(untouched)


def merge_corrections(launches: DataFrame, corrections: DataFrame) -> DataFrame:
    """apply_corrections with the state reduced from a batch of corrections."""
    return apply_corrections(launches, correction_state(corrections))


def record_history(launches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every state of each launch record with the period in which it was valid.

    A launch has the values of its latest delivery so far, each replaced by the latest
    non-null update so far, and none from its first delete on. ``valid_to`` is exclusive
    and null while the state is valid; periods without a change are one row. Repeated rows
    are merged per launch and moment before they are put in order.
    """
    action = fold_text(F.col("action"))
    values = {f: nan_to_null(F.col(f)) if f in ("launch_cost_m_usd", "payload_mass_kg") else F.col(f) for f in FIELDS}
    delivered = launches.groupBy("launch_id", F.col("recorded_at").alias("valid_from")).agg(
        F.struct(*[F.max(f).alias(f) for f in FIELDS]).alias("delivered")
    )
    updated = corrections.where(action == "update").groupBy("launch_id", F.col("corrected_at").alias("valid_from")).agg(
        *[F.max(F.when(v.isNotNull(), F.struct("correction_id", v.alias("v"))))["v"].alias(f"new_{f}") for f, v in values.items()]
    )
    deleted = corrections.where(action == "delete").groupBy("launch_id").agg(F.min("corrected_at").alias("deleted"))

    in_order = Window.partitionBy("launch_id").orderBy("valid_from")

    def latest(column: str):
        return F.last(column, ignorenulls=True).over(in_order)

    states = (
        delivered.join(updated, ["launch_id", "valid_from"], "full")
        .select("launch_id", "valid_from", latest("delivered").alias("base"), *[latest(f"new_{f}").alias(f"new_{f}") for f in FIELDS])
        .where("base is not null")
        .select("launch_id", "valid_from", F.struct(*[F.coalesce(f"new_{f}", f"base.{f}").alias(f) for f in FIELDS]).alias("state"))
    )
    changes = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (
        changes.withColumn("next", F.lead("valid_from").over(in_order))
        .join(deleted, "launch_id", "left")
        .where(F.col("deleted").isNull() | (F.col("valid_from") < F.col("deleted")))
        .select("launch_id", "valid_from", F.least("next", "deleted").alias("valid_to"), "state.*")
    )
