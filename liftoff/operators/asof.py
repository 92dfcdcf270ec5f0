"""What was known before a given time: totals and the latest event per key.

A window per key would send a busy key to a single task. Times are therefore cut into
calendar days: one window runs inside each (key, day), another over one summary row per
(key, day), and the two are added. Events and questions at one time are grouped first, so
repeats add nothing to either window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.dates import days_between
from liftoff.functions.text import strip_space


def totals_before(events: DataFrame, questions: DataFrame, key: str, at: str, sums: Sequence[str], latest: Sequence[str]) -> DataFrame:
    """For every distinct ``key, at`` of the questions, the key's events earlier than that time.

    Returns ``key, at``, the ``sums`` columns added up (0 without earlier events) and
    ``latest``: the time and ``latest`` columns of the last event, null without one. Of
    events at the same time, that with the largest ``latest`` values is the last. Rows with
    a null key or time are dropped.
    """
    happened = events.select(key, at, *[F.col(c).cast("long").alias(c) for c in sums], F.struct(at, *latest).alias("latest"), F.lit(False).alias("_asked"))
    nothing = [F.lit(0).cast("long").alias(c) for c in sums]
    asked = questions.select(key, at, *nothing, F.lit(None).cast(happened.schema["latest"].dataType).alias("latest"), F.lit(True).alias("_asked"))
    points = happened.unionByName(asked).where(F.col(key).isNotNull() & F.col(at).isNotNull())
    points = points.groupBy(key, at).agg(*[F.sum(c).alias(c) for c in sums], F.max("latest").alias("latest"), F.max("_asked").alias("_asked"))
    points = points.withColumn("_day", F.to_date(at))

    def earlier(rows: DataFrame, chunk: Sequence[str], order: str, suffix: str) -> list[Column]:
        w = Window.partitionBy(*chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.sum(c).over(w).alias(c + suffix) for c in sums] + [F.max("latest").over(w).alias("latest" + suffix)]

    within = points.select(key, at, "_day", "_asked", *earlier(points, [key, "_day"], at, "_in"))
    days = points.groupBy(key, "_day").agg(*[F.sum(c).alias(c) for c in sums], F.max("latest").alias("latest"))
    before = days.select(key, "_day", *earlier(days, [key], "_day", "_days"))
    both = within.where("_asked").join(before, [key, "_day"])
    added = [(F.coalesce(c + "_in", F.lit(0)) + F.coalesce(c + "_days", F.lit(0))).alias(c) for c in sums]
    return both.select(key, at, *added, F.coalesce("latest_in", "latest_days").alias("latest"))


def vehicle_records(satellites: DataFrame, launches: DataFrame) -> DataFrame:
    """For each satellite, its vehicle's flights before launch day: how many, how successful, and the last one.

    Vehicle and rocket names match after trimming and lower-casing. A flight is one
    ``launch_id`` of a rocket, at its earliest date and with its best outcome. Satellites
    without a date, vehicle or earlier flight get 0 flights and nulls.
    """
    flights = (
        launches.where("date is not null and rocket is not null")
        .groupBy(F.lower(strip_space(F.col("rocket"))).alias("_vehicle"), "launch_id")
        .agg(F.min("date").alias("_at"), F.max("launch_success").alias("success"))
        .select(
            "_vehicle", "_at", "launch_id", "success",
            F.lit(1).alias("flights"), F.when(F.col("success").isNotNull(), 1).otherwise(0).alias("known"), F.coalesce("success", F.lit(0)).alias("good"),
        )
    )
    wanted = satellites.select(
        "satellite_id", F.lower(strip_space(F.col("launch_vehicle"))).alias("_vehicle"), F.col("date_of_launch").cast("timestamp_ntz").alias("_at")
    )
    found = totals_before(flights, wanted, "_vehicle", "_at", ["flights", "known", "good"], ["launch_id", "success"])
    return wanted.join(found, ["_vehicle", "_at"], "left").select(
        "satellite_id",
        F.coalesce("flights", F.lit(0)).cast("long").alias("earlier_flights"),
        F.when(F.col("known") > 0, F.col("good") / F.col("known") * 100).alias("success_rate"),
        F.col("latest.launch_id").alias("last_launch_id"),
        F.col("latest._at").alias("last_date"),
        F.col("latest.success").alias("last_success"),
        days_between(F.col("_at"), F.col("latest._at")).alias("days_since"),
    )
