"""How long rockets fly before they first fail, counting those that never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.text import strip_space
from liftoff.session import materialize


def first_failure_survival(launches: DataFrame) -> DataFrame:
    """Per flight number at which a rocket first failed: rockets still watched, failures, and the share failure-free since.

    A flight is one ``launch_id`` of a rocket (name trimmed and lower-cased) at its earliest
    date and with its best outcome; flights are in order of date, then id. A rocket that
    never failed is watched up to its last flight, so it counts for as long as it flew.
    Flights are only counted per rocket, so a busy rocket needs no sorted window.
    """
    flights = materialize(
        launches.where("date is not null and rocket is not null and launch_success is not null")
        .groupBy(F.lower(strip_space(F.col("rocket"))).alias("vehicle"), "launch_id")
        .agg(F.min("date").alias("date"), F.max("launch_success").alias("success"))
        .select("vehicle", "success", F.struct("date", "launch_id").alias("at")),
        "flights",
    )
    first = flights.groupBy("vehicle").agg(F.min(F.when(F.col("success") == 0, F.col("at"))).alias("failed_at"))
    watched = flights.join(first, "vehicle").where(F.col("failed_at").isNull() | (F.col("at") <= F.col("failed_at")))
    ends = watched.groupBy("vehicle").agg(F.count("*").alias("flight"), F.count_if(F.col("at") == F.col("failed_at")).alias("failed"))
    # One row per flight number from here on: never more than there are rockets.
    numbers = ends.groupBy("flight").agg(F.count("*").alias("ended"), F.sum("failed").alias("failures"))
    still = Window.orderBy(F.desc("flight")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = numbers.withColumn("at_risk", F.sum("ended").over(still)).where("failures > 0")
    so_far = Window.orderBy("flight").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("flight", "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far).alias("failure_free"))
