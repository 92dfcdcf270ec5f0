"""Counting overlapping ranges without making pairs.

A range misses another if it ends below the other's start or starts above its end. So the
number of ranges that meet one is all of them, less the ends below its start and the starts
above its end; both are running totals over the sorted ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.numeric import nan_to_null
from liftoff.session import materialize

# A value that very many rows share is looked up in this many tasks.
_SALTS = 8


def running_totals(df: DataFrame, order: str, sums: Sequence[str]) -> DataFrame:
    """Distinct values of ``order`` with the ``sums`` columns added up over all smaller or equal values.

    Values are dealt out by range and summed within their part; only one row per part
    then goes through a common window. The parts are stored, so a lost executor cannot
    change where they begin.
    """
    totals = df.groupBy(order).agg(*[F.sum(c).alias(c) for c in sums])
    parts = materialize(totals.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "sorted-parts")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").agg(*[F.sum(c).alias(c) for c in sums])
    starts = starts.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias("_" + c) for c in sums])
    upto = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = parts.select("_part", order, *[F.sum(c).over(upto).alias(c) for c in sums])
    return within.join(F.broadcast(starts), "_part").select(order, *[(F.col(c) + F.col("_" + c)).alias(c) for c in sums])


def count_overlaps(ranges: DataFrame) -> DataFrame:
    """The rows of a table with ``low`` and ``high`` (low <= high), and ``others``: how many other rows' ranges meet theirs.

    Both ends belong to a range, so touching counts. A row with a null end has null
    ``others`` and counts for nobody.
    """
    whole = ranges.where("low is not null and high is not null")
    ends = whole.select(F.col("low").alias("value"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionByName(
        whole.select(F.col("high").alias("value"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    )
    own = ends.groupBy("value").agg(F.sum("ends").alias("here"))
    totals = materialize(running_totals(ends, "value", ["starts", "ends"]).join(own, "value"), "range-ends")
    salted = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    below = salted.select(F.col("value").alias("low"), "_salt", (F.col("ends") - F.col("here")).alias("_below"))
    started = salted.select(F.col("value").alias("high"), "_salt", F.col("starts").alias("_started"))
    dealt = ranges.withColumn("_salt", F.pmod(F.xxhash64(*ranges.columns), F.lit(_SALTS)).cast("int"))
    # Started by the row's end and not over before its start, itself left out.
    found = dealt.join(below, ["low", "_salt"], "left").join(started, ["high", "_salt"], "left")
    others = F.when(F.col("low").isNotNull() & F.col("high").isNotNull(), F.col("_started") - F.col("_below") - 1)
    return found.select(*ranges.columns, others.alias("others"))


def orbit_crowding(satellites: DataFrame) -> DataFrame:
    """For each satellite, its range of altitudes and how many others cross it."""
    perigee, apogee = nan_to_null(F.col("perigee_km")), nan_to_null(F.col("apogee_km"))
    known = perigee.isNotNull() & apogee.isNotNull()
    ranges = satellites.select("satellite_id", F.when(known, F.least(perigee, apogee)).alias("low"), F.when(known, F.greatest(perigee, apogee)).alias("high"))
    return count_overlaps(ranges).select("satellite_id", F.col("low").alias("low_km"), F.col("high").alias("high_km"), F.col("others").cast("long").alias("others"))
