"""Planning reports: references between tables, rocket experience and choice, satellites in service, launch volume."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.numeric import nan_to_null
from liftoff.functions.text import strip_space

# Satellites planned to last longer than this many days outlive every series.
_MAX_DAYS = 1_000_000


def _reference(name: str, values: DataFrame, listed: DataFrame, repair: bool) -> DataFrame:
    """Rows, missing values and orphans of one referring column against the column it refers to."""
    value = F.col("value")
    counts = values.toDF("value").groupBy("value").agg(F.count("*").alias("n"))
    listed = listed.toDF("listed").where("listed is not null")

    def folded(c: str) -> Column:
        return F.lower(strip_space(F.col(c))) if repair else F.col(c)

    close = listed.select(folded("listed").alias("close")).distinct()
    found = counts.join(listed.distinct(), value == F.col("listed"), "left").join(close, folded("value") == F.col("close"), "left")
    orphan = value.isNotNull() & F.col("listed").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return found.agg(
        total(F.lit(True)).alias("rows"),
        total(value.isNull()).alias("missing"),
        total(orphan).alias("orphans"),
        F.count_if(orphan).alias("orphan_values"),
        total(orphan & F.col("close").isNotNull()).alias("repairable"),
    ).select(F.lit(name).alias("reference"), "*")


def reference_integrity(launches: DataFrame, rockets: DataFrame, sites: DataFrame, satellites: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per referring column: values that are missing, that point nowhere, and that trimming and lower-casing would repair."""
    reports = [
        _reference("launches.rocket", launches.select("rocket"), rockets.select("rocket"), True),
        _reference("launches.site_name", launches.select("site_name"), sites.select("site_name"), True),
        _reference("satellites.launch_vehicle", satellites.select("launch_vehicle"), rockets.select("rocket"), True),
        _reference("satellites.launch_site", satellites.select("launch_site"), sites.select("site_name"), True),
        _reference("launch_corrections.launch_id", corrections.select("launch_id"), launches.select("launch_id"), False),
    ]
    return reduce(DataFrame.unionByName, reports)


def reliability_growth(launches: DataFrame) -> DataFrame:
    """Success rate by how many flights a rocket had made, in bands that start at powers of two.

    Flights are numbered within each rocket's days and days by running totals, so that
    one rocket with very many flights is no single task.
    """
    flights = (
        launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
        .groupBy("rocket", "launch_id")
        .agg(F.min("date").alias("date"), F.max("launch_success").alias("success"))
        .withColumn("day", F.to_date("date"))
    )
    days = flights.groupBy("rocket", "day").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rocket").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("rocket", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("rocket", "day").orderBy("date", "launch_id"))
    numbered = flights.withColumn("within", within).join(before, ["rocket", "day"]).withColumn("number", F.col("within") + F.col("before"))
    band = F.pow(F.lit(2), F.length(F.bin("number")) - 1).cast("long")
    return (
        numbered.groupBy(band.alias("from_flight"), "rocket")
        .agg(F.count("*").alias("flights"), F.sum("success").alias("successes"), F.count("success").alias("known"))
        .groupBy("from_flight")
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("rockets"),
            (F.try_divide(F.sum("successes"), F.sum("known")) * 100).alias("success_rate"),
        )
    )


def satellite_rocket_choice(satellites: DataFrame, rockets: DataFrame, launches: DataFrame) -> DataFrame:
    """For each satellite, the active rocket that can lift it at the lowest price per expected success.

    The list of active rockets is a catalogue of limited length; each satellite searches
    the part for its kind of orbit.
    """
    shares = launches.groupBy("rocket").agg(F.avg("launch_success").alias("share"))
    price = nan_to_null(F.col("launch_cost_m_usd_2024"))
    usable = rockets.where((F.col("status_2024") == "Active") & (price > 0)).join(shares.where("share > 0"), "rocket")
    kinds = F.explode(F.array(
        F.struct(F.lit(True).alias("leo"), F.col("payload_to_leo_kg").alias("capacity")),
        F.struct(F.lit(False).alias("leo"), F.col("payload_to_gto_kg").alias("capacity")),
    ))
    fleet = (
        usable.select("rocket", (price / F.col("share")).alias("cost"), kinds.alias("kind"))
        .groupBy("kind.leo")
        .agg(F.collect_list(F.struct("kind.capacity", "cost", "rocket")).alias("fleet"))
    )
    mass = nan_to_null(F.col("launch_mass_kg"))
    able = F.when(mass > 0, F.filter("fleet", lambda r: r["capacity"] >= mass))
    best = F.array_min(F.transform("able", lambda r: F.struct(r["cost"].alias("cost"), r["rocket"].alias("rocket"))))
    return (
        satellites.withColumn("leo", F.lower(strip_space(F.col("class_of_orbit"))) == "leo")
        .join(fleet, "leo", "left")
        .select("satellite_id", able.alias("able"))
        .select(
            "satellite_id",
            F.when(F.col("able").isNotNull(), F.size(F.array_distinct(F.transform("able", lambda r: r["rocket"])))).otherwise(0).cast("long").alias("candidates"),
            best["rocket"].alias("rocket"),
            best["cost"].alias("expected_cost_m_usd"),
        )
    )


def satellites_in_service(satellites: DataFrame) -> DataFrame:
    """Satellites launched in each year, and in service or of unknown end at its close, per orbit class.

    Every satellite is one arrival and at most one departure; running totals over the
    calendar give the numbers in between.
    """
    dated = satellites.where("date_of_launch is not null").select("class_of_orbit", "date_of_launch", "expected_lifetime_yrs")
    year = F.year("date_of_launch")
    first, last = dated.agg(F.min(year), F.max(year)).first()
    lifetime = F.col("expected_lifetime_yrs") * 365.25
    days = F.when(lifetime.isNotNull(), F.least(lifetime, F.lit(float(_MAX_DAYS))))
    end_day = F.date_add("date_of_launch", F.floor(days).cast("int"))
    # An end within 31 December, after its first moment, still counts for that year.
    past = (F.month(end_day) == 12) & (F.dayofmonth(end_day) == 31) & (days > F.floor(days))
    end_year = F.year(end_day) + F.when(past, 1).otherwise(0)
    served = end_year > year
    zero = F.lit(0)
    arrivals = dated.select(
        "class_of_orbit", year.alias("year"), F.lit(1).alias("launched"),
        F.when(served, 1).otherwise(0).alias("change"), F.col("expected_lifetime_yrs").isNull().cast("int").alias("unknown"),
    )
    departures = dated.where(served & (end_year <= F.lit(last))).select("class_of_orbit", end_year.alias("year"), zero.alias("launched"), F.lit(-1).alias("change"), zero.alias("unknown"))
    years = F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int")))
    calendar = dated.select("class_of_orbit").distinct().select("class_of_orbit", years.alias("year"), zero.alias("launched"), zero.alias("change"), zero.alias("unknown"))
    so_far = Window.partitionBy("class_of_orbit").orderBy("year")
    return (
        arrivals.unionByName(departures).unionByName(calendar)
        .groupBy("class_of_orbit", "year")
        .agg(*[F.sum(c).alias(c) for c in ("launched", "change", "unknown")])
        .select("class_of_orbit", "year", "launched", F.sum("change").over(so_far).alias("in_service"), F.sum("unknown").over(so_far).alias("unknown_end"))
    )


def launch_volume_forecast(launches: DataFrame, start: dt.date, months: int = 24, learn_months: int = 60) -> DataFrame:
    """Forecast launch rows per calendar month from ``start`` on, by the growth of the ``learn_months`` before it.

    The trend is a straight line through the logarithms of the monthly counts, months
    without launches included; later rows have no influence.
    """
    spark = launches.sparkSession
    begin = F.lit(start)
    place = (F.months_between(F.trunc("date", "month"), begin)).cast("int")
    counts = (
        launches.where((F.col("date") < begin) & (F.col("date") >= F.add_months(begin, -learn_months)))
        .groupBy(place.alias("place")).agg(F.count("*").alias("n"))
    )
    learnt = (
        spark.range(-learn_months, 0).select(F.col("id").cast("int").alias("place"))
        .join(counts, "place", "left")
        .select("place", F.log1p(F.coalesce("n", F.lit(0))).alias("size"))
        .agg(F.regr_slope("size", "place").alias("slope"), F.regr_intercept("size", "place").alias("level"))
    )
    ahead = learnt.select("slope", "level", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("place"))
    forecast = F.greatest(F.expm1(F.col("level") + F.col("slope") * F.col("place")), F.lit(0.0))
    return ahead.select(F.add_months(begin, F.col("place")).alias("month"), forecast.alias("forecast"))
