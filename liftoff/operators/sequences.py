"""Order-dependent operators: gaps between launches, success streaks, late arrivals, yearly top-k.

A window partitioned by rocket would send a rocket holding a third of all launches
to a single task. These operators instead

* collapse exact copies first (one row per distinct ordering tuple with its
  multiplicity, aggregated map-side),
* run the row-level window inside (rocket, calendar day) chunks, and
* carry state across chunks through a per-(rocket, day) summary, whose windows see
  at most one row per day of the calendar span.

Copies are expanded back at the end in pieces spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.dates import days_between, micros

# Largest number of copies of one row that a single task re-creates.
EXPAND_PIECE = 1_000_000


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies 0.. in ``index_col``.

    Counts are split into pieces of at most EXPAND_PIECE copies and the pieces are
    spread over tasks (one shuffle of the distinct rows) before the copies are
    generated, so no task re-creates a huge group of copies on its own.
    """
    n = F.col(count_col).cast("long")
    pieces = df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(EXPAND_PIECE)).cast("long")))
    )
    spread = pieces.repartition(F.xxhash64(F.col("_piece"), *[F.col(c) for c in df.columns]))
    start = F.col("_piece") * EXPAND_PIECE
    stop = F.least(start + EXPAND_PIECE, n) - 1
    return spread.withColumn(index_col, F.explode(F.sequence(start, stop))).drop("_piece")


def launch_gaps(launches: DataFrame) -> DataFrame:
    """Days since the same rocket's previous launch row, in (date, launch_id) order.

    One row per dated launch row with a rocket; copies of a launch give gap 0 and the
    first launch of a rocket has null previous_date and gap_days.
    """
    rows = launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
    tuples = rows.groupBy("rocket", "date", "launch_id").agg(F.count(F.lit(1)).alias("_m"))
    tuples = tuples.withColumn("_day", F.to_date("date"))

    in_day = Window.partitionBy("rocket", "_day").orderBy("date", "launch_id")
    within = tuples.withColumn("_prev_in", F.lag("date").over(in_day))

    day_last = tuples.groupBy("rocket", "_day").agg(F.max("date").alias("_last"))
    by_day = Window.partitionBy("rocket").orderBy("_day")
    carry = day_last.select("rocket", "_day", F.lag("_last").over(by_day).alias("_prev_day"))

    joined = within.join(carry, ["rocket", "_day"])
    distinct_prev = F.coalesce(F.col("_prev_in"), F.col("_prev_day"))
    expanded = expand_counts(joined.withColumn("_first_prev", distinct_prev), "_m")
    # The first copy follows the previous distinct launch; later copies follow the copy before.
    prev = F.when(F.col("_copy") == 0, F.col("_first_prev")).otherwise(F.col("date"))
    return expanded.select(
        "launch_id",
        "rocket",
        "date",
        prev.alias("previous_date"),
        days_between(F.col("date"), prev).alias("gap_days"),
    )


def success_streaks(launches: DataFrame) -> DataFrame:
    """Longest and current run of consecutive successful launch rows per rocket.

    Rows are ordered by date then launch_id (copies each count); a 0 or null flag ends
    a run. Runs are measured inside (rocket, day) chunks, and chunk summaries (length,
    leading run, trailing run, longest inner run, whether all succeeded) are combined
    across days with windows over the per-rocket day sequence.
    """
    rows = launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
    ok = F.coalesce(F.col("launch_success") == 1, F.lit(False))
    tuples = (
        rows.groupBy("rocket", "date", "launch_id", ok.alias("_ok"))
        .agg(F.count(F.lit(1)).alias("_w"))
        .withColumn("_day", F.to_date("date"))
    )
    in_day = Window.partitionBy("rocket", "_day").orderBy("date", "launch_id", "_ok").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # run id: number of failing tuples up to and including this one
    runs = tuples.withColumn("_run", F.sum(F.when(F.col("_ok"), 0).otherwise(1)).over(in_day))
    per_run = runs.groupBy("rocket", "_day", "_run").agg(
        F.sum(F.when(F.col("_ok"), F.col("_w")).otherwise(0)).alias("_succ"),
        F.sum("_w").alias("_rows"),
    )
    chunks = per_run.groupBy("rocket", "_day").agg(
        F.sum("_rows").alias("_n"),
        F.max("_run").alias("_breaks"),
        F.sum(F.when(F.col("_run") == 0, F.col("_succ")).otherwise(0)).alias("_prefix"),
        F.max_by("_succ", "_run").alias("_suffix"),
        F.max("_succ").alias("_inner"),
    )
    upto = Window.partitionBy("rocket").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("_cum", F.sum("_n").over(upto)).withColumn(
        "_last_break",
        F.max(F.when(F.col("_breaks") > 0, F.struct("_day", "_cum", "_suffix"))).over(upto),
    )
    run_end = F.when(F.col("_last_break").isNull(), F.col("_cum")).otherwise(
        F.col("_last_break._suffix") + F.col("_cum") - F.col("_last_break._cum")
    )
    chunks = chunks.withColumn("_run_end", run_end)
    by_day = Window.partitionBy("rocket").orderBy("_day")
    chunks = chunks.withColumn("_prev_end", F.coalesce(F.lag("_run_end").over(by_day), F.lit(0)))
    best = F.greatest(F.col("_inner"), F.col("_prev_end") + F.col("_prefix"), F.col("_run_end"))
    return chunks.groupBy("rocket").agg(
        F.sum("_n").alias("launches"),
        F.max(best).alias("longest_streak"),
        F.max_by("_run_end", "_day").alias("current_streak"),
    )


def late_arrivals(launches: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """Launch rows dated more than ``tolerance_days`` before the latest date already seen.

    seen_max for a row is the latest date among rows recorded strictly earlier.
    Rows are chunked by arrival day: inside a day a range window gives the latest date
    recorded strictly earlier, and a running maximum over the per-day summary (one
    row per arrival day) carries the latest date of all earlier days.
    """
    rows = launches.where(F.col("date").isNotNull())
    tuples = (
        rows.groupBy("launch_id", "date", "recorded_at")
        .agg(F.count(F.lit(1)).alias("_m"))
        .withColumn("_t", micros(F.col("recorded_at")))
        .withColumn("_day", F.to_date("recorded_at"))
    )
    earlier = Window.partitionBy("_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    tuples = tuples.withColumn("_in_day", F.max("date").over(earlier))
    days = tuples.groupBy("_day").agg(F.max("date").alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_max").over(before).alias("_prev_days"))
    joined = tuples.join(days, ["_day"])
    seen = F.greatest(F.col("_in_day"), F.col("_prev_days"))
    late = joined.withColumn("seen_max", seen).where(
        F.col("seen_max").isNotNull()
        & (F.col("date") < F.col("seen_max") - F.expr(f"INTERVAL {int(tolerance_days)} DAYS"))
    )
    return expand_counts(late, "_m").select(
        "launch_id",
        "date",
        "recorded_at",
        "seen_max",
        days_between(F.col("seen_max"), F.col("date")).alias("lag_days"),
    )


def top_rockets_per_year(enhanced: DataFrame, k: int = 3) -> DataFrame:
    """The k most-flown rockets of each calendar year (ties by rocket name)."""
    counts = (
        enhanced.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
        .groupBy(F.year("date").alias("year"), "rocket")
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    w = Window.partitionBy("year").orderBy(F.col("launches").desc(), F.col("rocket").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "rocket", "launches")
