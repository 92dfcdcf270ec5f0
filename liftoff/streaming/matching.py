"""Matching corrections to launch records while both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftoff.functions.dates import from_micros, micros
from liftoff.operators.keys import split_by_keys
from liftoff.streaming.sinks import UpsertLog

# Hours that a correction waits for its launch record.
WAIT_HOURS = 7 * 24


def _instant(time: Column) -> Column:
    """An instant whose UTC clock reads like the wall clock, so that its hours never change length."""
    return F.timestamp_micros(micros(time))


def start_correction_match(
    launches: DataFrame, corrections: DataFrame, log: UpsertLog, checkpoint: str, wait_hours: int = WAIT_HOURS, lateness: str = "0 seconds", available_now: bool = True
) -> StreamingQuery:
    """Match the two streams and store what each micro-batch decides in ``log``.

    A match is stored as soon as both sides are there, a correction without a record once
    both streams have passed the end of its wait. So neither stream may run out of order by
    more than ``lateness`` between micro-batches, but either may run ahead of the other.

    What has arrived is kept in folders beside the log, not in the memory of the executors.
    Each micro-batch reads the ids and times of all records so far, and shuffles only those
    that an open correction may need.
    """
    records = launches.select("launch_id", _instant(F.col("recorded_at")).alias("at"), F.lit(None).cast(corrections.schema["correction_id"].dataType).alias("correction_id"), F.lit(True).alias("is_record"))
    notes = corrections.select("launch_id", _instant(F.col("corrected_at")).alias("at"), "correction_id", F.lit(False).alias("is_record"))
    arrived, clocks, opened = (UpsertLog(f"{log.path}-{part}", []) for part in ("arrived", "clocks", "open"))
    wait = F.expr(f"INTERVAL '{int(wait_hours)}' HOUR")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived.write(batch, batch_id)
        events = arrived.read_all(spark).where(F.col("batch_id") <= batch_id)
        now = events.where(F.col("batch_id") == batch_id)
        clocks.write(now.groupBy("is_record").agg(F.max("at").alias("at")), batch_id)
        # Both streams have reached the earlier of their latest times; null until both have begun.
        reached = clocks.read_all(spark).where(F.col("batch_id") <= batch_id).groupBy("is_record").agg(F.max("at").alias("at"))
        clock = reached.agg(F.when(F.count("*") == 2, F.min("at") - F.expr(f"INTERVAL {lateness}")).alias("clock"))

        waiting = now.where("not is_record").select("correction_id", "launch_id", F.col("at").alias("corrected"), F.lit(None).cast("timestamp").alias("before")).distinct()
        if batch_id > 0:
            left = opened.read_all(spark).where((F.col("batch_id") == batch_id - 1) & ~F.col("over"))
            waiting = waiting.unionByName(left.select("correction_id", "launch_id", "corrected", F.col("recorded").alias("before")))
        wanted, _ = split_by_keys(events.where("is_record").select("launch_id", "at"), "launch_id", waiting)
        earliest = wanted.groupBy("launch_id").agg(F.min("at").alias("earliest"))
        ends = F.col("corrected") + wait
        result = waiting.join(earliest, "launch_id", "left").crossJoin(F.broadcast(clock)).select(
            "correction_id", "launch_id", "corrected", "before",
            F.when(F.col("earliest") <= ends, F.col("earliest")).alias("recorded"), F.coalesce(ends < F.col("clock"), F.lit(False)).alias("over"),
        )
        opened.write(result, batch_id)
        stored = opened.read_all(spark).where(F.col("batch_id") == batch_id)
        matched = F.col("recorded").isNotNull() & (F.col("before").isNull() | (F.col("recorded") < F.col("before")))
        log.write(stored.where(matched | (F.col("recorded").isNull() & F.col("over"))).select("correction_id", "launch_id", "corrected", "recorded"), batch_id)

    writer = records.unionByName(notes).writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def correction_matches(spark: SparkSession, log: UpsertLog, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """One row per correction decided so far.

    Several records of a launch, and repeats of a correction, give several stored rows; the
    earliest record counts. ``decided_at`` is when the later side came, or the wait ended.
    """
    rows = log.read_all(spark)
    one = rows.groupBy("correction_id", "launch_id", "corrected").agg(F.min("recorded").alias("recorded"))
    return _result(one, wait_hours)


def _result(rows: DataFrame, wait_hours: int) -> DataFrame:
    corrected, recorded = from_micros(F.unix_micros("corrected")), from_micros(F.unix_micros("recorded"))
    given_up = from_micros(F.unix_micros("corrected") + wait_hours * 3_600_000_000)
    return rows.select(
        "correction_id", "launch_id", corrected.alias("corrected_at"), F.col("recorded").isNotNull().alias("matched"), recorded.alias("first_recorded_at"),
        F.when(F.col("recorded").isNotNull(), F.greatest(corrected, recorded)).otherwise(given_up).alias("decided_at"),
    )


def close_matches(decided: DataFrame, corrections: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """The decided corrections, and as unmatched those still waiting when both streams have ended for good."""
    left = corrections.select("correction_id", "launch_id", _instant(F.col("corrected_at")).alias("corrected"), F.lit(None).cast("timestamp").alias("recorded")).distinct()
    return decided.unionByName(_result(left.join(decided, "correction_id", "left_anti"), wait_hours))
