"""Exact and approximate quantiles per group, safe for skewed groups.

``F.percentile`` / ``F.median`` merge every distinct value of a group inside one task,
so a hot group (one rocket with a third of all launches) would hold all of its values
in one executor's memory. The exact method here is a distributed rank selection:

1. pre-aggregate to distinct (group, value) counts (map-side combine; the shuffle is
   keyed on group *and* value, so a hot group spreads over all tasks);
2. give every value an order-preserving bucket (floor of log2|v| in steps of
   1/4096, negated for negative values), so one group's values split into many
   narrow, deterministic ranges;
3. a per-(group, bucket) histogram with running offsets tells which few buckets
   hold the target ranks;
4. only the distinct values of those buckets are ranked (a window inside each
   bucket), and the values whose rank interval holds a target rank survive, so
   the final per-group aggregate sees a few rows per group.

Where the groups are few whatever the data (the columns of a table), step 1 is left out:
the histogram is counted from the rows themselves, which are then read again for the
values of step 4 alone. So nearly unique values are neither held nor shuffled.

Everything is a lazy, deterministic DataFrame plan: recomputing any part after an
executor loss yields the same buckets and ranks.

Quantiles interpolate linearly between order statistics at position p * (n - 1),
which is the exact median (mean of the two middle values) at p = 0.5; the
arithmetic follows pandas/numpy step for step (see ``interpolate``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of magnitude: values within 2**(1/4096) (about 0.017%) of
# each other may share a bucket.
BUCKETS_PER_OCTAVE = 4096
# Shifts log2 buckets of the smallest doubles (log2 = -1074) above zero.
_BUCKET_OFFSET = 5_000_000


def order_bucket(v: Column) -> Column:
    """A long that never decreases as the double ``v`` increases (ties allowed).

    log2 is semi-monotonic, so floor(log2(|v|) * 4096) orders magnitudes; negative
    values take the negated bucket and zero takes 0. Infinities have the end buckets.
    """
    def mag(a: Column) -> Column:
        bucket = F.floor(F.log2(a) * F.lit(float(BUCKETS_PER_OCTAVE))).cast("long") + F.lit(_BUCKET_OFFSET)
        return F.when(a == F.lit(float("inf")), F.lit(3 * _BUCKET_OFFSET).cast("long")).otherwise(bucket)

    return F.when(v > 0, mag(v)).when(v < 0, -mag(-v)).otherwise(F.lit(0).cast("long"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    weight: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per ``keys`` group.

    ``weight`` names an optional count column: a row then stands for that many
    copies of its value (pre-aggregated input). ``few_groups`` says that the number of
    groups is small whatever the data: the rows are then read twice instead of shuffled.

    Returns keys..., ``n`` (non-null values in the group) and one double column per
    entry of ``probs`` (name -> probability). Null values are ignored; groups with no
    value give no row. Null keys form their own groups. With no keys the whole
    frame is one group.

    The group travels as one struct column (struct equality treats null fields as
    equal), so joins on it need no null-safe rewriting. Only the distinct-value
    counts of the buckets that hold a target rank are sorted.
    """
    keys = list(keys)
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = df.select(group.alias("_g"), F.col(value).cast("double").alias("_v"), w.alias("_w")).where(
        F.col("_v").isNotNull()
    )
    counts = vals.withColumnRenamed("_w", "_c") if few_groups else vals.groupBy("_g", "_v").agg(F.sum("_w").alias("_c"))
    # never null (a non-null value always has a bucket); declaring it so keeps the
    # optimizer from adding null filters to one branch, so both uses share one shuffle
    counts = counts.withColumn("_b", F.coalesce(order_bucket(F.col("_v")), F.lit(0).cast("long")))

    # Histogram of each group over its buckets, with running offsets: one row per
    # (group, bucket), bounded by the bucket resolution rather than the data.
    per_bucket = counts.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_g",
        "_b",
        "_bc",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy("_g")).alias("_n"),
    )
    ranks = [(p, upper) for p in probs.values() for upper in (False, True)]

    def rank_of(p: float, upper: bool) -> Column:
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        r = F.floor(pos).cast("long") + 1
        return r + 1 if upper else r

    in_bucket = None
    for p, upper in ranks:
        r = rank_of(p, upper)
        c = (F.col("_off") < r) & (r <= F.col("_off") + F.col("_bc"))
        in_bucket = c if in_bucket is None else in_bucket | c
    # Only the few buckets holding a target rank are opened up value by value.
    targets = offsets.where(in_bucket).select("_g", "_b", "_off", "_n")
    if few_groups:
        opened = counts.join(F.broadcast(targets), ["_g", "_b"]).groupBy("_g", "_b", "_off", "_n", "_v").agg(F.sum("_c").alias("_c"))
    else:
        opened = counts.join(targets, ["_g", "_b"])
    within = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hi = F.col("_off") + F.sum("_c").over(within)
    ranked = opened.select(
        "_g",
        "_v",
        (hi - F.col("_c")).alias("_lo"),  # ranks (_lo, _hi] hold this value
        hi.alias("_hi"),
        "_n",
    )

    def target(p: float, upper: bool) -> Column:
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        r = F.floor(pos).cast("long") + 1
        return r + 1 if upper else r

    def covers(r: Column) -> Column:
        return (F.col("_lo") < r) & (r <= F.col("_hi"))

    hits = None
    for p in probs.values():
        for upper in (False, True):
            c = covers(target(p, upper))
            hits = c if hits is None else hits | c
    picked = ranked.where(hits)

    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        aggs.append(F.max(F.when(covers(target(p, False)), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(covers(target(p, True)), F.col("_v"))).alias(f"_hi_{name}"))
    grouped = picked.groupBy("_g").agg(*aggs)

    out = [F.col(f"_g.{k}").alias(k) for k in keys] + [F.col("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        out.append(interpolate(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), pos - F.floor(pos), p).alias(name))
    return grouped.select(*out)


def interpolate(lo: Column, hi: Column, frac: Column, p: float) -> Column:
    """Value at fraction ``frac`` between neighbouring order statistics ``lo`` and ``hi``.

    Uses the same floating-point steps as pandas/numpy so results agree to the last
    bit: the median (p = 0.5) is the mean of the two middle values, other quantiles
    step from the nearer neighbour (lo + d*t below one half, hi - d*(1-t) above).
    """
    hi = F.coalesce(hi, lo)
    d = hi - lo
    if p == 0.5:
        between = (lo + hi) / F.lit(2.0)
    else:
        between = F.when(frac < 0.5, lo + d * frac).otherwise(hi - d * (F.lit(1.0) - frac))
    return F.when(frac == 0, lo).otherwise(between)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (bounded memory per group).

    Each result is one of the group's values whose rank is within about n / accuracy
    of the exact rank. Returns keys..., ``n`` and one column per probability.
    """
    keys = list(keys)
    names = list(probs)
    sketch = F.percentile_approx(F.col(value).cast("double"), [float(probs[n]) for n in names], accuracy)
    grouped = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    )
    return grouped.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
