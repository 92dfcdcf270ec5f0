"""Exact quantiles by rank selection against numpy, including skewed and tied groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftoff.operators.quantiles import approx_quantiles, exact_quantiles, order_bucket


def _data():
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):  # one hot group with many copies and a long tail
        rows.append(("hot", rnd.choice([5.0, 5.0, 5.0, 7.25, rnd.uniform(-50, 1e6)])))
    for k in ("a", "b", None):
        for _ in range(rnd.randint(1, 40)):
            rows.append((k, rnd.choice([0.0, -0.0, 1e-300, -3.5, rnd.gauss(0, 1e9)])))
    rows.append(("single", 42.0))
    rows.append(("pair", 1.0))
    rows.append(("pair", 2.0))
    rows.append(("nulls", None))
    return rows


def test_against_numpy(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p9": 0.9}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)  # the all-null group gives no row
    for k, vals in groups.items():
        assert got[k].n == len(vals)
        for name, p in probs.items():
            assert getattr(got[k], name) == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-9)


def test_few_groups_are_not_shuffled_by_value(spark):
    df = spark.createDataFrame(_data(), "k string, v double").withColumn("w", F.lit(2))
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p9": 0.9}
    for weight in (None, "w"):
        few = exact_quantiles(df, ["k"], "v", probs, weight, few_groups=True)
        assert sorted(few.collect(), key=str) == sorted(exact_quantiles(df, ["k"], "v", probs, weight).collect(), key=str)
    unique = spark.range(100_000).select(F.col("id").cast("double").alias("v"))
    few = exact_quantiles(unique, [], "v", {"med": 0.5}, few_groups=True)
    assert few.first().med == 49_999.5
    assert "BroadcastHashJoin" in few._jdf.queryExecution().executedPlan().toString()


def test_global(spark):
    vals = [float(x) for x in range(1, 11)] + [10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = exact_quantiles(df, [], "v", {"q1": 0.25, "q3": 0.75}).first()
    assert r.q1 == pytest.approx(np.percentile(vals, 25)) and r.q3 == pytest.approx(np.percentile(vals, 75))


def test_bucket_is_monotone(spark):
    vals = sorted([-1e308, -5.0, -1.0000001, -1.0, -1e-300, 0.0, 1e-310, 1e-300, 0.999999, 1.0, 1.0000001, 2.0, 3.0, 1e308])
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.b for r in df.select(order_bucket(df.v).alias("b")).collect()]
    assert got == sorted(got)


def test_approx_within_rank_tolerance(spark):
    rnd = random.Random(3)
    vals = [rnd.uniform(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in vals], "k string, v double")
    r = approx_quantiles(df, ["k"], "v", {"med": 0.5}, 10_000).first()
    srt = sorted(vals)
    rank = srt.index(r.med) + 1
    assert abs(rank - 0.5 * len(vals)) <= 0.01 * len(vals)
