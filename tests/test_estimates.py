"""Queries checked by tolerance, held-out accuracy or rerun stability rather than exact SQL."""

import math

import pytest
from pyspark.sql import functions as F

from liftoff.functions.text import fold_text, is_blank
from liftoff.operators.quantiles import exact_quantiles
from liftoff.plans import inputs, queries


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_approx_rockets_per_year(spark, sf01):
    launches = inputs.launches(spark, sf01)
    exact = {r.year: r.n for r in launches.where(F.col("date").isNotNull() & F.col("rocket").isNotNull())
             .groupBy(F.year("date").alias("year")).agg(F.count_distinct("rocket").alias("n")).collect()}
    got = {r.year: r.distinct_rockets for r in queries.approx_rockets_per_year(spark, sf01).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= round(0.05 * n), (y, got[y], n)


def test_approx_cost_quartiles(spark, sf01):
    launches = inputs.launches(spark, sf01).where(F.col("rocket").isNotNull() & F.col("launch_cost_m_usd").isNotNull())
    costs = {}
    for r in launches.select("rocket", "launch_cost_m_usd").collect():
        costs.setdefault(r.rocket, []).append(r.launch_cost_m_usd)
    got = queries.approx_cost_quartiles(spark, sf01).collect()
    assert {r.rocket for r in got} == set(costs)
    for r in got:
        vals = sorted(costs[r.rocket])
        n = len(vals)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= p * n <= hi + tol, (r.rocket, p, v)


def test_approx_failure_top(spark, sf01):
    rows = inputs.launches(spark, sf01).where((F.col("launch_success") == 0) & ~is_blank(F.col("failure_mode")))
    exact = {r.k: r.n for r in rows.groupBy(fold_text(F.col("failure_mode")).alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.failure_key: r.failures for r in queries.approx_failure_mode_top(spark, sf01).collect()}
    total = sum(exact.values())
    assert len(got) == min(10, len(exact))
    for k, n in got.items():
        assert abs(n - exact[k]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for k, n in exact.items():
        if n > tenth + 0.002 * total:
            assert k in got


def test_success_model_beats_baseline(spark, sf01):
    launches = inputs.launches(spark, sf01)
    labelled = launches.where(F.col("date").isNotNull() & F.col("launch_success").isNotNull())
    cut = F.lit("2015-01-01").cast("timestamp_ntz")
    prior = labelled.where(F.col("date") < cut).agg(F.avg("launch_success")).first()[0]
    scores = queries.launch_success_model(spark, sf01)
    truth = labelled.where(F.col("date") >= cut).select("launch_id", "launch_success")
    assert scores.count() == truth.count()
    pairs = scores.join(truth.dropDuplicates(["launch_id"]), "launch_id").select("success_probability", "launch_success").collect()
    ys = [r.launch_success for r in pairs]
    ps = [r.success_probability for r in pairs]
    assert all(0.0 <= p <= 1.0 for p in ps)
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    import bisect
    neg_sorted = sorted(neg)
    auc = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.6
    eps = 1e-12
    ll = -sum(math.log(max(eps, p if y == 1 else 1 - p)) for p, y in zip(ps, ys)) / len(ys)
    base = -sum(math.log(prior if y == 1 else 1 - prior) for y in ys) / len(ys)
    assert ll < base


def test_exact_median_matches_reported_costs(spark, sf01):
    df = queries.rocket_cost_comparison(spark, sf01)
    assert df.where(F.col("reported") > 0).where(F.col("median_cost").isNull()).count() == 0


def test_approx_cost_outliers_within_rank_band(spark, sf01):
    from liftoff.operators.approximate import approx_cost_outliers

    e = inputs.enhanced(spark, sf01)
    costs = sorted(r[0] for r in e.where(F.col("launch_cost_m_usd").isNotNull()).select("launch_cost_m_usd").collect())
    n = len(costs)
    tol = int(0.001 * n)

    def band(p):
        r = int(p * n)
        return costs[max(0, r - tol - 1)], costs[min(n - 1, r + tol)]

    (q1_lo, q1_hi), (q3_lo, q3_hi) = band(0.25), band(0.75)
    # extreme fences over every admissible (Q1, Q3) pair
    lower_min, lower_max = 2.5 * q1_lo - 1.5 * q3_hi, 2.5 * q1_hi - 1.5 * q3_lo
    upper_min, upper_max = 2.5 * q3_lo - 1.5 * q1_hi, 2.5 * q3_hi - 1.5 * q1_lo
    got = [r.launch_cost_m_usd for r in approx_cost_outliers(e).collect()]
    must = [c for c in costs if c < lower_min or c > upper_max]
    assert sorted(c for c in got if c < lower_min or c > upper_max) == must
    assert all(c < lower_max or c > upper_min for c in got)
