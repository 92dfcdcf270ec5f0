"""Adjusted success rates against a plain search for the likeliest distribution."""

import math

import numpy as np
import pytest
from rows import LAUNCH_SCHEMA, launch

from liftoff.operators.reliability import adjusted_reliability, beta_quantile, fit_beta_binomial


def likelihood(a, b, counts):
    """Product over the flights of each rocket, one after the other."""
    total = 0.0
    for n, s in counts:
        total += sum(math.log(a + i) for i in range(s)) + sum(math.log(b + i) for i in range(n - s)) - sum(math.log(a + b + i) for i in range(n))
    return total


COUNTS = [[(10, 9), (12, 3), (5, 5), (40, 31), (1, 0)], [(3, 0), (8, 1), (2, 2), (30, 1)], [(200, 150), (100, 20), (2, 1), (2, 1)]]


@pytest.mark.parametrize("counts", COUNTS)
def test_fit_is_the_likeliest(counts):
    n, s = np.array(counts, float).T
    mean, precision = fit_beta_binomial(n, s, np.ones(len(n)))
    a, b = mean * precision, (1 - mean) * precision
    best = likelihood(a, b, counts)
    for x in (0.01, 0.3, 0.9, 0.999, 1.001, 1.1, 3, 100):
        assert all(likelihood(*ab, counts) < best for ab in ((a * x, b), (a, b * x), (a * x, b * x)))
    twice = fit_beta_binomial(n, s, np.full(len(n), 2.0))
    assert twice == pytest.approx((mean, precision))


def test_fit_at_its_limits():
    fit = lambda *counts: fit_beta_binomial(*np.array(counts, float).T, np.ones(len(counts)))
    assert fit((4, 2), (8, 4), (2, 1)) == (0.5, math.inf)  # more alike than chance would have it
    assert fit((1, 1), (1, 0), (1, 0), (1, 0)) == (0.25, math.inf)
    assert fit((5, 5), (3, 0), (1, 1)) == (pytest.approx(2 / 3), 0)
    assert fit((5, 5), (3, 3)) == (1, math.inf) and fit((5, 0)) == (0, math.inf)


@pytest.mark.parametrize(("a", "b"), [(0.4, 0.7), (3.5, 1.25), (1, 1), (90, 4), (40_000.5, 9_000)])
def test_quantiles_against_summed_density(a, b):
    x = (np.arange(1_000_000) + 0.5) / 1_000_000
    density = np.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + (a - 1) * np.log(x) + (b - 1) * np.log1p(-x))
    share = np.cumsum(density) / density.sum()
    for q in (0.025, 0.975):
        assert beta_quantile(q, a, b) == pytest.approx(x[np.searchsorted(share, q)], abs=1e-3 if min(a, b) < 1 else 4e-6)


def test_quantiles_at_the_ends():
    assert [beta_quantile(q, 5, 0) for q in (0.025, 0.975)] == [1, 1] and beta_quantile(0.975, 0, 3) == 0
    assert beta_quantile(0.025, 3, 1) == pytest.approx(0.025 ** (1 / 3), rel=1e-12)
    assert 0 <= beta_quantile(0.025, 1e-6, 3) <= beta_quantile(0.975, 1e-6, 3) <= 1


def test_adjusted_reliability(spark):
    """Repeated rows, two spellings, missing values, and one rocket with most of the flights."""
    rows = [launch(i, "Busy" if i % 2 else " busy ", "X", "new", 1.0, 1.0, int(i % 10 > 0), None) for i in range(300)]
    rows += rows[:50] + [launch(1_000 + i, "Young", "X", "new", 1.0, 1.0, 0, None) for i in range(5)]
    rows += [launch(1_000, "YOUNG", "X", "new", 1.0, 1.0, 1, None), launch(1, None, "X", "new", 1.0, 1.0, 1, None), launch(2, "Young", "X", None, 1.0, 1.0, 1, None)]
    rows += [launch(3, "Young", "X", "new", 1.0, 1.0, None, None), launch(4, "Solo", "X", "old", 1.0, 1.0, 1, None)]
    got = {(r.rocket_era, r.rocket): r for r in adjusted_reliability(spark.createDataFrame(rows, LAUNCH_SCHEMA)).collect()}
    assert {k: (r.flights, r.successes) for k, r in got.items()} == {("new", "busy"): (300, 270), ("new", "young"): (5, 1), ("old", "solo"): (1, 1)}
    young, solo = got["new", "young"], got["old", "solo"]
    assert 20 < young.adjusted_rate < 90 and young.low < young.adjusted_rate < young.high
    assert (solo.adjusted_rate, solo.low, solo.high) == (100, 100, 100)
    assert adjusted_reliability(spark.createDataFrame([], LAUNCH_SCHEMA)).count() == 0
