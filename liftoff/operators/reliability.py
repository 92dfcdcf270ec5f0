"""Success rates of rockets that have flown little, drawn towards what is usual in their era."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.text import strip_space

# Smallest precision (a + b) searched, and the largest as a multiple of the most flights: beyond, rates differ by chance alone.
_LEAST, _MOST = 1e-7, 1e4
_STEPS = 60
_NORMAL_975 = 1.959963984540054


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for positive numbers."""
    x = np.asarray(x, float)
    shift = -(1 / np.add.outer(x, np.arange(10))).sum(-1)
    x = x + 10
    r = 1 / x**2
    return shift + np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))


def _rise(x: float, n: np.ndarray) -> np.ndarray:
    """1/x + 1/(x+1) + ... of n terms."""
    return np.where(n > 0, 1 / x + _digamma(x + np.maximum(n, 1)) - _digamma(np.array(x + 1.0)), 0.0)


def _root(slope: Callable[[float], float], low: float, high: float) -> float:
    """Where a function that falls from positive to negative is zero."""
    for _ in range(100):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


def fit_beta_binomial(flights: np.ndarray, successes: np.ndarray, rockets: np.ndarray) -> tuple[float, float]:
    """Mean a/(a+b) and precision a+b of highest likelihood, for ``rockets`` rockets with each pair of counts.

    The precision is infinite if the rates differ no more than by chance, and 0 if every
    rocket always or never succeeds. For a given precision the likelihood has one maximum
    over the mean, so only the precision needs a search.
    """
    failures = flights - successes
    overall = float((rockets * successes).sum() / (rockets * flights).sum())
    if overall in (0.0, 1.0) or flights.max() == 1:
        return overall, math.inf
    if not (successes * failures).any():
        return float((rockets * (successes > 0)).sum() / rockets.sum()), 0.0

    def best_mean(precision: float) -> float:
        return _root(lambda m: float((rockets * (_rise(precision * m, successes) - _rise(precision * (1 - m), failures))).sum()), 0.0, 1.0)

    def slope(log_precision: float) -> float:
        p = math.exp(log_precision)
        m = best_mean(p)
        return float((rockets * (m * _rise(p * m, successes) + (1 - m) * _rise(p * (1 - m), failures) - _rise(p, flights))).sum())

    def likelihood(mean: float, precision: float) -> float:
        if math.isinf(precision):
            return float((rockets * (successes * math.log(mean) + failures * math.log(1 - mean))).sum())
        a, b = precision * mean, precision * (1 - mean)
        gamma = np.vectorize(math.lgamma, otypes=[float])
        terms = gamma(a + successes) - math.lgamma(a) + gamma(b + failures) - math.lgamma(b) - gamma(precision + flights) + math.lgamma(precision)
        return float((rockets * terms).sum())

    grid = np.linspace(math.log(_LEAST), math.log(_MOST * flights.max()), _STEPS)
    slopes = [slope(x) for x in grid]
    # Whether the likelihood still rises towards an infinite precision follows from the spread of the rates.
    excess = (rockets * (successes * (successes - 1) / overall + failures * (failures - 1) / (1 - overall) - flights * (flights - 1.0))).sum()
    found = [(overall, math.inf)] if excess <= 0 else []
    for low, high, before, after in zip(grid, grid[1:], slopes, slopes[1:], strict=False):
        if before > 0 >= after:
            precision = math.exp(_root(slope, low, high))
            found.append((best_mean(precision), precision))
    return max(found or [(overall, math.inf)], key=lambda f: likelihood(*f))


def _beta_share(x: float, a: float, b: float) -> float:
    """Share of the beta distribution (a, b) below x, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(1 - x, b, a)
    tiny = 1e-300
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    value, m = d, 0
    while True:
        m += 1
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + step * d or tiny), 1 + step / c or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-15 or m > 1_000_000:
            return front * value


def beta_quantile(share: float, a: float, b: float) -> float:
    """Below which number ``share`` of the beta distribution (a, b) lies; with a or b at 0 all of it lies at one end."""
    if a <= 0 or b <= 0:
        return float(b <= 0)
    low, high = 0.0, 1.0
    mean = a / (a + b)
    x = mean + math.copysign(_NORMAL_975, share - 0.5) * math.sqrt(mean * (1 - mean) / (a + b + 1))
    for _ in range(200):
        if not low < x < high:
            x = (low + high) / 2
        error = _beta_share(x, a, b) - share
        low, high = (low, x) if error > 0 else (x, high)
        density = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + (a - 1) * math.log(x) + (b - 1) * math.log1p(-x)) if 0 < x < 1 else 0
        following = x - error / density if density else (low + high) / 2
        if abs(following - x) <= 1e-15 * x or high - low <= 1e-16:
            break
        x = following
    return min(max(x, 0.0), 1.0)


def _fit_era(counts: pd.DataFrame) -> pd.DataFrame:
    columns = (counts[c].to_numpy(float) for c in ("flights", "successes", "rockets"))
    return pd.DataFrame([(counts["rocket_era"].iloc[0], *fit_beta_binomial(*columns))], columns=["rocket_era", "mean", "precision"])


def _adjusted(rocket: tuple) -> tuple[float, float, float]:
    """Rate, low and high in percent of a rocket, given its counts and its era's fit."""
    if math.isinf(rocket.precision):
        return (100 * rocket.mean,) * 3
    a = rocket.precision * rocket.mean + rocket.successes
    b = rocket.precision * (1 - rocket.mean) + rocket.flights - rocket.successes
    return 100 * a / (a + b), 100 * beta_quantile(0.025, a, b), 100 * beta_quantile(0.975, a, b)


def adjusted_reliability(launches: DataFrame) -> DataFrame:
    """Per era and rocket: ``flights``, ``successes``, and the adjusted success rate with its 95% interval, in percent.

    A flight is a distinct ``launch_id``, a success if any of its rows says so. The success
    rates of an era's rockets follow a beta distribution fitted to all of them; a rocket's
    own flights then move it away from there, the more the longer it has flown. Rows
    without rocket, era or outcome are left out; rocket names are compared trimmed and in
    lower case. An era is fitted on how many rockets share each pair of counts.
    """
    rockets = (
        launches.where("rocket is not null and rocket_era is not null and launch_success is not null")
        .groupBy("rocket_era", F.lower(strip_space(F.col("rocket"))).alias("rocket"), "launch_id")
        .agg(F.max((F.col("launch_success") == 1).cast("long")).alias("success"))
        .groupBy("rocket_era", "rocket")
        .agg(F.count("*").alias("flights"), F.sum("success").alias("successes"))
    )
    fits = (
        rockets.groupBy("rocket_era", "flights", "successes").agg(F.count("*").alias("rockets"))
        .groupBy("rocket_era").applyInPandas(_fit_era, "rocket_era string, mean double, precision double")
    )

    def adjust(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rates = pd.DataFrame([_adjusted(r) for r in batch.itertuples()], columns=["adjusted_rate", "low", "high"], index=batch.index, dtype=float)
            yield pd.concat([batch.drop(columns=["mean", "precision"]), rates], axis=1)

    return rockets.join(fits, "rocket_era").mapInPandas(
        adjust, "rocket_era string, rocket string, flights long, successes long, adjusted_rate double, low double, high double"
    )
