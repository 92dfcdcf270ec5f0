"""Months in which an operator's success rate shifted lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.dates import month_start
from liftoff.functions.text import strip_space

_SEGMENTS = "operator string, from_month date, to_month date, launches long, success_rate double, change_points double"


def best_cut(successes: np.ndarray, failures: np.ndarray) -> list[int]:
    """Where the segments of a series of counts start, for the cut with the lowest total cost.

    A segment costs what its outcomes are unlikely under one common rate (minus the log
    likelihood), plus the logarithm of all rows, so that a further segment has to pay.
    """
    s, f = (np.concatenate([[0.0], np.cumsum(x)]) for x in (successes, failures))
    penalty = np.log(s[-1] + f[-1])
    lowest, start = np.zeros(len(s)), np.zeros(len(s), int)
    for end in range(1, len(s)):
        good, bad = s[end] - s[:end], f[end] - f[:end]
        total = good + bad
        fit = good * np.log(np.maximum(good, 1) / total) + bad * np.log(np.maximum(bad, 1) / total)
        costs = lowest[:end] + penalty - fit
        start[end] = np.argmin(costs)
        lowest[end] = costs[start[end]]
    starts, at = [], len(s) - 1
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def _segments(months: pd.DataFrame) -> pd.DataFrame:
    """The segments of one operator's monthly totals: at most one row per month of the calendar."""
    months = months.sort_values("month").reset_index(drop=True)
    starts = best_cut(months["good"].to_numpy(), months["bad"].to_numpy())
    rows, before = [], None
    for first, end in zip(starts, [*starts[1:], len(months)]):
        part = months.iloc[first:end]
        good, bad = int(part["good"].sum()), int(part["bad"].sum())
        rate = 100 * good / (good + bad)
        rows.append((months["operator"][0], part["month"].iloc[0], part["month"].iloc[-1], good + bad, rate, None if before is None else rate - before))
        before = rate
    return pd.DataFrame(rows, columns=["operator", "from_month", "to_month", "launches", "success_rate", "change_points"])


def reliability_shifts(launches: DataFrame) -> DataFrame:
    """Per operator, periods of one success rate each, and by how many points each differs from the one before.

    Operators are compared trimmed and in lower case; launch rows without a date, operator or
    flag are left out, repeats count. Months without rows belong to no period's ends.
    """
    months = (
        launches.where("date is not null and operator is not null and launch_success is not null")
        .groupBy(F.lower(strip_space(F.col("operator"))).alias("operator"), month_start(F.col("date")).alias("month"))
        .agg(F.count_if(F.col("launch_success") == 1).alias("good"), F.count_if(F.col("launch_success") != 1).alias("bad"))
    )
    return months.groupBy("operator").applyInPandas(_segments, _SEGMENTS)
