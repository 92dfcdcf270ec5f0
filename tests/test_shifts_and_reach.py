"""Reliability shifts against every possible cut; launch summaries against exact counts. All rows are made up."""

import datetime as dt
import math
import random
import uuid
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from liftoff.operators.reach import launch_reach
from liftoff.operators.shifts import best_cut, reliability_shifts
from liftoff.plans import jobs
from rows import LAUNCH_SCHEMA, launch


def cost(good, bad, starts):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(good)]):
        s, f = sum(good[a:b]), sum(bad[a:b])
        total += math.log(sum(good) + sum(bad)) - sum(x * math.log(x / (s + f)) for x in (s, f) if x)
    return total


def test_best_cut():
    rng = random.Random(1)
    shifted = False
    for _ in range(60):
        n = rng.randrange(1, 9)
        rates = [rng.choice([0.1, 0.9])] * (n // 2) + [rng.choice([0.1, 0.9])] * (n - n // 2)
        rows = [rng.randrange(1, 30) for _ in range(n)]
        good = [sum(rng.random() < p for _ in range(k)) for k, p in zip(rows, rates)]
        bad = [k - g for k, g in zip(rows, good)]
        cuts = [[0, *c] for size in range(n) for c in combinations(range(1, n), size)]
        got = best_cut(np.array(good), np.array(bad))
        assert cost(good, bad, got) == pytest.approx(min(cost(good, bad, c) for c in cuts), abs=1e-9)
        shifted |= len(got) > 1
    assert shifted


def test_shifts(spark):
    def month(n):
        return dt.datetime(2000 + n // 12, n % 12 + 1, 5)

    rows = [launch(i, "R", [" Acme", "ACME"][i % 2], "old", 1.0, 1.0, int(n >= 20), None, month(n)) for n in (1, 2, 5, 20, 21) for i in range(12)]
    rows += [launch(1, "R", "one", "old", 1.0, 1.0, 1, None, month(3)), launch(1, "R", None, "old", 1.0, 1.0, 1, None), launch(1, "R", "one", "old", 1.0, 1.0, None, None)]
    table = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    first = lambda n: month(n).date().replace(day=1)
    assert sorted(tuple(r) for r in reliability_shifts(table).collect()) == [
        ("acme", first(1), first(5), 36, 0.0, None), ("acme", first(20), first(21), 24, 100.0, 100.0), ("one", first(3), first(3), 1, 100.0, None),
    ]
    assert reliability_shifts(table.limit(0)).count() == 0


def test_reach_from_summaries_that_grow(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(6000):
        at = dt.datetime(2001, 1, 1) + dt.timedelta(days=rng.randrange(900))
        rows.append(launch(rng.randrange(3000), "R", rng.choice(["busy"] * 9 + [None]), "old", 1.0, 1.0, 1, None, at, at))
    rows += [launch(i, "R", "rare", "old", 1.0, 1.0, 1, None, at, at) for i, at in [(1, dt.datetime(2000, 1, 31)), (1, dt.datetime(2000, 12, 1)), (2, dt.datetime(2002, 3, 1))]]
    launches, table = spark.createDataFrame(rows, LAUNCH_SCHEMA), f"summaries_{uuid.uuid4().hex[:8]}"
    jobs.update_launch_summaries(spark, launches.where("recorded_at < '2002-02-10'"), table)
    for _ in range(2):  # the second run finds nothing new
        summaries = jobs.update_launch_summaries(spark, launches, table)
    got = {(r.operator, r.month): r.launches_12m for r in launch_reach(summaries).collect()}

    seen = defaultdict(set)
    for row in rows:
        at = row[-1]
        seen[row[3]].add((12 * at.year + at.month - 1, row[0]))
    want = {}
    for operator, pairs in seen.items():
        months = [m for m, _ in pairs]
        for m in range(min(months), max(months) + 1):
            want[operator, dt.date(m // 12, m % 12 + 1, 1)] = len({i for n, i in pairs if m - 12 < n <= m})
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= round(0.05 * n) for k, n in want.items())
