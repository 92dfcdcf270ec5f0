"""Chunked sequence operators against brute-force Python on invented rows with copies and ties."""

import datetime as dt
import random

import pytest

from liftoff.operators import sequences
from rows import LAUNCH_SCHEMA, launch


def _rows(seed=11, n=400):
    """Made-up launches: a hot rocket, shared days and instants, undated rows and copies."""
    rnd = random.Random(seed)
    base = dt.datetime(1990, 1, 1)
    rows = []
    for i in range(n):
        rocket = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        # several launches share a day, and some share an instant
        date = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.randint(0, 40), hours=rnd.choice([0, 0, 3, 7]))
        success = rnd.choice([1, 1, 1, 0, None])
        recorded = base + dt.timedelta(days=rnd.randint(0, 60), seconds=rnd.choice([0, 1, 2]))
        rows.append(launch(1000 + i, rocket, "o", "e", 1.0, 1.0, success, None, date=date, recorded=recorded))
    rows += [rows[3]] * 3 + [rows[10]] * 2  # exact copies
    return rows


def test_gaps(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    got = sorted(
        (r.launch_id, r.rocket, r.date, r.previous_date, r.gap_days) for r in sequences.launch_gaps(df).collect()
    )
    exp = []
    by = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            by.setdefault(r[2], []).append(r)
    for rocket, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[1], r[0]))
        prev = None
        for r in rs:
            gap = None if prev is None else (r[1] - prev).total_seconds() / 86400
            exp.append((r[0], rocket, r[1], prev, gap))
            prev = r[1]
    assert got == sorted(exp)


def test_streaks(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    got = {r.rocket: (r.launches, r.longest_streak, r.current_streak) for r in sequences.success_streaks(df).collect()}
    by = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            by.setdefault(r[2], []).append(r)
    exp = {}
    for rocket, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[1], r[0], r[9] == 1))
        run = best = 0
        for r in rs:
            run = run + 1 if r[9] == 1 else 0
            best = max(best, run)
        exp[rocket] = (len(rs), best, run)
    assert got == exp


def test_late_arrivals(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    got = sorted((r.launch_id, r.date, r.recorded_at, r.seen_max) for r in sequences.late_arrivals(df, 5).collect())
    dated = [r for r in rows if r[1] is not None]
    exp = []
    for r in dated:
        seen = [o[1] for o in dated if o[11] < r[11]]
        if seen and r[1] < max(seen) - dt.timedelta(days=5):
            exp.append((r[0], r[1], r[11], max(seen)))
    assert got == sorted(exp)
    assert len(exp) > 0


def test_expand_counts_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(sequences, "EXPAND_PIECE", 7)
    df = spark.createDataFrame([("a", 20), ("b", 1), ("c", 7)], "k string, n long")
    got = sorted((r.k, r._copy) for r in sequences.expand_counts(df, "n").collect())
    assert got == sorted([("a", i) for i in range(20)] + [("b", 0)] + [("c", i) for i in range(7)])


def test_top_rockets_per_year(spark):
    rows = [launch(i, r, "o", "e", 1.0, 1.0, 1, None, date=dt.datetime(2000, 1, 1 + i % 20))
            for i, r in enumerate(["a"] * 3 + ["b"] * 3 + ["c"] * 2 + ["d"] * 2 + ["e"])]
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    got = sorted((r.year, r.rank, r.rocket, r.launches) for r in sequences.top_rockets_per_year(df).collect())
    assert got == [(2000, 1, "a", 3), (2000, 2, "b", 3), (2000, 3, "c", 2)]
