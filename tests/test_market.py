"""Market share, correction lag, site cadence and orphan names on hand-worked rows."""

import datetime as dt

import pytest

from liftoff.operators import market
from liftoff.operators.matching import orphan_launch_rockets
from liftoff.operators.quantiles import exact_quantiles
from rows import LAUNCH_SCHEMA, launch

DAY = dt.timedelta(days=1)


def test_operator_market_share(spark):
    years = [(2001, "A"), (2001, "A"), (2001, None), (2001, "B"), (2002, "A"), (2004, "B")]
    rows = [launch(i, "r", op, "e", 1.0, 1.0, 1, None, date=dt.datetime(y, 5, 1)) for i, (y, op) in enumerate(years)]
    got = {(r.operator, r.year): (r.launches, r.share_pct, r.change_points) for r in market.operator_market_share(spark.createDataFrame(rows, LAUNCH_SCHEMA)).collect()}
    assert got == {
        ("A", 2001): (2, 50.0, None), ("B", 2001): (1, 25.0, None), (None, 2001): (1, 25.0, None),
        ("A", 2002): (1, 100.0, 50.0), ("B", 2004): (1, 100.0, None),
    }


def test_correction_lag(spark):
    t = dt.datetime(2020, 1, 10)
    launches = spark.createDataFrame([launch(1, "r", "o", "e", 1.0, 1.0, 1, None, recorded=r) for r in (t, t + DAY)], LAUNCH_SCHEMA)
    corrections = spark.createDataFrame(
        [(1, 1, t + 2 * DAY, "a"), (1, 1, t + 2 * DAY, "a"), (2, 1, t - DAY, "a"), (3, 9, t, "a"), (4, 9, t, None)],
        "correction_id bigint, launch_id bigint, corrected_at timestamp_ntz, source_note string",
    )
    got = {r.source_note: tuple(r)[1:] for r in market.correction_lag(launches, corrections).collect()}
    assert got["a"] == pytest.approx((3, 1, 1, 0.5, 0.5, 1.7))
    assert got[None] == (1, 1, 0, None, None, None)


def test_site_cadence(spark):
    rows = [launch(i, "r", "o", "e", 1.0, 1.0, 1, None, date=dt.datetime(2001, 1, 1), site=s) for i, s in ((1, "S"), (1, "S"), (2, "S"), (3, "s"), (4, "Z"))]
    sites = spark.createDataFrame([("S", 4), ("Z", 0)], "site_name string, launch_pads bigint")
    got = sorted(map(tuple, market.site_cadence(spark.createDataFrame(rows, LAUNCH_SCHEMA), sites).collect()))
    assert got == [("S", 2001, 2, 4, 0.5), ("Z", 2001, 1, 0, None), ("s", 2001, 1, None, None)]


def test_orphans_match_trimmed_lower_case_only(spark):
    launches = spark.createDataFrame([(" ARES 1",), ("Ares  1",), ("Ares 1",)], "rocket string")
    rockets = spark.createDataFrame([("Ares 1",)], "rocket string")
    got = {r.rocket: r.suggested_match for r in orphan_launch_rockets(launches, rockets).collect()}
    assert got == {" ARES 1": "Ares 1", "Ares  1": None}


def test_quantiles_of_infinite_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(v,) for v in (-inf, 1.0, 2.0, 3.0, inf)], "v double")
    assert exact_quantiles(df, [], "v", {"low": 0.0, "mid": 0.5, "high": 1.0}).select("low", "mid", "high").first()[1] == 2.0
