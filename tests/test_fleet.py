"""Planning reports, record history and the SQL report on hand-worked rows."""

import datetime as dt

import pytest

from liftoff.operators import fleet
from liftoff.operators.corrections import merge_corrections, record_history
from liftoff.plans import jobs
from liftoff.sources.catalog import store_table
from liftoff.sources.csv import read_csv
from rows import LAUNCH_SCHEMA, launch


def test_reference_integrity(spark):
    launches = spark.createDataFrame(
        [launch(i, r, "o", "e", 1.0, 1.0, 1, None, site=s) for i, r, s in ((1, "Ares", "S "), (1, " ARES", "S"), (2, "Zeus", None), (2, "Zeus", None), (3, None, "S"))],
        LAUNCH_SCHEMA,
    )
    rockets = spark.createDataFrame([("Ares",), ("Ares",)], "rocket string")
    sites = spark.createDataFrame([("S ",)], "site_name string")
    satellites = spark.createDataFrame([("Ares", "s"), (None, "T")], "launch_vehicle string, launch_site string")
    corrections = spark.createDataFrame([(1,), (9,), (9,)], "launch_id bigint")
    got = {r[0]: tuple(r)[1:] for r in fleet.reference_integrity(launches, rockets, sites, satellites, corrections).collect()}
    assert got == {
        "launches.rocket": (5, 1, 3, 2, 1),
        "launches.site_name": (5, 2, 2, 1, 2),
        "satellites.launch_vehicle": (2, 1, 0, 0, 0),
        "satellites.launch_site": (2, 0, 2, 2, 1),
        "launch_corrections.launch_id": (3, 0, 2, 1, 0),
    }


def test_reliability_growth(spark):
    """A flies four times (the third on the second's day, one delivery repeated), B once without a known outcome."""
    day = [dt.datetime(2001, 1, d, h) for d, h in ((1, 0), (2, 5), (2, 9), (4, 0))]
    rows = [launch(i, "A", "o", "e", 1.0, 1.0, s, None, date=day[d]) for i, d, s in ((7, 0, 0), (5, 2, 1), (6, 1, 0), (6, 1, None), (1, 3, 1))]
    rows += [launch(8, "B", "o", "e", 1.0, 1.0, None, None), launch(9, None, "o", "e", 1.0, 1.0, 1, None), launch(10, "A", "o", "e", 1.0, 1.0, 1, None, date=None)]
    got = sorted(map(tuple, fleet.reliability_growth(spark.createDataFrame(rows, LAUNCH_SCHEMA)).collect()))
    assert got == [(1, 2, 2, 0.0), (2, 2, 1, 50.0), (4, 1, 1, 100.0)]


def test_satellite_rocket_choice(spark):
    launches = spark.createDataFrame([launch(i, r, "o", "e", 1.0, 1.0, s, None) for i, (r, s) in enumerate([("A", 1), ("A", 0), ("B", 1), ("C", 0), ("D", 1)])], LAUNCH_SCHEMA)
    rockets = spark.createDataFrame(
        [("A", 900, 100, 10.0, "Active"), ("B", 500, None, 20.0, "Active"), ("B", 500, 50, 30.0, "Active"), ("C", 999, 999, 1.0, "Active"), ("D", 999, 999, 1.0, "Retired")],
        "rocket string, payload_to_leo_kg bigint, payload_to_gto_kg bigint, launch_cost_m_usd_2024 double, status_2024 string",
    )
    satellites = spark.createDataFrame(
        [(1, 400.0, " leo"), (2, 600.0, "LEO"), (3, 50.0, "GEO"), (4, 5000.0, "LEO"), (5, None, "LEO"), (6, 1.0, None), (7, float("nan"), "GEO")],
        "satellite_id bigint, launch_mass_kg double, class_of_orbit string",
    )
    got = sorted(map(tuple, fleet.satellite_rocket_choice(satellites, rockets, launches).collect()))
    assert got == [(1, 2, "A", 20.0), (2, 1, "A", 20.0), (3, 2, "A", 20.0), *[(i, 0, None, None) for i in (4, 5, 6, 7)]]


def test_satellites_in_service(spark):
    """The second ends on 31 December 2004 itself, the third lasts for ever, the fourth's end is unknown."""
    rows = [("LEO", dt.date(2001, 6, 1), 1.0), ("LEO", dt.date(2000, 12, 31), 4.0), ("LEO", dt.date(2003, 1, 1), 1e9), ("LEO", dt.date(2001, 1, 1), None), (None, dt.date(2004, 1, 1), 0.0)]
    satellites = spark.createDataFrame(rows + [("GEO", None, 1.0)], "class_of_orbit string, date_of_launch date, expected_lifetime_yrs double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in fleet.satellites_in_service(satellites).collect()}
    assert [got["LEO", y] for y in range(2000, 2005)] == [(1, 1, 0), (2, 2, 1), (0, 1, 1), (1, 2, 1), (0, 1, 1)]
    assert [got[None, y] for y in range(2000, 2005)] == [(0, 0, 0)] * 4 + [(1, 0, 0)] and len(got) == 10
    assert fleet.satellites_in_service(satellites.limit(0)).count() == 0


def test_launch_volume_forecast(spark):
    """Counts that double each month go on doubling, whatever comes later."""
    rows = [launch(i, "A", "o", "e", 1.0, 1.0, 1, None, date=dt.datetime(2001, m, 3)) for m in range(1, 7) for i in range(2**m - 1)]
    later = [launch(1, "A", "o", "e", 1.0, 1.0, 1, None, date=dt.datetime(2001, 7, 1))] * 9
    got = fleet.launch_volume_forecast(spark.createDataFrame(rows + later, LAUNCH_SCHEMA), dt.date(2001, 7, 1), months=2, learn_months=6).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2001, 7, 1), dt.date(2001, 8, 1)]
    assert [r.forecast for r in got] == pytest.approx([127, 255])


def test_sql_report_keeps_the_last_good_one(spark):
    store_table(spark.createDataFrame([("x",), ("x",), ("a,b",)], "name string"), "report_input", "replace")
    before = spark.catalog.currentDatabase()
    got = jobs.sql_report(spark, "SELECT name, COUNT(*) AS n FROM report_input GROUP BY name", "names")
    assert sorted(map(tuple, got.collect())) == [("a,b", 1), ("x", 2)]
    for text in ("SELECT missing FROM report_input", "SELECT CAST(name AS INT) AS n FROM report_input"):
        with pytest.raises(Exception, match="missing|CAST_INVALID_INPUT"):
            jobs.sql_report(spark, text, "names")
    written = read_csv(spark, f"{jobs.output_root(spark)}/sql_reports/names", schema="name string, n bigint")
    assert sorted(map(tuple, written.collect())) == [("a,b", 1), ("x", 2)]
    assert spark.catalog.currentDatabase() == before


def test_record_history(spark):
    """1 is updated before it arrives, delivered again without a change and updated; 2 is deleted; 3 is deleted before it arrives."""
    t = [dt.datetime(2020, 1, d) for d in range(1, 10)]
    launches = spark.createDataFrame(
        [
            launch(1, "r", "o", "e", 5.0, 1.0, None, None, recorded=t[2]), launch(1, "r", "o", "e", None, 1.0, 1, None, recorded=t[2]),
            launch(1, "r", "o", "e", 5.0, 7.0, 1, None, recorded=t[4]), launch(1, "r", "o", "e", 6.0, 7.0, 1, None, recorded=t[6]),
            launch(2, "r", "o", "e", 5.0, 1.0, 0, "x", recorded=t[1]), launch(2, "r", "o", "e", 5.0, 2.0, 0, "x", recorded=t[5]),
            launch(3, "r", "o", "e", 5.0, 1.0, 0, "x", recorded=t[5]),
        ],
        LAUNCH_SCHEMA,
    )
    nan = float("nan")
    corrections = spark.createDataFrame(
        [
            (1, 1, t[0], "update", 9.0, None, None, None), (2, 1, t[7], " UPDATE", 3.0, nan, None, "a"), (3, 1, t[7], "update", 4.0, None, None, None),
            (3, 1, t[7], "update", 4.0, None, None, None), (4, 2, t[3], "delete", None, None, None, None), (5, 3, t[0], "Delete", None, None, None, None),
            (6, 9, t[0], "update", 1.0, None, None, None), (7, 1, t[8], "note", 1.0, None, None, None),
        ],
        "correction_id bigint, launch_id bigint, corrected_at timestamp_ntz, action string, launch_cost_m_usd double, payload_mass_kg double, launch_success int, failure_mode string",
    )
    history = record_history(launches, corrections)
    assert sorted(map(tuple, history.collect())) == [
        (1, t[2], t[6], 9.0, 5.0, 1, None), (1, t[6], t[7], 9.0, 6.0, 1, None), (1, t[7], None, 4.0, 6.0, 1, "a"),
        (2, t[1], t[3], 1.0, 5.0, 0, "x"),
    ]
    kept = {r.launch_id for r in merge_corrections(launches, corrections).select("launch_id").collect()}
    assert kept == {r.launch_id for r in history.where("valid_to is null").collect()}
