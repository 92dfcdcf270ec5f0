"""Flight records, overlaps, close names, table differences and survival against plain versions on made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from liftoff.operators.asof import totals_before, vehicle_records
from liftoff.operators.difference import table_difference
from liftoff.operators.names import close_names, name_uses
from liftoff.operators.ranges import count_overlaps, running_totals
from liftoff.operators.survival import first_failure_survival
from liftoff.sources.jdbc import write_jdbc
from rows import LAUNCH_SCHEMA, launch

DAY = dt.datetime(2001, 2, 3)


def test_totals_before_within_and_across_days(spark):
    rng = random.Random(1)
    events = [(rng.choice(["busy"] * 8 + ["b", None]), DAY + dt.timedelta(hours=rng.randrange(80)), rng.randrange(50), rng.randrange(3)) for _ in range(400)]
    asked = [(rng.choice(["busy", "b", "unknown", None]), DAY + dt.timedelta(hours=rng.randrange(-5, 90))) for _ in range(60)] + [("busy", None)]
    found = totals_before(
        spark.createDataFrame(events, "k string, t timestamp_ntz, id long, n long"), spark.createDataFrame(asked * 2, "k string, t timestamp_ntz"), "k", "t", ["n"], ["id"]
    ).collect()
    assert len(found) == len({a for a in asked if None not in a})
    for r in found:
        earlier = [(t, i, n) for k, t, i, n in events if k == r.k and t < r.t]
        assert r.n == sum(n for _, _, n in earlier)
        assert (r.latest and tuple(r.latest)) == max(((t, i) for t, i, _ in earlier), default=None)


def test_vehicle_records(spark):
    flights = [
        launch(1, "Ariel", "X", "old", 1.0, 1.0, 1, None, DAY), launch(1, " ARIEL ", "X", "old", 1.0, 1.0, 0, None, DAY), launch(2, "Ariel", "X", "old", 1.0, 1.0, 0, None, DAY),
        launch(3, "Ariel", "X", "old", 1.0, 1.0, None, None, DAY + dt.timedelta(days=2, hours=1)), launch(4, None, "X", "old", 1.0, 1.0, 1, None, DAY), launch(5, "Ariel", "X", "old", 1.0, 1.0, 1, None, None),
    ]
    day = DAY.date()
    satellites = [(1, "ariel", day), (2, "Ariel ", day + dt.timedelta(days=1)), (3, "ariel", day + dt.timedelta(days=3)), (4, None, day), (5, "ariel", None), (6, "other", day)]
    got = vehicle_records(spark.createDataFrame(satellites, "satellite_id long, launch_vehicle string, date_of_launch date"), spark.createDataFrame(flights, LAUNCH_SCHEMA))
    nothing = (0, None, None, None, None, None)
    assert {r.satellite_id: tuple(r)[1:] for r in got.collect()} == {
        1: nothing, 2: (2, 50.0, 2, DAY, 0, 1.0), 3: (3, 50.0, 3, DAY + dt.timedelta(days=2, hours=1), None, 23 / 24), 4: nothing, 5: nothing, 6: nothing,
    }


def test_overlaps(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        a, b = rng.choice([(5.0, 5.0), (rng.randrange(40) / 2, rng.randrange(40) / 2), (None, 1.0), (-0.0, 0.0)])
        rows.append((i, None, None) if a is None else (i, min(a, b), max(a, b)))
    table = spark.createDataFrame(rows, "id long, low double, high double")
    want = {i: None if low is None else sum(x is not None and x <= high and y >= low for _, x, y in rows) - 1 for i, low, high in rows}
    got = count_overlaps(table)
    assert {r.id: r.others for r in got.collect()} == want
    assert got.columns == ["id", "low", "high", "others"] and count_overlaps(table.limit(0)).count() == 0


def test_running_totals(spark):
    rows = [(i % 97, 1) for i in range(1000)]
    got = running_totals(spark.createDataFrame(rows, "v long, n long"), "v", ["n"]).collect()
    assert {r.v: r.n for r in got} == {v: sum(x <= v for x, _ in rows) for v in range(97)}


def distance(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_close_names(spark):
    rng = random.Random(3)
    names = {"", "a", "ab", "ba", "é", "日本", "日木"}
    for length in (3, 8, 38, 39, 40, 41, 42, 43, 120):
        for _ in range(4):
            name = "".join(rng.choices("abcé日", k=length))
            names.add(name)
            for _ in range(5):
                changed = list(name)
                for _ in range(rng.randrange(1, 4)):
                    at = rng.randrange(len(changed)) if changed else 0
                    changed[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
                names.add("".join(changed))
    want = {(a, b, distance(a, b)) for a in names for b in names if a < b and distance(a, b) <= 2}
    got = [tuple(r) for r in close_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_name_uses(spark):
    first = spark.createDataFrame([(" Acme  Corp",), ("acme corp",), (None,), ("  ",)], "a string")
    second = spark.createDataFrame([("ACME CORP ",), ("Übersee",)], "b string")
    assert sorted(tuple(r) for r in name_uses([first, second]).collect()) == [("acme corp", 3), ("übersee", 1)]


def test_difference(spark):
    kind = "id long, a string, b double"
    old = [(1, "x", 1.0), (2, "x", None), (2, "x", None), (3, "x", 0.0), (4, "x", 1.0), (4, "y", 1.0), (5, "gone", 1.0), (None, "n", 1.0), (6, "x", 1.0), (7, None, 1.0)]
    new = [(1, "x", 1.0), (2, "x", None), (3, "x", -0.0), (4, "y", 1.0), (4, "x", 2.0), (8, "new", 1.0), (8, "new", 1.0), (None, "m", 1.0), (6, "z", 2.0), (7, "None", 1.0)]
    before, after = spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)
    want = {
        2: ("changed", 1, 0, []), 4: ("changed", 1, 1, ["b"]), 5: ("removed", 1, 0, []), 8: ("added", 0, 2, []), None: ("changed", 1, 1, ["a"]),
        6: ("changed", 1, 1, ["a", "b"]), 7: ("changed", 1, 1, ["a"]),
    }
    assert {r.id: tuple(r)[1:] for r in table_difference(before, after, "id").collect()} == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {r.id: tuple(r)[1:] for r in table_difference(after, before, "id").collect()} == {k: (swapped[c], n, o, cols) for k, (c, o, n, cols) in want.items()}
    assert table_difference(before, before, "id").count() == 0


def test_survival(spark):
    outcomes = {"a": [1, 1, 0, 1], "b": [0], "c": [1, 1, 1, 1, 1], "d": [1, 0, 0], "E ": [None, 1], "e": [0]}
    rows = [launch(100 * i + n, r, "X", "old", 1.0, 1.0, ok, None) for i, (r, flags) in enumerate(outcomes.items()) for n, ok in enumerate(flags)]
    got = first_failure_survival(spark.createDataFrame(rows * 2, LAUNCH_SCHEMA)).orderBy("flight").collect()
    # b fails at 1; d and e (one rocket in two spellings) at 2; a at 3; c never
    assert [tuple(r)[:3] for r in got] == [(1, 5, 1), (2, 4, 2), (3, 2, 1)]
    assert [r.failure_free for r in got] == pytest.approx([4 / 5, 2 / 5, 1 / 5])


def test_database_write_modes():
    calls = Counter()

    class Writer:
        def jdbc(self, url, table, mode, properties):
            calls[url, table, mode] += 1

    class Frame:
        write = Writer()

    for mode in ("replace", "append", "fail"):
        write_jdbc(Frame(), "jdbc:x", "t", mode)
    assert calls == Counter({("jdbc:x", "t", m): 1 for m in ("overwrite", "append", "errorifexists")})
