"""Small invented launch tables for unit tests."""

import datetime as dt

LAUNCH_SCHEMA = (
    "launch_id bigint, date timestamp_ntz, rocket string, operator string, rocket_era string, "
    "site_name string, mission_name string, payload_mass_kg double, launch_cost_m_usd double, "
    "launch_success int, failure_mode string, recorded_at timestamp_ntz"
)
RAW_LAUNCH_SCHEMA = LAUNCH_SCHEMA.replace("date timestamp_ntz", "date string")

ROCKET_SCHEMA = "rocket string, payload_to_leo_kg bigint"


_DEFAULT = object()


def launch(launch_id, rocket, operator, era, mass, cost, success, mode, date=_DEFAULT, recorded=None, site=None):
    if date is _DEFAULT:
        date = dt.datetime(2000, 1, 1) + dt.timedelta(days=int(launch_id))
    recorded = recorded or (date or dt.datetime(2000, 1, 1)) + dt.timedelta(hours=5)
    return (launch_id, date, rocket, operator, era, site, f"m{launch_id}", mass, cost, success, mode, recorded)


# Eight invented launches exercising the enrichment rules (capacity A 2000, B 4000,
# C 1000, D 0, F unknown capacity; E is not a listed rocket).
EIGHT = [
    launch(1, "A", "X", "old", 1000.0, 10.0, 1, None),
    launch(2, "A", "X", "old", 500.0, 20.0, 0, "Partial orbit"),
    launch(3, "A", "X", "old", 0.0, None, 1, "partial"),
    launch(4, "B", "X", "old", 5000.0, 100.0, 0, None),
    launch(5, "C", "X", "old", None, None, 0, "Engine"),
    launch(6, "D", "Y", "old", 2000.0, None, 1, None),
    launch(7, "E", "Z", "old", 4000.0, 50.0, 1, None),
    launch(8, "F", "W", "new", 100.0, None, None, "PARTIAL"),
]
EIGHT_ROCKETS = [("A", 2000), ("B", 4000), ("C", 1000), ("D", 0), ("F", None)]
