"""Star schema and CSV deliveries."""

import uuid
from pathlib import Path

import pytest

from liftoff.plans import jobs
from liftoff.session import checkpoint_root
from liftoff.sources.catalog import table_scan
from liftoff.sources.csv import write_csv
from rows import EIGHT, EIGHT_ROCKETS, LAUNCH_SCHEMA, ROCKET_SCHEMA, launch


def test_star_schema_joins_spelling_variants(spark):
    rows = [
        launch(1, "ares 1", "Öst", "e", 1.0, 1.0, 1, None, site="Pad B"), launch(2, "ARES 1 ", "öST", "e", 1.0, 1.0, 1, None, site="pad b "),
        launch(2, "ARES 1 ", "öST", "e", 1.0, 1.0, 1, None, site="pad b "), launch(3, None, None, "e", 1.0, 1.0, 1, None, date=None),
        launch(4, "Ares  1", " ", "e", 1.0, 1.0, 1, None, site="unlisted"),
    ]
    rockets = spark.createDataFrame([("Ares 1", "Zed"), (" Ares 1", "zed"), ("Idle", None)], "rocket string, operator string")
    sites = spark.createDataFrame([("Pad B ",)], "site_name string")
    out = jobs.star_schema(spark, spark.createDataFrame(rows, LAUNCH_SCHEMA), rockets, sites)
    got = sorted(((r.launch_id, r.rocket, r.operator, r.site_name) for r in out.collect()), key=str)
    assert got == [(1, "Ares 1", "Öst", "Pad B"), (2, "Ares 1", "Öst", "Pad B"), (2, "Ares 1", "Öst", "Pad B"), (3, None, None, None), (4, "Ares  1", "", "unlisted")]
    members = {r.name: r.key for r in table_scan(spark, "rocket_dimension").collect()}
    assert set(members) == {"Ares 1", "Ares  1", "Idle", None} and len(set(members.values())) == 4
    assert {r.name for r in table_scan(spark, "operator_dimension").collect()} == {"Zed", "Öst", "", None}

    more = spark.createDataFrame([*rows, launch(9, "Aaa", "o", "e", 1.0, 1.0, 1, None)], LAUNCH_SCHEMA)
    jobs.star_schema(spark, more, rockets, sites)
    later = {r.name: r.key for r in table_scan(spark, "rocket_dimension").collect()}
    assert members.items() <= later.items() and len(later) == 5


def test_csv_delivery_leaves_no_scratch_files(spark, tmp_path):
    def scratch():
        return set(Path(checkpoint_root(spark).removeprefix("file:"), "liftoff-work").glob("*"))

    write_csv(spark.createDataFrame(EIGHT, LAUNCH_SCHEMA), f"{tmp_path}/launches.csv")
    write_csv(spark.createDataFrame(EIGHT_ROCKETS, ROCKET_SCHEMA), f"{tmp_path}/rockets.csv")
    for name in ("launch_sites", "satellites"):
        write_csv(spark.createDataFrame([("x",)], "comments string"), f"{tmp_path}/{name}.csv")
    before = scratch()
    jobs.csv_delivery(spark, str(tmp_path), "append", f"d{uuid.uuid4().hex[:8]}_")
    assert scratch() == before
