"""Enrichment rules on hand-computed rows."""

import pytest
from pyspark.sql import functions as F

from liftoff.operators import enrich, reports
from liftoff.operators.validation import MissingColumnsError
from rows import EIGHT, EIGHT_ROCKETS, LAUNCH_SCHEMA, ROCKET_SCHEMA


@pytest.fixture(scope="module")
def eight(spark):
    launches = spark.createDataFrame(EIGHT, LAUNCH_SCHEMA)
    rockets = spark.createDataFrame(EIGHT_ROCKETS, ROCKET_SCHEMA)
    return launches, rockets


def test_enhanced_values(eight):
    launches, rockets = eight
    out = {r.launch_id: r for r in enrich.enhance_launches(launches, rockets).collect()}
    expected = {
        1: (10.0, 10000.0, 50.0, "Success"),
        2: (20.0, 40000.0, 25.0, "Partial Failure"),
        3: (15.0, None, 0.0, "Success"),
        4: (100.0, 20000.0, 125.0, "Failure"),
        5: (17.5, None, None, "Failure"),
        6: (18.75, 9375.0, None, "Success"),
        7: (50.0, 12500.0, None, "Success"),
        8: (None, None, None, "Partial Failure"),
    }
    assert set(out) == set(expected)
    for i, (cost, per_kg, util, outcome) in expected.items():
        r = out[i]
        assert r.launch_cost_m_usd == pytest.approx(cost) if cost is not None else r.launch_cost_m_usd is None
        assert (r.cost_per_kg_usd == pytest.approx(per_kg)) if per_kg is not None else r.cost_per_kg_usd is None
        assert (r.payload_utilization_pct == pytest.approx(util)) if util is not None else r.payload_utilization_pct is None
        assert r.mission_outcome == outcome
    assert out[1].failure_mode == "None - Successful Launch"
    assert out[5].failure_mode == "Engine"


def test_column_order(eight):
    launches, rockets = eight
    cols = enrich.enhance_launches(launches, rockets).columns
    assert cols == launches.columns + ["payload_to_leo_kg", "cost_per_kg_usd", "payload_utilization_pct", "mission_outcome"]


def test_imputation_audit(eight):
    launches, rockets = eight
    row = enrich.imputation_audit(enrich.enrich_with_audit(launches, rockets)).first()
    assert (row.missing_before, row.imputed, row.unresolved) == (4, 3, 1)


def test_known_cost_never_changes_and_null_key_skips(spark):
    rows = [
        (1, None, "X", "e", 10.0, 100.0),  # null rocket keeps its cost
        (2, "A", "X", "e", 10.0, None),
        (3, "A", "X", "e", 10.0, 30.0),
        (4, None, None, None, 10.0, None),  # every key null: stays missing
    ]
    df = spark.createDataFrame(rows, "launch_id bigint, rocket string, operator string, rocket_era string, payload_mass_kg double, launch_cost_m_usd double")
    out = {r.launch_id: r.launch_cost_m_usd for r in enrich.impute_cascade(df).collect()}
    assert out == {1: 100.0, 2: 30.0, 3: 30.0, 4: None}


def test_duplicate_dimension_rows_multiply(spark, eight):
    launches, _ = eight
    rockets = spark.createDataFrame([("A", 2000), ("A", 2500)], ROCKET_SCHEMA)
    n = enrich.join_capacity(launches, rockets).where(F.col("rocket") == "A").count()
    assert n == 6


def test_missing_required_column_stops(eight):
    launches, rockets = eight
    with pytest.raises(MissingColumnsError):
        enrich.enhance_launches(launches.drop("failure_mode"), rockets)


def test_reports_group_totals(eight):
    launches, rockets = eight
    e = enrich.enhance_launches(launches, rockets)
    for df, col in [
        (reports.success_rate(e), "launches"),
        (reports.payload_success_analysis(e), "launches"),
        (reports.cost_success_analysis(e), "launches"),
        (reports.rocket_performance(e), "launches"),
    ]:
        assert df.agg(F.sum(col)).first()[0] == 8
    bands = {r.payload_category: r.launches for r in reports.payload_success_analysis(e).collect()}
    assert bands == {"Small": 3, "Medium": 3, "Heavy": 2}  # null mass is Heavy
