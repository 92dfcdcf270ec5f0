"""Rows told apart by a list of keys, and what is built on it."""

from liftoff.operators.corrections import apply_corrections, correction_state
from liftoff.operators.difference import _differing_keys


def test_only_keys_with_different_rows_are_compared_in_full(spark):
    kind = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", 0.0), (1, "y", None), (2, None, 1.0), (3, "z", 1.0), (None, "n", 1.0)], kind)
    new = spark.createDataFrame([(1, "y", None), (1, "x", -0.0), (2, "1.0", None), (3, "z", 1.0), (3, "z", 1.0), (None, "n", 1.0)], kind)
    assert sorted(r.id for r in _differing_keys(old, new, "id").collect()) == [2, 3]


def test_launches_without_a_correction_are_not_joined(spark):
    launches = spark.range(1000).selectExpr(
        "id AS launch_id", "1D AS launch_cost_m_usd", "1D AS payload_mass_kg", "1 AS launch_success", "'' AS failure_mode"
    )
    corrections = spark.sql("SELECT 5L AS launch_id, 1L AS correction_id, timestamp_ntz'2020-01-01' AS corrected_at, 'update' AS action, "
                            "9D AS launch_cost_m_usd, 1D AS payload_mass_kg, 1 AS launch_success, '' AS failure_mode")
    merged = apply_corrections(launches, correction_state(corrections))
    assert merged._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
    assert {r.launch_id: r.launch_cost_m_usd for r in merged.collect()} == {i: 9.0 if i == 5 else 1.0 for i in range(1000)}
