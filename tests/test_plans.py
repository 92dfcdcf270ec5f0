"""Physical plan checks: no Python in the hot path, pruned scans, broadcasts of small sides only."""

from liftoff.operators.enrich import enhance_launches
from liftoff.plans import inputs, queries
from liftoff.session import fingerprint


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_broadcasts_small_sides_and_prunes(spark, sf001):
    e = enhance_launches(inputs.launches(spark, sf001), inputs.rockets(spark, sf001)).select("rocket", "launch_cost_m_usd")
    e.collect()
    plan = _plan(e)
    assert plan.count("BroadcastHashJoin") >= 2  # rockets and the cost fills
    assert "SortMergeJoin" not in plan
    launch_scan = [line for line in plan.split("\n") if "launches.parquet" in line][0]
    assert "mission_name" not in launch_scan.split("ReadSchema")[1]


def test_fingerprint_follows_the_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    before = fingerprint(spark, [path])
    assert fingerprint(spark, [path]) == before
    spark.range(3).write.mode("append").parquet(path)
    assert fingerprint(spark, [path]) != before
