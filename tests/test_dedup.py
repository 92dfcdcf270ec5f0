"""Deduplication keeps one input row per launch_id: the latest (batch) or first (stream) arrival."""

import pytest
from pyspark.sql import functions as F

from liftoff.plans import inputs, queries


@pytest.mark.parametrize("name,pick", [("launch_dedup", F.max)])
def test_one_version_per_launch(spark, odd_dir, name, pick):
    typed = inputs.launches(spark, odd_dir)
    out = getattr(queries, name)(spark, odd_dir)
    assert out.columns == typed.columns
    assert out.count() == typed.select("launch_id").distinct().count()
    assert out.select("launch_id").distinct().count() == out.count()
    wanted = typed.groupBy("launch_id").agg(pick("recorded_at").alias("want"))
    assert out.join(wanted, "launch_id").where(F.col("recorded_at") != F.col("want")).count() == 0
    # every kept row is one of the input rows (null-safe comparison of all columns)
    assert out.exceptAll(typed).count() == 0
