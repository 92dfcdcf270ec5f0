"""Sinks and jobs: CSV round trip, table write modes, incremental loads, corrections merges."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from liftoff.operators.corrections import merge_corrections
from liftoff.plans import jobs
from liftoff.sources.catalog import TableExistsError, qualified, store_table
from liftoff.sources.csv import read_csv, write_csv
from rows import LAUNCH_SCHEMA, launch


def _odd_text_rows():
    # made-up text with the traps a CSV writer must survive
    texts = ["plain", "", None, "  padded  ", 'say "hi", ok', "line\nbreak", "Þór-Sat ñ 東京", "a,b,c", "trailing "]
    return [launch(i, t, t, "e", float(i) + 0.1, 1 / 3 if i % 2 else None, i % 2, t,
                   date=dt.datetime(1961, 4, 12, 6, 7, 8, 123456)) for i, t in enumerate(texts)]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(_odd_text_rows(), LAUNCH_SCHEMA)
    path = str(tmp_path / "out")
    write_csv(df, path)
    write_csv(df, path, mode="overwrite")  # replaces, does not add
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with open(next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().startswith("launch_id,date,rocket")


def test_large_csv_output_is_cut_into_files(spark, tmp_path):
    df = spark.createDataFrame(_odd_text_rows(), LAUNCH_SCHEMA).coalesce(1)
    for compression, ending in (("none", ".csv"), ("gzip", ".csv.gz")):
        path = tmp_path / compression
        write_csv(df, str(path), compression=compression, rows_per_file=4)
        assert sum(p.name.endswith(ending) for p in path.iterdir() if p.name[0] != ".") == 3  # nine rows
        assert sorted(map(tuple, read_csv(spark, str(path), schema=df.schema).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_write_modes(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.range(3).withColumnRenamed("id", "x")
    assert store_table(df, name, "replace").count() == 3
    assert store_table(df, name, "append").count() == 6
    assert store_table(df, name, "replace").count() == 3
    with pytest.raises(TableExistsError):
        store_table(spark.range(1).withColumnRenamed("id", "x"), name, "fail")
    assert store_table(df, name + "_new", "fail").count() == 3


def test_incremental_load_takes_late_rows_and_resumes(spark):
    rows = [launch(i, "r", "o", "e", 1.0, 1.0, 1, None, recorded=dt.datetime(2000, 1 + i % 5, 3)) for i in range(30)]
    rows += [rows[0]]  # a repeated source row stays repeated
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    target = f"inc_{uuid.uuid4().hex[:8]}"
    jobs.incremental_load(spark, df.where("month(recorded_at) <= 2 and launch_id < 20"), target, months_per_commit=1)
    for _ in range(2):  # the loaded months have gained rows; then nothing is new
        out = jobs.incremental_load(spark, df, target, months_per_commit=2)
        assert sorted(map(tuple, out.drop("load_batch").collect())) == sorted(map(tuple, df.collect()))
        assert out.select("load_batch").distinct().count() == 5


def test_incremental_load_reads_the_source_as_often_for_many_months_as_for_few(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [launch(i, "r", "o", "e", 1.0, 1.0, 1, None, recorded=dt.datetime(2000, 1 + i % 12, 3)) for i in range(24)]
    df = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    out = jobs.incremental_load(spark, df.mapInPandas(count, df.schema), f"inc_{uuid.uuid4().hex[:8]}", months_per_commit=1)
    assert out.count() == 24
    assert seen.value <= 4 * 24


def test_incremental_load_takes_changed_rows_of_a_full_month(spark):
    def rows(ids, cost):
        return spark.createDataFrame([launch(i, "r", "o", "e", 1.0, cost, 1, None, recorded=dt.datetime(2000, 1, 3)) for i in ids], LAUNCH_SCHEMA)

    target = f"inc_{uuid.uuid4().hex[:8]}"
    for df in (rows((1, 2), 5.0), rows((1, 3), 5.0), rows((1, 3), 6.0)):  # then one withdrawn and one late row, then a revised cost
        out = jobs.incremental_load(spark, df, target)
        assert sorted(map(tuple, out.drop("load_batch").collect())) == sorted(map(tuple, df.collect()))


def test_failed_replacement_keeps_the_table(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    store_table(spark.range(3), name, "replace")
    with pytest.raises(Exception, match="broken on purpose"):
        store_table(spark.range(9).select(F.raise_error(F.lit("broken on purpose")).cast("bigint").alias("id")), name, "replace")
    assert spark.table(qualified(spark, name)).count() == 3
    assert store_table(spark.table(qualified(spark, name)).where("id > 0"), name, "replace").count() == 2


def test_csv_tokens_do_not_turn_numbers_into_text(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,mass,name,at\n1,2.5,a,2001-01-01 10:00:00\n2,NA,NA,\n")
    df = read_csv(spark, str(tmp_path / "t.csv"), null_tokens=True)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "timestamp_ntz"]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 2.5, "a", dt.datetime(2001, 1, 1, 10)), (2, None, None, None)]


def test_corrections_merge_rules_and_idempotence(spark):
    base = [launch(1, "r", "o", "e", 10.0, 5.0, 1, None), launch(1, "r", "o", "e", 10.0, 5.0, 1, None),
            launch(2, "r", "o", "e", 20.0, 6.0, 0, "x"), launch(3, "r", "o", "e", 30.0, 7.0, 1, None)]
    t0 = dt.datetime(2020, 1, 1)
    corr = [
        (1, 1, t0, " Update ", 50.0, None, None, None, ""),
        (2, 1, t0 + dt.timedelta(days=1), "UPDATE", 60.0, None, None, "late", "n"),
        (3, 1, t0 + dt.timedelta(days=1), "update", None, 11.0, None, None, "n"),  # same time, larger id
        (3, 1, t0 + dt.timedelta(days=1), "update", None, 11.0, None, None, "n"),  # re-sent copy
        (4, 2, t0, "delete", None, None, None, None, ""),
        (5, 3, t0, "noop", 99.0, None, None, None, ""),
        (6, 77, t0, "update", 1.0, None, None, None, ""),  # unknown launch
    ]
    cschema = ("correction_id bigint, launch_id bigint, corrected_at timestamp_ntz, action string, launch_cost_m_usd double, "
               "payload_mass_kg double, launch_success int, failure_mode string, source_note string")
    launches = spark.createDataFrame(base, LAUNCH_SCHEMA)
    c = spark.createDataFrame(corr, cschema)
    out = merge_corrections(launches, c)
    got = sorted((r.launch_id, r.launch_cost_m_usd, r.payload_mass_kg, r.failure_mode) for r in out.collect())
    assert got == [(1, 60.0, 11.0, "late"), (1, 60.0, 11.0, "late"), (3, 7.0, 30.0, None)]
    again = merge_corrections(out, c)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_etl_run_stops_on_missing_column(spark, sf001, tmp_path):
    from liftoff.operators.validation import MissingColumnsError
    from liftoff.plans import inputs

    out_dir = str(tmp_path / "etl")
    with pytest.raises(MissingColumnsError):
        jobs.etl_run(spark, inputs.raw_launches(spark, sf001).drop("date"), inputs.rockets(spark, sf001), None, None, out_dir)
    assert not (tmp_path / "etl").exists()
