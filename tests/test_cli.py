"""The command-line runner."""

from liftoff.__main__ import available, main


def test_cli_lists_and_runs(spark, sf001, capsys, tmp_path):
    assert "rocket_performance" in available() and "launch_etl_run" in available()
    main(["site_coordinate_check", sf001, "--show", "5"])
    assert "problem" in capsys.readouterr().out
    out = str(tmp_path / "sites")
    main(["site_launch_summary", sf001, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/launch_sites.parquet").count()
