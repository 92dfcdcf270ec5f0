"""Run one named query from the command line.

    python -m liftoff QUERY DATA_DIR [--output PATH] [--format parquet|csv] [--show N]

Without --output the first rows are printed. The Spark session comes from the usual
configuration (spark-submit, spark-defaults.conf); spark.checkpoint.dir must be set.
"""

from __future__ import annotations

import argparse
import inspect

from liftoff.plans import queries


def available() -> dict:
    """Named queries: public functions of liftoff.plans.queries taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m liftoff", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--input-format", choices=("parquet", "csv"), default="parquet", help="format of the inputs")
    parser.add_argument("--mode", choices=("replace", "append", "fail"), default="replace", help="how jobs store their tables")
    parser.add_argument("--sql", help="text of one SQL query, for sql_report")
    parser.add_argument("--report-name", default="sql_report", help="name of the report that sql_report writes")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from liftoff.sources.csv import write_csv

    spark = SparkSession.builder.appName(f"liftoff-{args.query}").getOrCreate()
    spark.conf.set("liftoff.input.format", args.input_format)
    spark.conf.set("liftoff.write.mode", args.mode)
    if args.sql:
        spark.conf.set("liftoff.report.sql", args.sql)
    spark.conf.set("liftoff.report.name", args.report_name)
    df = registry[args.query](spark, args.data_dir)
    if args.output is None:
        df.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.output, mode="errorifexists")
    else:
        df.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
