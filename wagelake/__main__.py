"""Command line: run the salary workflow on a Spark cluster.

    spark-submit --py-files wagelake.zip wagelake/__main__.py results-job \\
        --input s3://bucket/landing --output s3://bucket/results \\
        --columns s3://bucket/tables/warehouse_columns.parquet --as-of 2025

    spark-submit ... wagelake/__main__.py run --input ... --output ... --columns ... \\
        --database salaries [--database-location s3://bucket/warehouse/salaries]

`results-job` reads the delivered CSV files once and replaces the five result
folders; `profiles-job` cleans stored lines once and writes every profile;
`run` also publishes the five tables together and writes the HTML
report and per-stage row counts next to the results.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wagelake.plans import workflow
from wagelake.sources.catalog import definitions_from


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wagelake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("results-job", "run"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder of delivered CSV files")
        p.add_argument("--output", required=True, help="folder for the five result folders")
        p.add_argument("--columns", required=True, help="Parquet table of the warehouse column definitions")
        p.add_argument("--as-of", type=int, default=None, help="last valid work year (default: this year)")
        p.add_argument("--single-line", action="store_true", help="no cell holds a line break: split large files")
        if name == "run":
            p.add_argument("--database", required=True)
            p.add_argument("--database-location", default=None)
            p.add_argument("--title", default="Salary Report")
    prof = sub.add_parser("profiles-job")
    prof.add_argument("--lines", required=True, help="Parquet table of stored salary lines")
    prof.add_argument("--output", required=True, help="folder for one Parquet folder per profile")
    prof.add_argument("--as-of", type=int, default=None, help="last valid work year (default: this year)")
    args = parser.parse_args(argv)

    # Batch runs keep no web UI; use Spark's event log for stage and task times.
    spark = (
        SparkSession.builder.appName(f"wagelake {args.command}").config("spark.ui.enabled", "false").getOrCreate()
    )
    if args.command == "profiles-job":
        workflow.salary_profiles_job(spark, spark.read.parquet(args.lines), args.output, args.as_of).show(
            50, truncate=False
        )
        return
    columns = spark.read.parquet(args.columns)
    if args.command == "results-job":
        written, counts = workflow.salary_results_job(
            spark, args.input, args.output, definitions_from(columns), args.as_of, not args.single_line
        )
        written.show(truncate=False)
        counts.show(truncate=False)
    else:
        published = workflow.salary_etl_run(
            spark, args.input, args.output, args.database, columns, args.as_of,
            database_location=args.database_location, title=args.title, multi_line=not args.single_line,
        )
        published.show(truncate=False)


if __name__ == "__main__":
    main()
