"""Run a job from the command line.

    python -m logbook list
    python -m logbook run client_traffic /data/tables --show 20
    python -m logbook run flights_per_carrier /data/tables --out /data/reports/carriers --format csv
    python -m logbook report /logs/2026-03-01 /reports/2026-03-01
    python -m logbook flights carriers.csv airports.csv /flights /reports/flights

``report`` reads log text files, writes the per-client traffic report and prints the browser counts.
``flights`` reads carrier, airport and flight files and writes the answers to four questions about them.
Jobs are the public functions of ``logbook.plans.log_jobs``, ``flight_jobs``
and ``ingest_jobs``; each reads the stored tables under the data directory.
Spark settings come from the usual places (``spark-submit`` options or
``spark-defaults.conf``); writing jobs need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from logbook.plans import flight_jobs, ingest_jobs, log_jobs
from logbook.plans.flight_report import run_flight_report
from logbook.plans.log_report import run_log_report


def jobs() -> dict[str, Callable]:
    """Every job function, by name."""
    found = {}
    for module in (log_jobs, flight_jobs, ingest_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logbook", description="Run logbook jobs on stored tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    report = sub.add_parser("report", help="write the traffic report of log text files")
    report.add_argument("logs", help="file or folder of log lines")
    report.add_argument("out", help="new folder for the report")
    report.add_argument("--on-malformed", default="fail", choices=["fail", "drop"], help="what a malformed line does")
    flights = sub.add_parser("flights", help="answer the flight questions from CSV files")
    for name in ("carriers", "airports", "flights"):
        flights.add_argument(name, help=f"file or folder of {name}")
    flights.add_argument("out", help="new folder for the answers")
    flights.add_argument("--on-malformed", default="fail", choices=["fail", "drop"], help="what a malformed flight line does")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.command == "report":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("logbook report").getOrCreate()
        run_log_report(spark, args.logs, args.out, args.on_malformed).show()
        return 0
    if args.command == "flights":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("logbook flights").getOrCreate()
        answers = run_flight_report(spark, args.carriers, args.airports, args.flights, args.on_malformed)
        answers.write.mode("errorifexists").parquet(args.out)
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m logbook list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"logbook {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
