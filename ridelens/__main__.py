"""Command line: run a job over a data folder, or a full refresh.

    python -m ridelens list
    python -m ridelens run city_revenue_analysis --data /data/trips [--show 20] [--csv /out/city]
    python -m ridelens query "SELECT city, count(*) FROM trips GROUP BY city" --data /data/trips
    python -m ridelens etl --data /data/trips --out /warehouse/trips
    python -m ridelens publish --data /data/trips --out /warehouse/reports
    python -m ridelens refresh --data /data/trips --out /warehouse/current --at "2024-07-01 00:00:00"

Run it with spark-submit on a cluster, or with plain python for a local
session. `etl` and `refresh` read the landed trip lines (`trip_feed_lines`) and
`publish` the raw trips table (`trip_records`) of the data folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridelens.plans import jobs
from ridelens.plans.publish import publish_reports, run_trip_etl
from ridelens.plans.refresh import refresh_new_files
from ridelens.schema import REPORT_NAMES
from ridelens.sources.csv_files import write_trips_csv
from ridelens.sources.report_files import write_report_csv
from ridelens.sources.tables import read_table


def job_names() -> list[str]:
    """Public jobs of `ridelens.plans.jobs`: functions of (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) [:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show or save its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the trip tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--csv", help="write the result as headed CSV to this folder; reports as one file")
    query = sub.add_parser("query", help="answer SQL over the curated trips, as table trips")
    query.add_argument("sql")
    query.add_argument("--data", required=True, help="folder holding the trip tables")
    query.add_argument("--show", type=int, default=20, help="rows to print")
    outputs = {
        "etl": "landed lines to store and reports",
        "publish": "raw trips to the eleven reports",
        "refresh": "newly landed files into store and reports",
    }
    for name, text in outputs.items():
        p = sub.add_parser(name, help=text)
        p.add_argument("--data", required=True, help="folder holding the trip tables")
        p.add_argument("--out", required=True, help="output folder")
        if name == "refresh":
            p.add_argument("--at", required=True, help="take in files landed before this time (yyyy-MM-dd HH:mm:ss)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"ridelens-{args.command}").getOrCreate()
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job!r}; see `list`")
        result = getattr(jobs, args.job)(spark, args.data)
        if args.csv:
            write = write_report_csv if args.job in REPORT_NAMES else write_trips_csv
            write(result, args.csv)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "etl":
        run_trip_etl(spark, read_table(spark, args.data, "trip_feed_lines"), args.out).show(truncate=False)
    elif args.command == "refresh":
        refresh_new_files(read_table(spark, args.data, "trip_feed_lines"), args.out, args.at).orderBy("run_at").show(1000, truncate=False)
    elif args.command == "query":
        jobs.query_trips(spark, args.data, args.sql).show(args.show, truncate=False)
    else:
        trips = jobs.store_curated_trips(spark, args.data)
        publish_reports(trips, args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
