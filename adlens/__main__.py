"""Run one job from the command line and write its result as Parquet.

    python -m adlens JOB TABLES_DIR OUT_DIR [--master local[8]]
    spark-submit --py-files adlens.zip -m adlens JOB TABLES_DIR OUT_DIR

JOB is a job name such as ``cost_and_ratio_report`` (the ``_job`` suffix
may be left out); ``--list`` prints the available jobs. With ``--csv``,
TABLES_DIR holds exported CSV files of ad rows instead of tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adlens.config import build_session, new_run_dir
from adlens.plans import (
    accounts,
    ad_quality,
    ad_reports,
    approx_reports,
    breakdowns,
    budgets,
    certainty,
    dashboard,
    facts,
    load,
    model_reports,
    model_tests,
    session_reports,
)
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.csv import scan_csv
from adlens.sources.tables import table_path
from adlens.streaming import changes
from adlens.streaming import jobs as stream_jobs

MODULES = [
    ad_reports,
    ad_quality,
    breakdowns,
    approx_reports,
    model_reports,
    session_reports,
    load,
    dashboard,
    budgets,
    facts,
    accounts,
    certainty,
    model_tests,
    changes,
    stream_jobs,
]


def available_jobs() -> dict:
    """Job name (without the ``_job`` suffix) -> function."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when no session is running")
    parser.add_argument("--csv", action="store_true", help="read ad rows from exported CSV files in TABLES_DIR")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    name = args.job[: -len("_job")] if args.job.endswith("_job") else args.job
    if name not in jobs or not (args.tables_dir and args.out_dir):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")
    active = SparkSession.getActiveSession()
    spark = active or build_session(master=args.master or "local[*]", app_name=f"adlens-{name}")
    tables = args.tables_dir
    if args.csv:
        tables = new_run_dir(spark, "csv_tables")
        scan_csv(spark, args.tables_dir, AD_ROW_SCHEMA).write.parquet(table_path(tables, "ad_performance"))
    jobs[name](spark, tables).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
