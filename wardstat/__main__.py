"""Run one job from the command line.

    python -m wardstat <job> <tables folder> [--output PATH] [--format parquet|csv|json] [--show N]
    python -m wardstat --list

On a cluster, submit the same module with spark-submit (for example
``spark-submit wardstat/__main__.py <job> <tables folder> --output PATH``).

Without ``--output`` the first rows are shown.  With it, the result is
written (replacing what is there) in the chosen format.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardstat import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardstat", description="Run a wardstat job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name (see --list) and a tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wardstat-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
