"""Command line: run one job over a folder of tables.

    spark-submit --py-files lotsight.zip lotsight/__main__.py <job> <tables_dir> [--out PATH]
    python -m lotsight <job> <tables_dir> [--show N]
    python -m lotsight --list

With ``--out`` the result is written as Parquet to a new folder (an existing path is
an error, never overwritten); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lotsight import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "store_for"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotsight", description="Run a lotsight job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lotsight-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
