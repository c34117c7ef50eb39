"""Run one job from the command line and show its result.

    python -m flightlake top_route_per_airline /path/to/tables [--rows 20] [--master local[*]]
    python -m flightlake curate_flights /path/to/lake --run-time 2022-02-01T06:00:00Z
    python -m flightlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flightlake import jobs
from flightlake.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flightlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables, or the lake for curation jobs")
    parser.add_argument("--run-time", help="run as if started at this ISO time (jobs that work on a period)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default="local[*]", help="Spark master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job from --list and the tables folder")
    job = getattr(jobs, args.job)
    if args.run_time and "run_time" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no run time")
    spark = build_session(args.master)
    result = job(spark, args.tables_dir, **({"run_time": args.run_time} if args.run_time else {}))
    result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
