"""Command line: list the jobs, or run one over a folder of tables and write its result as Parquet.

    python -m shockpanel list
    python -m shockpanel run transport_country_impact <tables_dir> <output_dir> [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys

from shockpanel.plans import epidemic, fx, health, labour, overview, panel, quote_files, raw_files, tourism, transport
from shockpanel.session import build_session

MODULES = [transport, epidemic, health, tourism, fx, labour, overview, panel, quote_files, raw_files]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, tables_dir)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shockpanel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m shockpanel list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
