"""Run one job over a folder of stored tables and write its result.

    python -m windrift JOB TABLE_DIR OUTPUT_DIR [--master local[8]]

JOB is the name of a job function in ``windrift.plans.ticks``,
``windrift.plans.signals``, ``windrift.plans.logs`` or ``windrift.plans.hubs``.
"""

from __future__ import annotations

import argparse

from windrift.plans import hubs, logs, signals, ticks
from windrift.session import build_session


def find_job(name: str):
    for module in (ticks, signals, logs, hubs):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="windrift", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("table_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    find_job(args.job)(spark, args.table_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
