"""Run one named job over a folder of input tables.

    python -m carelens premium_age_band_report /data/tables --show 20
    python -m carelens event_series /data/tables --out /data/reports/event_series

Job names are the functions of ``carelens.plans`` and ``carelens.streaming.jobs``
taking ``(spark, root)``.
"""

from __future__ import annotations

import argparse
import importlib

from carelens.session import build_session

MODULES = ["carelens.plans.premiums", "carelens.plans.coverage", "carelens.plans.trends",
           "carelens.plans.loads", "carelens.plans.quality", "carelens.plans.events",
           "carelens.plans.dashboards", "carelens.plans.pricing", "carelens.plans.outcomes",
           "carelens.plans.forecasts", "carelens.plans.history", "carelens.plans.offers",
           "carelens.streaming.jobs"]


def find_job(name: str):
    """The job function called ``name`` in the plan and streaming modules."""
    for module_name in MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print (and optionally save) its result."""
    parser = argparse.ArgumentParser(prog="python -m carelens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result here as Parquet (must not exist)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
