"""Run one named job from the command line.

    python -m clickcredit <job> <folder of tables> [--out <path>] [--show N]

The job's result is written as Parquet to ``--out`` (or shown on the console).
Jobs are the functions of ``clickcredit.plans`` taking (spark, folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from clickcredit.session import build_session

PLAN_MODULES = ["attribution", "events", "dimensions", "wire", "monitoring", "reports", "sessions", "sql"]


def jobs() -> dict:
    """Every job of ``clickcredit.plans`` by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"clickcredit.plans.{name}")
        for job, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not job.startswith("_") and params[:2] == ["spark", "root"]:
                found[job] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickcredit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.job == "list":
        for name, fn in sorted(catalogue.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalogue or not args.folder:
        parser.error("give a known job and a folder of tables ('list' shows the jobs)")
    spark = build_session(app_name=f"clickcredit-{args.job}")
    result = catalogue[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
