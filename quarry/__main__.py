"""Run a report from the command line.

    python -m quarry list
    python -m quarry run weekly_running_total /data/raw --show 20
    spark-submit --py-files quarry.zip quarry/__main__.py run access_log_sessions /data/raw --out /data/reports/sessions

A report is any public function of ``quarry.plans`` or
``quarry.streaming`` whose parameters start with ``spark, data_dir``.
``--out`` writes the result as Parquet (replacing earlier output);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import SparkSession

import quarry.plans
import quarry.streaming.jobs
import quarry.streaming.visits


def reports() -> dict[str, Callable]:
    """Report name -> job function, found by signature."""
    modules = [importlib.import_module(f"quarry.plans.{m.name}")
               for m in pkgutil.iter_modules(quarry.plans.__path__)] + [quarry.streaming.jobs, quarry.streaming.visits]
    found = {}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("data_dir", help="folder holding the raw <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = reports()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.report not in jobs:
        parser.error(f"unknown report {args.report!r}; see 'quarry list'")
    spark = SparkSession.builder.appName(f"quarry {args.report}").getOrCreate()
    result = jobs[args.report](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
