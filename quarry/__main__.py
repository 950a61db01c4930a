"""Run a job from the command line.

    python -m quarry list
    spark-submit --py-files quarry.zip quarry/__main__.py run category_popularity /data/exports/2024-06-01 \
        --out /data/reports/categories
    python -m quarry run validate_master /data/exports/2024-06-01 --show 20
    python -m quarry daily /data/exports/2024-06-01 /data/daily/2024-06-01

Jobs are the ``*_job(spark, folder)`` functions of ``quarry.plans``; ``--out``
writes the result as Parquet (or CSV with ``--format csv``), ``--show`` prints
the first rows.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import quarry.plans


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and getattr(fn, "__module__", "").startswith("quarry.plans"):
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    daily = sub.add_parser("daily", help="audit, load, validate and write the dashboard reports")
    daily.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    daily.add_argument("out", help="folder to write the outputs under")
    args = parser.parse_args(argv)

    if args.command == "daily":
        from pyspark.sql import SparkSession

        from quarry.plans.pipeline import run_daily

        spark = SparkSession.builder.appName("quarry daily").getOrCreate()
        for name, path in run_daily(spark, args.folder, args.out).items():
            print(f"{name:32s} {path}")
        return 0

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from quarry.sources.csv import export_csv

    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        if args.format == "csv":
            export_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
