"""Command line: run the cleaning job or write any report as parquet.

    python -m mallscope clean --raw RAW_DIR --out INTERMEDIATE_DIR [--format csv]
    python -m mallscope report NAME --raw RAW_DIR --out OUTPUT_PATH
    python -m mallscope list

Run it with ``spark-submit`` on a cluster (the session comes from the
submit configuration) or with plain ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from mallscope.plans import footfall, jobs, malls, network, sales, scoring, stores, streams

_MODULES = (jobs, malls, footfall, stores, network, sales, scoring, streams)
_HELPERS = {"default_intermediate_dir", "default_processed_dir", "intermediate_report", "raw_to_intermediate", "run_to_end", "table_source"}


def reports() -> dict[str, object]:
    """Every report of :mod:`mallscope.plans` taking ``(spark, root)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mallscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean the seven raw extracts into the intermediate layer")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report = sub.add_parser("report", help="compute one report and write it as parquet")
    report.add_argument("name")
    report.add_argument("--raw", required=True)
    report.add_argument("--out", required=True)
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(reports()))
        return 0
    spark = SparkSession.builder.appName("mallscope").getOrCreate()
    if args.command == "clean":
        jobs.raw_to_intermediate(spark, args.raw, args.out, fmt=args.format).show(truncate=False)
        return 0
    table = reports().get(args.name)
    if table is None:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    table(spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
