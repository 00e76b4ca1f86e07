"""Run one job from the command line.

    python -m clinstar list
    python -m clinstar top_utilisers /data/drop/2025-07-01 --show 20
    python -m clinstar etl_run /data/drop/2025-07-01 --master yarn
    python -m clinstar etl_run /data/drop/2025-07-01 --format csv --encounters-format jsonl
    python -m clinstar fact_lab_tests /data/drop/2025-07-01 --out /data/out/fact_lab_tests

Without ``--out`` the result is printed; with it, written as Parquet (the
target must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinstar.plans import (analytics, approx, bookings, care, clinical, current, etl, governance,
                            incremental, operations, pathways, quality, risk, star, stored, streams)
from clinstar.sources.feeds import ENCOUNTERS_FORMAT, FORMAT

_MODULES = (star, pathways, quality, analytics, clinical, governance, etl, current, streams,
            approx, bookings, care, incremental, operations, risk, stored)


def jobs() -> dict:
    """Every job of the form ``f(spark, source_dir) -> DataFrame``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if (list(signature.parameters)[:2] == ["spark", "source_dir"]
                    and signature.return_annotation == "DataFrame"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="drop folder with <feed>.<format> files")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--format", choices=("parquet", "csv"), help="format of the flat feeds")
    parser.add_argument("--encounters-format", choices=("parquet", "json", "jsonl"),
                        help="format of the encounter documents")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error("give a job from 'list' and a source folder")

    from clinstar.session import build_session
    from pyspark.sql import SparkSession

    spark = (build_session(args.master) if args.master
             else SparkSession.builder.appName(f"clinstar-{args.job}").getOrCreate())
    for setting, value in ((FORMAT, args.format), (ENCOUNTERS_FORMAT, args.encounters_format)):
        if value:
            spark.conf.set(setting, value)
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
