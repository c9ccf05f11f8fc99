"""Run one job from the command line.

    python -m tickweave JOB BASE_DIR [--out FOLDER] [--show N] [--explain]

``JOB`` is a job name such as ``enriched_prices`` or ``symbol_price_windows``
(``python -m tickweave --list`` prints them); ``BASE_DIR`` holds the tables as
``<name>.parquet``.  With ``--out`` the result is written as Parquet,
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickweave.plans import enrichment, frames, logs, monitoring, results, tables, ticks
from tickweave.streaming import replay

MODULES = [ticks, enrichment, results, logs, frames, monitoring, tables, replay]


def jobs() -> dict:
    """Every public job of the form ``job(spark, base_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "base_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--explain", action="store_true", help="print the physical plan")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR (see --list)")
    spark = SparkSession.builder.appName(f"tickweave-{args.job}").getOrCreate()
    df = available[args.job](spark, args.base_dir)
    if args.explain:
        df.explain("formatted")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
