"""Run one job from the command line and write its result as Parquet.

    python -m playrec JOB DATA_DIR OUTPUT [--show N]

JOB is a job name such as ``popularity_holdout_auc`` or ``run_click_ingestion``;
``python -m playrec --list`` prints them all.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from playrec.plans import cleaning, evaluation, events, listening, recommend

MODULES = (cleaning, listening, evaluation, recommend, events)
# Readers and shared steps of the plans modules that are not jobs of their own.
HELPERS = {"holdout", "outbox", "publish_outbox", "topic_log", "topic_stream"}


def jobs() -> dict:
    """Every public ``job(spark, data_dir)`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m playrec", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry or not (args.data_dir and args.output):
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT folder (see --list)")
    spark = SparkSession.builder.appName(f"playrec-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
