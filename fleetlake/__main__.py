"""Run one job from the command line, e.g. with spark-submit.

    python -m fleetlake clean_trips /data/taxi --output /data/out/clean_trips
    spark-submit --py-files fleetlake.zip fleetlake/__main__.py airport_pickups /data/taxi

Without ``--output`` the first rows are printed; with it the whole result
is written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetlake.plans import jobs


def available_jobs() -> dict:
    """Every public ``(spark, data_folder)`` job in ``fleetlake.plans.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetlake", description="Run one taxi-trip job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
